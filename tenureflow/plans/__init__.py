"""Plans of the tenure analysis: people, periods, waits, schools, failures, quality."""
