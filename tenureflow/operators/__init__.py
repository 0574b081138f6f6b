"""Reusable DataFrame operators: versions, reshaping, intervals and statistics."""
