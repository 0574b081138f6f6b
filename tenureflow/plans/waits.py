"""Confirmation waits: days from nomination to confirmation, by period and president.

A wait belongs to the congress during which the nomination was made, and so to
that period's president, who need not be the appointing president. The long
form (one row per wait) is primary; arrays are built only as the last step of
the dashboard outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenureflow.functions.text import full_name, seat_share
from tenureflow.operators.stats import approx_quartiles, box_stats, discrete_median
from tenureflow.plans import people
from tenureflow.plans.congress import assign_period, match_period_start

# Named nomination-date ranges [from, to) used to compare recent terms; the
# last one is open-ended.
COHORTS = [
    ("from_2009", "2009-01-20", "2011-01-20"),
    ("from_2011", "2011-01-20", "2013-01-20"),
    ("from_2013", "2013-01-20", "2015-01-20"),
    ("from_2015", "2015-01-20", "2017-01-20"),
    ("from_2017", "2017-01-20", None),
]


def waits(appointments: DataFrame) -> DataFrame:
    """Appointments with a known wait."""
    return appointments.where(F.col("days_to_confirm").isNotNull())


def waits_in_periods(appointments: DataFrame, congress: DataFrame) -> DataFrame:
    """Each wait with the congress of its nomination year (``period_`` columns)."""
    return assign_period(waits(appointments), congress, "nomination_date", prefix="period_")


def aligned_arrays(df: DataFrame, keys: list[str], first: str, second: str,
                   first_name: str, second_name: str) -> DataFrame:
    """Two arrays per group, sorted together by (first, second), duplicates kept."""
    pairs = F.sort_array(F.collect_list(F.struct(F.col(first).alias("a"), F.col(second).alias("b"))))
    return df.groupBy(*keys).agg(pairs.alias("_p")).select(
        *keys, F.col("_p.a").alias(first_name), F.col("_p.b").alias(second_name))


def waits_by_president(appointments: DataFrame, congress: DataFrame) -> DataFrame:
    """Per (period president, party): aligned arrays of period start years and waits."""
    w = waits_in_periods(appointments, congress).select(
        F.col("period_president").alias("president"), F.col("period_party_of_president").alias("party"),
        F.col("period_start_year").alias("start_year"), "days_to_confirm")
    return aligned_arrays(w, ["president", "party"], "start_year", "days_to_confirm",
                          "start_years", "days_to_confirm")


def waits_by_period(appointments: DataFrame, congress: DataFrame) -> DataFrame:
    """Per period: its president and party and the sorted array of its waits."""
    w = waits_in_periods(appointments, congress)
    return w.groupBy(
        F.col("period_start_year").alias("start_year"),
        F.col("period_president").alias("president"),
        F.col("period_party_of_president").alias("party"),
    ).agg(F.sort_array(F.collect_list("days_to_confirm")).alias("days_to_confirm"))


def waits_by_cohort(appointments: DataFrame, cohorts=COHORTS) -> DataFrame:
    """One row per (cohort, appointment) whose nomination date lies in the cohort."""
    d = F.col("nomination_date")
    labels = []
    for name, lo, hi in cohorts:
        cond = d >= F.lit(lo).cast("date")
        if hi is not None:
            cond = cond & (d < F.lit(hi).cast("date"))
        labels.append(F.when(cond, F.lit(name)))
    hits = F.filter(F.array(*labels), lambda x: x.isNotNull())
    return waits(appointments).select(F.explode(hits).alias("cohort"), "id", "days_to_confirm")


def wait_detail(appointments_with_judge: DataFrame, congress: DataFrame, judge_columns: list[str]) -> DataFrame:
    """One row per wait in a period, with the person, the period and its Senate margin.

    ``appointments_with_judge`` already carries the judge columns (built from
    the same kept export row), so no join to the judge table is needed.
    """
    w = waits_in_periods(appointments_with_judge, congress)
    return w.select(
        *judge_columns, "id",
        F.col("period_start_year").alias("congress_start_year"),
        F.col("start_year").alias("appointment_year"),
        "nomination_date", "days_to_confirm", "court_name",
        F.col("period_president_party_senate_majority_perc").alias("president_party_senate_majority_perc"),
        F.col("period_president_party_senate_majority").alias("president_party_senate_majority"),
        F.col("period_party_of_president").alias("party_of_president"),
        F.col("period_president").alias("president"),
    )


def wait_box_stats(detail: DataFrame) -> DataFrame:
    """Box-plot statistics per (period, presidential party)."""
    return box_stats(detail, ["congress_start_year", "party_of_president"], "days_to_confirm")


def wait_box_stats_by_court_type(detail: DataFrame) -> DataFrame:
    """Box-plot statistics per (period, presidential party, court type)."""
    return box_stats(detail, ["congress_start_year", "party_of_president", "court_type"], "days_to_confirm")


def president_wait_summary(appointments: DataFrame, congress: DataFrame) -> DataFrame:
    """Number of waits and their exact quartiles per president of the nomination's period."""
    q = F.percentile("days_to_confirm", [0.25, 0.5, 0.75])
    grouped = waits_in_periods(appointments, congress).groupBy(
        F.col("period_president").alias("president"), F.col("period_party_of_president").alias("party"))
    return grouped.agg(F.count("*").alias("n_waits"), q.alias("q")).select(
        "president", "party", "n_waits", *[F.col("q")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))])


def wait_outliers(detail: DataFrame, stats: DataFrame) -> DataFrame:
    """Waits strictly outside their group's fences, tagged ``low`` or ``high``."""
    keys = ["congress_start_year", "party_of_president"]
    # One row per period and party: bounded by the period dimension.
    fences = F.broadcast(stats.select(*keys, "lower_fence", "upper_fence"))
    j = detail.join(fences, keys, "inner")
    d = F.col("days_to_confirm")
    side = F.when(d < F.col("lower_fence"), F.lit("low")).when(d > F.col("upper_fence"), F.lit("high"))
    return j.select("id", *keys, "days_to_confirm", side.alias("side")).where(F.col("side").isNotNull())


def wait_vs_margin(appointments: DataFrame, congress: DataFrame) -> DataFrame:
    """Each wait beside the margin of the congress that began in its nomination year."""
    m = match_period_start(waits(appointments), congress, "nomination_date",
                           ["president_party_senate_majority_perc"])
    return m.select("id", "start_year", "days_to_confirm", "president_party_senate_majority_perc")


def median_wait_vs_margin(by_margin: DataFrame, after: int = 1980) -> DataFrame:
    """Discrete median wait per (appointment start year, margin), after ``after``."""
    return by_margin.where(F.col("start_year") > F.lit(after)).groupBy(
        "start_year", "president_party_senate_majority_perc").agg(
        discrete_median("days_to_confirm").alias("median_days"))


def median_wait_by_period(appointments: DataFrame, congress: DataFrame) -> DataFrame:
    """Number of waits and discrete median wait per period of nomination."""
    w = waits_in_periods(appointments, congress)
    return w.groupBy(F.col("period_start_year").alias("start_year")).agg(
        F.count(F.lit(1)).alias("n"), discrete_median("days_to_confirm").alias("median_days"))


def period_detail(detail: DataFrame, start_year: int = 1969) -> DataFrame:
    """Drill-down of one period: names, courts, president and seat share."""
    return detail.where(F.col("congress_start_year") == F.lit(start_year)).select(
        "id", full_name("first_name", "last_name").alias("full_name"), "court_name", "president",
        "days_to_confirm", "nomination_date",
        seat_share("president_party_senate_majority_perc").alias("seat_share"))


def approx_wait_quartiles(detail: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per (period, party) in bounded memory, exact counts."""
    q = approx_quartiles(detail, ["congress_start_year", "party_of_president"], "days_to_confirm", accuracy)
    return q.select("congress_start_year", "party_of_president", "n",
                    F.col("q1").cast("int"), F.col("median").cast("int"), F.col("q3").cast("int"))


# Reference SQL (DuckDB, over views judge_export and congress_sheet), with
# the literal range predicate for a wait's period.
_WAITS_CTES_SQL = f"""{people.APPOINTMENTS_CTES_SQL},
congress AS (SELECT DISTINCT * FROM congress_sheet),
w AS (SELECT a.*, c.start_year AS period_start, c.president AS period_president,
    c.party_of_president AS period_party, c.president_party_senate_majority AS period_margin,
    c.president_party_senate_majority_perc AS period_perc
  FROM appointments a JOIN congress c
    ON c.start_year <= year(a.nomination_date) AND year(a.nomination_date) < c.end_year
  WHERE a.days_to_confirm IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY c.title) = 1)"""

MEDIAN_WAIT_BY_PERIOD_SQL = f"""WITH {_WAITS_CTES_SQL}
SELECT period_start AS start_year, count(*) AS n,
  CAST(quantile_disc(days_to_confirm, 0.5) AS INTEGER) AS median_days
FROM w GROUP BY period_start"""

WAIT_BOX_STATS_SQL = f"""WITH {_WAITS_CTES_SQL},
s AS (SELECT period_start AS congress_start_year, period_party AS party_of_president,
    avg(days_to_confirm) AS mean,
    quantile_cont(days_to_confirm, 0.5) AS median,
    quantile_cont(days_to_confirm, 0.25) AS q1,
    quantile_cont(days_to_confirm, 0.75) AS q3,
    CAST(min(days_to_confirm) AS DOUBLE) AS min, CAST(max(days_to_confirm) AS DOUBLE) AS max
  FROM w GROUP BY period_start, period_party)
SELECT congress_start_year, party_of_president, mean, median, q1, q3, q3 - q1 AS iqr, min, max,
  greatest(min, q1 - 1.5 * (q3 - q1)) AS lower_fence, least(max, q3 + 1.5 * (q3 - q1)) AS upper_fence
FROM s"""

WAITS_BY_COHORT_SQL = f"""WITH {people.APPOINTMENTS_CTES_SQL},
cohorts AS (SELECT * FROM (VALUES
  ('from_2009', DATE '2009-01-20', DATE '2011-01-20'),
  ('from_2011', DATE '2011-01-20', DATE '2013-01-20'),
  ('from_2013', DATE '2013-01-20', DATE '2015-01-20'),
  ('from_2015', DATE '2015-01-20', DATE '2017-01-20'),
  ('from_2017', DATE '2017-01-20', NULL)) v(cohort, lo, hi))
SELECT c.cohort, a.id, a.days_to_confirm
FROM appointments a JOIN cohorts c
  ON a.nomination_date >= c.lo AND (c.hi IS NULL OR a.nomination_date < c.hi)
WHERE a.days_to_confirm IS NOT NULL"""

WAIT_VS_MARGIN_SQL = f"""WITH {people.APPOINTMENTS_CTES_SQL},
congress AS (SELECT DISTINCT * FROM congress_sheet)
SELECT a.id, a.start_year, a.days_to_confirm, c.president_party_senate_majority_perc
FROM appointments a JOIN congress c ON year(a.nomination_date) = c.start_year
WHERE a.days_to_confirm IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY c.title) = 1"""

MEDIAN_WAIT_VS_MARGIN_SQL = f"""WITH m AS ({WAIT_VS_MARGIN_SQL})
SELECT start_year, president_party_senate_majority_perc,
  CAST(quantile_disc(days_to_confirm, 0.5) AS INTEGER) AS median_days
FROM m WHERE start_year > 1980 GROUP BY start_year, president_party_senate_majority_perc"""

WAIT_OUTLIERS_SQL = f"""WITH b AS ({WAIT_BOX_STATS_SQL}),
{_WAITS_CTES_SQL}
SELECT w.id, w.period_start AS congress_start_year, w.period_party AS party_of_president, w.days_to_confirm,
  CASE WHEN w.days_to_confirm < b.lower_fence THEN 'low' ELSE 'high' END AS side
FROM w JOIN b ON b.congress_start_year = w.period_start AND b.party_of_president = w.period_party
WHERE w.days_to_confirm < b.lower_fence OR w.days_to_confirm > b.upper_fence"""
