"""Small stored summaries that answer many questions without reading people again."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenureflow.operators.intervals import DEFAULT_GRID, PeriodGrid, period_events, sparse_counts
from tenureflow.plans import people
from tenureflow.plans.composition import PARTIES
from tenureflow.plans.waits import waits_in_periods


def every_choice(df: DataFrame, fixed: list[str], choices: list[str], *totals) -> DataFrame:
    """Aggregate ``df`` for every way to set some of the columns ``choices`` and leave the others open.

    An open column is NULL in the result. Rows with a NULL count only where that column is open.
    """
    sets = [[*fixed, *chosen] for n in range(len(choices) + 1) for chosen in combinations(choices, n)]
    is_open = [F.grouping(c).alias(f"_{c}") for c in choices]
    grouped = df.groupingSets([[F.col(c) for c in s] for s in sets], *[*fixed, *choices]).agg(*totals, *is_open)
    for c in choices:
        grouped = grouped.where((F.col(f"_{c}") == 1) | F.col(c).isNotNull())
    return grouped.drop(*[f"_{c}" for c in choices])


def composition_cube(appointments: DataFrame, grid: PeriodGrid = DEFAULT_GRID) -> DataFrame:
    """The period counts for every choice of court type, court name, gender and race or ethnicity.

    Appointments become period events first; the choices are added up over these small
    sums, not over the appointments. Rows with all counts zero are left out.
    """
    choices = ["court_type", "court_name", "gender", "race_or_ethnicity"]
    facts = appointments.withColumn("party", F.col("party_of_appointing_president")).where(F.col("party").isin(*PARTIES))
    events = period_events(facts.select("party", *choices, "start_year", "end_year"), ["party", *choices], grid)
    added = every_choice(events, ["party", "k"], choices, *[F.sum(c).alias(c) for c in ("d_serving", "appointed", "terminated")])
    counts = sparse_counts(added, ["party", *choices], grid)
    return counts.select("year", "party", *choices, F.col("serving").alias("n_judges"), F.col("appointed").alias("n_appointed"),
                         F.col("terminated").alias("n_terminated"))


def wait_sketches(appointments: DataFrame, congress: DataFrame, size: int = 1024) -> DataFrame:
    """A quantile sketch of the waits of each court and president; the summaries to store.

    ``size`` is the sketch's accuracy: at 1024, ranks are off by about 0.3 % of the waits.
    """
    waits = waits_in_periods(appointments, congress).select(
        "court_type", "court_name", F.col("period_president").alias("president"), F.col("days_to_confirm").cast("bigint").alias("days"))
    return waits.groupBy("court_type", "court_name", "president").agg(F.kll_sketch_agg_bigint("days", size).alias("sketch"))


def wait_quantiles(sketches: DataFrame, size: int = 1024) -> DataFrame:
    """Number and approximate quartiles of waits for every choice of court type, court name and president."""
    merged = every_choice(sketches, [], ["court_type", "court_name", "president"], F.kll_merge_agg_bigint("sketch", size).alias("sketch"))
    at = lambda p, name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)).cast("int").alias(name)
    return merged.select("court_type", "court_name", "president", F.kll_sketch_get_n_bigint("sketch").alias("n"),
                         at(0.25, "q1"), at(0.5, "median"), at(0.75, "q3")).where("n > 0")


def roster_sketches(roster: DataFrame, size: int = 15) -> DataFrame:
    """``(year, people)``: a sketch of the persons serving in each period; the summaries to store.

    Each keeps up to 2 to the power of ``size`` hashes; at 15, counts are off by about 0.6 %.
    """
    return roster.groupBy("year").agg(F.theta_sketch_agg("nid", size).alias("people"))


def roster_overlap(spark: SparkSession, sketches: DataFrame, grid: PeriodGrid = DEFAULT_GRID) -> DataFrame:
    """For each pair of periods, about how many people the earlier one had and how many the two share."""
    years = grid.frame(spark).select("year").join(F.broadcast(sketches), "year", "left")  # a row per period
    later = years.select(F.col("year").alias("later_year"), F.col("people").alias("later_people"))
    ahead = F.sequence(F.col("year") + grid.width, F.lit(grid.last), F.lit(grid.width))
    pairs = years.where(F.col("year") < grid.last).withColumn("later_year", F.explode(ahead)).join(F.broadcast(later), "later_year")
    number = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")
    return pairs.select("year", "later_year", number(F.col("people")).alias("n_people"),
                        number(F.theta_intersection("people", "later_people")).alias("shared"))


# Reference SQL (DuckDB, over a view named judge_export): each period against every appointment.
COMPOSITION_CUBE_SQL = f"""WITH {people.APPOINTMENTS_CTES_SQL},
a AS (SELECT party_of_appointing_president AS party, court_type, court_name, start_year, end_year,
    NULLIF(trim(k.gender, '{people.WHITESPACE}'), '') AS gender, NULLIF(trim(k.race_or_ethnicity, '{people.WHITESPACE}'), '') AS race_or_ethnicity
  FROM appointments JOIN kept k USING (nid) WHERE start_year IS NOT NULL AND party_of_appointing_president IN ('Democratic', 'Republican')),
c AS (SELECT CAST(y AS INTEGER) AS year, party, court_type, court_name, gender, race_or_ethnicity,
    grouping(court_type) AS g1, grouping(court_name) AS g2, grouping(gender) AS g3, grouping(race_or_ethnicity) AS g4,
    count(*) FILTER (start_year < y + 2 AND (end_year >= y OR end_year IS NULL)) AS n_judges,
    count(*) FILTER (start_year >= y AND start_year < y + 2) AS n_appointed,
    count(*) FILTER (end_year >= y - 2 AND end_year < y) AS n_terminated
  FROM a, range(1901, 2020, 2) t(y) GROUP BY y, party, CUBE (court_type, court_name, gender, race_or_ethnicity))
SELECT year, party, court_type, court_name, gender, race_or_ethnicity, n_judges, n_appointed, n_terminated FROM c
WHERE n_judges + n_appointed + n_terminated > 0 AND (g1 = 1 OR court_type IS NOT NULL) AND (g2 = 1 OR court_name IS NOT NULL)
  AND (g3 = 1 OR gender IS NOT NULL) AND (g4 = 1 OR race_or_ethnicity IS NOT NULL)"""
