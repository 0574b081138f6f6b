"""Rosters of each period and the schools their members attended.

A roster lists the appointments serving during a period (any overlap), one
entry per appointment, so a person promoted within a period appears twice and
so do their schools. Degree counts are computed in long form; nested arrays
are a last formatting step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenureflow import schemas
from tenureflow.functions.text import clean_text
from tenureflow.operators.intervals import DEFAULT_GRID, PeriodGrid, period_events, period_members, sparse_counts
from tenureflow.operators.reshape import filled_slots, present_slots
from tenureflow.plans import people
from tenureflow.plans.composition import PARTIES

JD = "j.d."


def period_roster(appointments: DataFrame, grid: PeriodGrid = DEFAULT_GRID) -> DataFrame:
    """One row per (period, serving appointment): ``year``, ``id``, ``nid``, ``party``."""
    facts = appointments.where(F.col("party_of_appointing_president").isin(*PARTIES)).select(
        "id", "nid", F.col("party_of_appointing_president").alias("party"), "start_year", "end_year")
    return period_members(facts, ["id", "nid", "party"], grid)


def school_counts(kept: DataFrame, grid: PeriodGrid = DEFAULT_GRID) -> DataFrame:
    """Per (period, school): degrees of those serving, all and J.D. only.

    Appointments and degrees sit on the same kept row, so they are paired there. Each
    pair becomes a few events on the period grid, summed by school: no join, and no row
    for each period served. A NULL school is a key of its own.
    """
    slots = present_slots(kept.columns, schemas.EDUCATION_FIELDS, schemas.EDUCATION_SLOTS)
    degrees = F.transform(filled_slots(kept.columns, schemas.EDUCATION_FIELDS, slots, clean_text), lambda d: F.struct(
        d["school"].alias("school"), F.coalesce(F.lower(d["degree"]) == JD, F.lit(False)).alias("is_jd")))
    served = people.appointment_table(kept.withColumn("degrees", degrees), carry=["degrees"])
    pairs = served.where(F.col("party_of_appointing_president").isin(*PARTIES)).select("start_year", "end_year", F.inline("degrees"))
    counts = sparse_counts(period_events(pairs, ["school", "is_jd"], grid), ["school", "is_jd"], grid)
    return counts.groupBy("year", "school").agg(
        F.sum("serving").cast("bigint").alias("count_all"),
        F.sum(F.when(F.col("is_jd"), F.col("serving")).otherwise(0)).cast("bigint").alias("count_jd"),
    )


def schools_by_period(spark: SparkSession, roster: DataFrame, counts: DataFrame,
                      grid: PeriodGrid = DEFAULT_GRID) -> DataFrame:
    """Nested export: per period, roster size, sorted nids and per-school counts.

    Every period appears; an empty one has count 0 and empty arrays.
    """
    entry = F.struct(F.col("school").alias("id"), F.col("count_all").alias("count"))
    entry_jd = F.struct(F.col("school").alias("id"), F.col("count_jd").alias("count"))
    nested = counts.groupBy("year").agg(
        F.sort_array(F.collect_list(F.when(F.col("count_all") > 0, entry))).alias("school_count_all"),
        F.sort_array(F.collect_list(F.when(F.col("count_jd") > 0, entry_jd))).alias("school_count_jd"),
    )
    members = roster.groupBy("year").agg(
        F.count(F.lit(1)).alias("count"),
        F.sort_array(F.collect_list("nid")).alias("nid_serving_in_year"),
    )
    years = grid.frame(spark).select("year")
    out = years.join(members, "year", "left").join(nested, "year", "left")
    empty_ids = F.array().cast("array<bigint>")
    empty_schools = F.array().cast("array<struct<id:string,count:bigint>>")
    return out.select(
        "year",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.coalesce(F.col("nid_serving_in_year"), empty_ids).alias("nid_serving_in_year"),
        F.coalesce(F.col("school_count_all"), empty_schools).alias("school_count_all"),
        F.coalesce(F.col("school_count_jd"), empty_schools).alias("school_count_jd"),
    )


def school_counts_long(counts: DataFrame) -> DataFrame:
    """Long form of the school counts: rows with a positive all-degree count."""
    return counts.where(F.col("count_all") > 0).select("year", "school", "count_all", "count_jd")


def _with_share(counts: DataFrame, count: str) -> DataFrame:
    """Each school's ``count`` and its share of the period's total (one row per period, broadcast)."""
    c = counts.where(F.col(count) > 0).select("year", "school", F.col(count).alias("count"))
    total = c.groupBy("year").agg(F.sum("count").alias("total"))
    return c.join(F.broadcast(total), "year").select("year", "school", "count", (F.col("count") / F.col("total")).alias("share"))


def school_share_by_period(counts: DataFrame) -> DataFrame:
    """Each school's share of all degrees of the period's roster."""
    return _with_share(counts, "count_all")


def latest_school_share(counts: DataFrame, grid: PeriodGrid = DEFAULT_GRID, back: int = 0) -> DataFrame:
    """J.D. degrees by school in the last period, or ``back`` periods before it, with each school's share."""
    return _with_share(counts.where(F.col("year") == F.lit(grid.last - back * grid.width)), "count_jd").drop("year")


def approx_distinct_schools(spark: SparkSession, counts: DataFrame,
                            grid: PeriodGrid = DEFAULT_GRID, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct schools among each period's members (HyperLogLog++).

    Memory per period is fixed by ``rsd`` however many schools there are.
    """
    est = counts.where("count_all > 0").groupBy("year").agg(F.approx_count_distinct("school", rsd).alias("distinct_schools"))
    years = grid.frame(spark).select("year")
    return years.join(est, "year", "left").select(
        "year", F.coalesce(F.col("distinct_schools"), F.lit(0)).cast("bigint").alias("distinct_schools"))


def roster_diff(appointments: DataFrame, before: int, after: int, grid: PeriodGrid = DEFAULT_GRID) -> DataFrame:
    """People in exactly one of two periods' rosters: ``left`` or ``joined``.

    Only the two periods are tested on each appointment. One aggregation by person, no join.
    """
    serves = lambda y: F.bool_or((F.col("start_year") < y + grid.width) & (F.col("end_year").isNull() | (F.col("end_year") >= y)))
    known = appointments.where(F.col("start_year").isNotNull() & F.col("party_of_appointing_president").isin(*PARTIES))
    r = known.groupBy("nid").agg(serves(before).alias("a"), serves(after).alias("b")).where("a != b")
    return r.select("nid", F.when(F.col("a"), "left").otherwise("joined").alias("side"))


# Court types of historical circuit courts that the filter catalogue omits.
RETIRED_COURT_TYPES = ("U.S. Circuit Court (1801-1802)", "U.S. Circuit Court (1869-1911)")


def court_catalog(appointments: DataFrame, since: int = 1900) -> DataFrame:
    """Distinct modern (court type, court name) pairs offered as filters."""
    a = appointments.where(
        (F.col("start_year") >= F.lit(since)) & F.col("court_type").isNotNull() & F.col("court_name").isNotNull()
        & ~F.col("court_type").isin(*RETIRED_COURT_TYPES))
    return a.select("court_type", "court_name").distinct()


def court_name_options(catalog: DataFrame) -> DataFrame:
    """The court names each choice of the dashboard's type filter offers, numbered in code-point order.

    A NULL choice stands for all types. The catalogue has a row per court, so the
    numbering of one choice stays small.
    """
    choice = F.explode(F.array("court_type", F.lit(None).cast("string"))).alias("court_type_select")
    order = Window.partitionBy("court_type_select").orderBy("court_name")
    return catalog.select(choice, "court_name").select(
        "court_type_select", (F.row_number().over(order) - 1).alias("position"), "court_name")


def court_names_by_type(catalog: DataFrame) -> DataFrame:
    """Court names per court type, sorted in code-point order."""
    return catalog.groupBy("court_type").agg(F.sort_array(F.collect_list("court_name")).alias("court_names"))


# Reference SQL (DuckDB, over a view named judge_export) for rosters and
# school counts, with the literal overlap predicate.
_ROSTER_CTES_SQL = f"""{people.APPOINTMENTS_CTES_SQL},
years AS (SELECT CAST(y AS INTEGER) AS year FROM range(1901, 2020, 2) t(y)),
roster AS (SELECT g.year, a.id, a.nid, a.party_of_appointing_president AS party
  FROM years g JOIN appointments a
    ON a.start_year IS NOT NULL AND a.start_year < g.year + 2 AND (a.end_year >= g.year OR a.end_year IS NULL)
  WHERE a.party_of_appointing_president IN ('Democratic', 'Republican'))"""

PERIOD_ROSTER_SQL = f"WITH {_ROSTER_CTES_SQL}\nSELECT year, id, nid, party FROM roster"

SCHOOL_COUNTS_LONG_SQL = f"""WITH {_ROSTER_CTES_SQL},
edu AS ({people.EDUCATION_TABLE_SQL})
SELECT r.year, e.school, CAST(count(*) AS BIGINT) AS count_all,
  CAST(count(*) FILTER (WHERE lower(e.degree) = '{JD}') AS BIGINT) AS count_jd
FROM roster r JOIN edu e ON e.nid = r.nid
GROUP BY r.year, e.school"""

COURT_CATALOG_SQL = f"""WITH {people.APPOINTMENTS_CTES_SQL}
SELECT DISTINCT court_type, court_name FROM appointments
WHERE start_year >= 1900 AND court_type IS NOT NULL AND court_name IS NOT NULL
  AND court_type NOT IN ('U.S. Circuit Court (1801-1802)', 'U.S. Circuit Court (1869-1911)')"""

ROSTER_DIFF_SQL = f"""WITH {_ROSTER_CTES_SQL},
a AS (SELECT DISTINCT nid FROM roster WHERE year = 2015),
b AS (SELECT DISTINCT nid FROM roster WHERE year = 2017)
SELECT nid, 'left' AS side FROM a WHERE nid NOT IN (SELECT nid FROM b)
UNION ALL
SELECT nid, 'joined' AS side FROM b WHERE nid NOT IN (SELECT nid FROM a)"""

SCHOOL_SHARE_BY_PERIOD_SQL = f"""WITH s AS ({SCHOOL_COUNTS_LONG_SQL})
SELECT year, school, count_all AS count, count_all / sum(count_all) OVER (PARTITION BY year) AS share FROM s"""

LATEST_SCHOOL_SHARE_SQL = f"""WITH s AS ({SCHOOL_COUNTS_LONG_SQL})
SELECT school, count_jd AS count, count_jd / sum(count_jd) OVER () AS share
FROM s WHERE year = 2019 AND count_jd > 0"""
