"""Period series of appointments: serving, appointed and terminated counts.

``n_judges`` counts appointments serving at any time in the period,
``n_appointed`` those starting in it, and ``n_terminated`` those that ended in
the *previous* period, so that for well-formed intervals
``n_judges(y) = n_judges(y - w) + n_appointed(y) - n_terminated(y)``.
Counts are of appointments, not people.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenureflow.operators.intervals import DEFAULT_GRID, PeriodGrid, dense_counts, period_events, sparse_counts
from tenureflow.plans import people

PARTIES = ("Democratic", "Republican")


def category_frame(spark: SparkSession, name: str, values) -> DataFrame:
    """A one-column frame of literal category values, built inside the JVM."""
    return spark.range(1).select(F.explode(F.array(*[F.lit(v) for v in values])).alias(name))


def filter_courts(appointments: DataFrame, court_type: str | None = None,
                  court_name: str | None = None) -> DataFrame:
    """Keep one court type and/or court name; an empty or missing choice keeps all."""
    if court_type:
        appointments = appointments.where(F.col("court_type") == F.lit(court_type))
    if court_name:
        appointments = appointments.where(F.col("court_name") == F.lit(court_name))
    return appointments


def _party_events(appointments: DataFrame, grid: PeriodGrid, point_in_time: bool = False) -> DataFrame:
    facts = appointments.select(F.col("party_of_appointing_president").alias("party"), "start_year", "end_year")
    facts = facts.where(F.col("party").isin(*PARTIES))
    return period_events(facts, ["party"], grid, point_in_time=point_in_time)


def composition_by_period(spark: SparkSession, appointments: DataFrame,
                          grid: PeriodGrid = DEFAULT_GRID, court_type: str | None = None,
                          court_name: str | None = None) -> DataFrame:
    """Dense series per period and party: every grid cell appears, empty ones as 0.

    Court filters remove appointments, never grid rows; parties other than
    the two on the grid do not appear.
    """
    facts = filter_courts(appointments, court_type, court_name)
    events = F.broadcast(_party_events(facts, grid))
    counts = dense_counts(events, category_frame(spark, "party", PARTIES), ["party"], grid)
    return counts.select(
        "year", "party",
        F.col("serving").alias("n_judges"),
        F.col("appointed").alias("n_appointed"),
        F.col("terminated").alias("n_terminated"),
    )


def busiest_court(appointments: DataFrame) -> DataFrame:
    """One row: the court name with the most appointments (ties: smallest name)."""
    counts = (appointments.where(F.col("start_year").isNotNull() & F.col("court_name").isNotNull())
              .groupBy("court_name").count())
    return counts.orderBy(F.desc("count"), F.asc("court_name")).limit(1).select("court_name")


def composition_top_court(spark: SparkSession, appointments: DataFrame,
                          grid: PeriodGrid = DEFAULT_GRID) -> DataFrame:
    """The dense series restricted to the busiest court, named on every row."""
    top = busiest_court(appointments)
    # A single-row frame: broadcasting it is bounded by construction.
    facts = appointments.join(F.broadcast(top), "court_name", "left_semi")
    series = composition_by_period(spark, facts, grid)
    return series.join(F.broadcast(top), how="left").select(
        "year", "party", "n_judges", "n_appointed", "n_terminated", "court_name")


def composition_by_court(appointments: DataFrame, grid: PeriodGrid = DEFAULT_GRID) -> DataFrame:
    """Sparse series per (court type, court name, party); all-zero rows left out.

    A NULL court type or name is a key of its own. Summed over courts it gives
    :func:`composition_by_period`.
    """
    by = ["court_type", "court_name", "party"]
    facts = appointments.select("court_type", "court_name",
                                F.col("party_of_appointing_president").alias("party"),
                                "start_year", "end_year").where(F.col("party").isin(*PARTIES))
    counts = sparse_counts(period_events(facts, by, grid), by, grid)
    return counts.select(
        "year", *by,
        F.col("terminated").alias("n_terminated"),
        F.col("appointed").alias("n_appointed"),
        F.col("serving").alias("n_judges"),
    )


def demographics(appointments: DataFrame, grid: PeriodGrid = DEFAULT_GRID) -> DataFrame:
    """Sparse series per party, gender and race or ethnicity, with each group's share of its party's judges.

    ``appointments`` carries both fields of its person; NULL is a value of its own.
    """
    by = ["party", "gender", "race_or_ethnicity"]
    facts = appointments.withColumn("party", F.col("party_of_appointing_president")).where(F.col("party").isin(*PARTIES))
    counts = sparse_counts(period_events(facts.select(*by, "start_year", "end_year"), by, grid), by, grid)
    whole = F.sum("serving").over(Window.partitionBy("year", "party"))
    return counts.select(
        "year", *by, F.col("serving").alias("n_judges"), F.col("appointed").alias("n_appointed"),
        F.col("terminated").alias("n_terminated"), F.when(whole > 0, F.col("serving") / F.nullif(whole, F.lit(0))).alias("share"))


def composition_by_court_type(spark: SparkSession, appointments: DataFrame,
                              grid: PeriodGrid = DEFAULT_GRID) -> DataFrame:
    """Dense series for every court type present, crossed with both parties."""
    facts = appointments.where(F.col("court_type").isNotNull()).select(
        "court_type", F.col("party_of_appointing_president").alias("party"), "start_year", "end_year")
    types = facts.where(F.col("start_year").isNotNull()).select("court_type").distinct()
    cells = types.select("court_type", F.explode(F.array(*[F.lit(p) for p in PARTIES])).alias("party"))
    events = period_events(facts.where(F.col("party").isin(*PARTIES)), ["court_type", "party"], grid)
    counts = dense_counts(events, cells, ["court_type", "party"], grid)
    return counts.select(
        "year", "court_type", "party",
        F.col("serving").alias("n_judges"),
        F.col("appointed").alias("n_appointed"),
        F.col("terminated").alias("n_terminated"),
    )


def slice_totals(spark: SparkSession, by_court: DataFrame, court_type: str, year: int) -> DataFrame:
    """The three measures summed per party over one court type in one period.

    Both parties always appear; an empty slice gives zeros.
    """
    part = by_court.where((F.col("court_type") == F.lit(court_type)) & (F.col("year") == F.lit(year)))
    sums = part.groupBy("party").agg(
        F.sum("n_terminated").alias("n_terminated"),
        F.sum("n_appointed").alias("n_appointed"),
        F.sum("n_judges").alias("n_judges"),
    )
    parties = category_frame(spark, "party", PARTIES)
    out = parties.join(F.broadcast(sums), "party", "left")
    return out.select(
        "party",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_terminated", "n_appointed", "n_judges")],
    )


def headcount_change(spark: SparkSession, appointments: DataFrame, grid: PeriodGrid = DEFAULT_GRID) -> DataFrame:
    """Appointments in office at the start of each period, and the change since the last one."""
    events = F.broadcast(_party_events(appointments, grid, point_in_time=True))
    counts = dense_counts(events, category_frame(spark, "party", PARTIES), ["party"], grid)
    w = Window.partitionBy("party").orderBy("year")
    return counts.select(
        "year", "party", F.col("serving").alias("count"),
        F.coalesce(F.col("serving") - F.lag("serving").over(w), F.lit(0)).cast("bigint").alias("delta"),
    )


def court_headcount_change(appointments: DataFrame, grid: PeriodGrid = DEFAULT_GRID) -> DataFrame:
    """Appointments in office at the start of each period per court type and party, and the change."""
    facts = appointments.where(F.col("court_type").isNotNull() & F.col("start_year").isNotNull()).select(
        "court_type", F.col("party_of_appointing_president").alias("party"), "start_year", "end_year")
    cells = facts.select("court_type").distinct().select("court_type", F.explode(F.array(*[F.lit(p) for p in PARTIES])).alias("party"))
    events = period_events(facts.where(F.col("party").isin(*PARTIES)), ["court_type", "party"], grid, point_in_time=True)
    counts = dense_counts(events, cells, ["court_type", "party"], grid)
    before = F.lag("serving").over(Window.partitionBy("court_type", "party").orderBy("year"))
    return counts.select("year", "court_type", "party", F.col("serving").alias("count"),
                         F.coalesce(F.col("serving") - before, F.lit(0)).cast("bigint").alias("delta"))


def total_headcount(headcount: DataFrame) -> DataFrame:
    """Both parties' point-in-time counts summed per period."""
    return headcount.groupBy("year").agg(F.sum("count").cast("bigint").alias("total_judges"))


def with_margin(headcount: DataFrame, congress: DataFrame) -> DataFrame:
    """Each headcount row beside the Senate margin of the congress starting that year.

    A start year shared by several congress rows takes the one with the
    smallest title, so every headcount row appears exactly once.
    """
    margins = congress.groupBy("start_year").agg(
        F.min_by(F.struct("president_party_senate_majority", "president_party_senate_majority_perc"),
                 "title").alias("m"))
    out = headcount.join(margins, headcount["year"] == margins["start_year"], "left")
    return out.select("year", "party", "count", "delta",
                      F.col("m.president_party_senate_majority").alias("president_party_senate_majority"),
                      F.col("m.president_party_senate_majority_perc").alias("president_party_senate_majority_perc"))


def series_arrays(series: DataFrame) -> DataFrame:
    """One row per party: year-ordered arrays of years and of each measure."""
    s = F.sort_array(F.collect_list(F.struct("year", "n_judges", "n_appointed", "n_terminated")))
    return series.groupBy("party").agg(s.alias("s")).select(
        "party",
        F.col("s.year").alias("years"),
        F.col("s.n_judges").alias("n_judges"),
        F.col("s.n_appointed").alias("n_appointed"),
        F.col("s.n_terminated").alias("n_terminated"),
    )


def series_extent(headcount: DataFrame, series: DataFrame, appointments: DataFrame,
                  grid: PeriodGrid = DEFAULT_GRID) -> DataFrame:
    """Global extremes used to scale charts, in one aggregation over a union."""
    parts = (
        headcount.select("count", "delta")
        .unionByName(series.select("n_judges"), allowMissingColumns=True)
        .unionByName(appointments.select("days_to_confirm"), allowMissingColumns=True)
    )
    return parts.agg(
        F.greatest(F.max("count"), F.lit(0)).cast("bigint").alias("max_count"),
        F.least(F.min("delta"), F.lit(0)).cast("bigint").alias("min_delta"),
        F.greatest(F.max("n_judges"), F.lit(0)).cast("bigint").alias("max_n_judges"),
        F.lit(grid.first).alias("first_year"),
        F.lit(grid.last).alias("last_year"),
        F.max("days_to_confirm").cast("int").alias("max_days_to_confirm"),
    )


def line_graph_entries(by_court: DataFrame) -> DataFrame:
    """Court-grain rows nested per year, sorted by type, name and party (NULLs first)."""
    entry = F.struct("court_type", "court_name", "party", "n_terminated", "n_appointed", "n_judges")
    return by_court.groupBy("year").agg(F.sort_array(F.collect_list(entry)).alias("entries"))


# Reference SQL (DuckDB, over a view named judge_export) for the period
# series, with the literal interval predicates joined against the grid; it
# checks the event rewrite independently.
_GRID_SQL = """grid AS (SELECT CAST(y AS INTEGER) AS year, p AS party
  FROM range(1901, 2020, 2) t(y) CROSS JOIN (VALUES ('Democratic'), ('Republican')) v(p)),
facts AS (SELECT party_of_appointing_president AS party, court_type, court_name, start_year AS s, end_year AS e
  FROM appointments WHERE start_year IS NOT NULL)"""

COMPOSITION_BY_PERIOD_SQL = f"""WITH {people.APPOINTMENTS_CTES_SQL},
{_GRID_SQL}
SELECT g.year, g.party,
  CAST(count(*) FILTER (WHERE f.s < g.year + 2 AND (f.e >= g.year OR f.e IS NULL)) AS BIGINT) AS n_judges,
  CAST(count(*) FILTER (WHERE f.s >= g.year AND f.s < g.year + 2) AS BIGINT) AS n_appointed,
  CAST(count(*) FILTER (WHERE f.e >= g.year - 2 AND f.e < g.year) AS BIGINT) AS n_terminated
FROM grid g LEFT JOIN facts f ON f.party = g.party
GROUP BY g.year, g.party"""

COMPOSITION_APPEALS_COURTS_SQL = COMPOSITION_BY_PERIOD_SQL.replace(
    "FROM appointments WHERE start_year IS NOT NULL",
    "FROM appointments WHERE start_year IS NOT NULL AND court_type = 'U.S. Court of Appeals'")

HEADCOUNT_CHANGE_SQL = f"""WITH {people.APPOINTMENTS_CTES_SQL},
{_GRID_SQL},
counts AS (SELECT g.year, g.party,
  CAST(count(*) FILTER (WHERE f.s <= g.year AND (f.e > g.year OR f.e IS NULL)) AS BIGINT) AS count
  FROM grid g LEFT JOIN facts f ON f.party = g.party GROUP BY g.year, g.party)
SELECT year, party, count,
  CAST(coalesce(count - lag(count) OVER (PARTITION BY party ORDER BY year), 0) AS BIGINT) AS delta
FROM counts"""

TOTAL_HEADCOUNT_SQL = f"""WITH h AS ({HEADCOUNT_CHANGE_SQL})
SELECT year, CAST(sum(count) AS BIGINT) AS total_judges FROM h GROUP BY year"""

COMPOSITION_BY_COURT_SQL = f"""WITH {people.APPOINTMENTS_CTES_SQL},
{_GRID_SQL},
courts AS (SELECT DISTINCT court_type, court_name, party FROM facts WHERE party IN ('Democratic', 'Republican')),
cells AS (SELECT g.year, c.court_type, c.court_name, c.party FROM grid g JOIN courts c ON c.party = g.party),
counts AS (SELECT c.year, c.court_type, c.court_name, c.party,
  CAST(count(f.s) FILTER (WHERE f.e >= c.year - 2 AND f.e < c.year) AS BIGINT) AS n_terminated,
  CAST(count(f.s) FILTER (WHERE f.s >= c.year AND f.s < c.year + 2) AS BIGINT) AS n_appointed,
  CAST(count(f.s) FILTER (WHERE f.s < c.year + 2 AND (f.e >= c.year OR f.e IS NULL)) AS BIGINT) AS n_judges
  FROM cells c LEFT JOIN facts f ON f.party = c.party
    AND f.court_type IS NOT DISTINCT FROM c.court_type AND f.court_name IS NOT DISTINCT FROM c.court_name
  GROUP BY c.year, c.court_type, c.court_name, c.party)
SELECT * FROM counts WHERE n_terminated > 0 OR n_appointed > 0 OR n_judges > 0"""

COURT_SLICE_TOTALS_SQL = f"""WITH c AS ({COMPOSITION_BY_COURT_SQL}),
parties AS (SELECT * FROM (VALUES ('Democratic'), ('Republican')) v(party)),
s AS (SELECT party, sum(n_terminated) AS t, sum(n_appointed) AS a, sum(n_judges) AS j
  FROM c WHERE court_type = 'U.S. District Court' AND year = 1955 GROUP BY party)
SELECT p.party, CAST(coalesce(s.t, 0) AS BIGINT) AS n_terminated, CAST(coalesce(s.a, 0) AS BIGINT) AS n_appointed,
  CAST(coalesce(s.j, 0) AS BIGINT) AS n_judges
FROM parties p LEFT JOIN s ON s.party = p.party"""

COMPOSITION_BY_COURT_TYPE_SQL = f"""WITH {people.APPOINTMENTS_CTES_SQL},
{_GRID_SQL},
types AS (SELECT DISTINCT court_type FROM facts WHERE court_type IS NOT NULL),
cells AS (SELECT g.year, t.court_type, g.party FROM grid g CROSS JOIN types t)
SELECT c.year, c.court_type, c.party,
  CAST(count(f.s) FILTER (WHERE f.s < c.year + 2 AND (f.e >= c.year OR f.e IS NULL)) AS BIGINT) AS n_judges,
  CAST(count(f.s) FILTER (WHERE f.s >= c.year AND f.s < c.year + 2) AS BIGINT) AS n_appointed,
  CAST(count(f.s) FILTER (WHERE f.e >= c.year - 2 AND f.e < c.year) AS BIGINT) AS n_terminated
FROM cells c LEFT JOIN facts f ON f.party = c.party AND f.court_type = c.court_type
GROUP BY c.year, c.court_type, c.party"""

COMPOSITION_TOP_COURT_SQL = f"""WITH {people.APPOINTMENTS_CTES_SQL},
{_GRID_SQL},
top AS (SELECT court_name FROM facts WHERE court_name IS NOT NULL
  GROUP BY court_name ORDER BY count(*) DESC, court_name ASC LIMIT 1)
SELECT g.year, g.party,
  CAST(count(f.s) FILTER (WHERE f.s < g.year + 2 AND (f.e >= g.year OR f.e IS NULL)) AS BIGINT) AS n_judges,
  CAST(count(f.s) FILTER (WHERE f.s >= g.year AND f.s < g.year + 2) AS BIGINT) AS n_appointed,
  CAST(count(f.s) FILTER (WHERE f.e >= g.year - 2 AND f.e < g.year) AS BIGINT) AS n_terminated,
  (SELECT court_name FROM top) AS court_name
FROM grid g LEFT JOIN facts f ON f.party = g.party AND f.court_name = (SELECT court_name FROM top)
GROUP BY g.year, g.party"""

HEADCOUNT_WITH_MARGIN_SQL = f"""WITH h AS ({HEADCOUNT_CHANGE_SQL}),
congress AS (SELECT DISTINCT * FROM congress_sheet),
m AS (SELECT start_year, arg_min(president_party_senate_majority, title) AS margin,
    arg_min(president_party_senate_majority_perc, title) AS perc FROM congress GROUP BY start_year)
SELECT h.year, h.party, h.count, h.delta, m.margin AS president_party_senate_majority,
  m.perc AS president_party_senate_majority_perc
FROM h LEFT JOIN m ON m.start_year = h.year"""

SERIES_EXTENT_SQL = f"""WITH h AS ({HEADCOUNT_CHANGE_SQL}),
c AS ({COMPOSITION_BY_PERIOD_SQL}),
{people.APPOINTMENTS_CTES_SQL}
SELECT CAST(greatest((SELECT max(count) FROM h), 0) AS BIGINT) AS max_count,
  CAST(least((SELECT min(delta) FROM h), 0) AS BIGINT) AS min_delta,
  CAST(greatest((SELECT max(n_judges) FROM c), 0) AS BIGINT) AS max_n_judges,
  1901 AS first_year, 2019 AS last_year,
  (SELECT max(days_to_confirm) FROM appointments) AS max_days_to_confirm"""

DEMOGRAPHICS_SQL = f"""WITH {people.APPOINTMENTS_CTES_SQL},
j AS ({people.JUDGE_TABLE_SQL}),
a AS (SELECT a.party_of_appointing_president AS party, j.gender, j.race_or_ethnicity, a.start_year AS s, a.end_year AS e
  FROM appointments a JOIN j ON j.nid = a.nid
  WHERE a.party_of_appointing_president IN ('Democratic', 'Republican') AND a.start_year IS NOT NULL),
c AS (SELECT CAST(y AS INTEGER) AS year, party, gender, race_or_ethnicity,
    count(*) FILTER (s < y + 2 AND (e >= y OR e IS NULL)) AS n_judges,
    count(*) FILTER (s >= y AND s < y + 2) AS n_appointed, count(*) FILTER (e >= y - 2 AND e < y) AS n_terminated
  FROM a, range(1901, 2020, 2) g(y) GROUP BY ALL)
SELECT *, n_judges / NULLIF(sum(n_judges) OVER (PARTITION BY year, party), 0) AS share
FROM c WHERE n_judges + n_appointed + n_terminated > 0"""
