"""Failed nominations: load the scraped sheet and count by president and period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenureflow import schemas
from tenureflow.plans import people
from tenureflow.plans.congress import period_years
from tenureflow.functions.text import clean_text, marker_flag, strip_parenthetical, text_to_bool
from tenureflow.session import broadcast_if_small

FAILED_COLUMNS = [
    "president", "congress", "congress_start_year", "congress_end_year", "nominee",
    "court_name", "nomination_date", "recess_appointment", "outcome",
]


def convert_failed_sheet(sheet: DataFrame, carry: list | None = None) -> DataFrame:
    """Typed rows of the sheet, before repeats are removed.

    The president's name drops its trailing ``(years)``; the period years are
    integers (an empty end year is NULL); the date is read from
    ``yyyy-MM-dd 00:00:00``; only the exact text ``True`` is a recess appointment.
    Nominee, court and outcome stay as given.
    """
    return sheet.select(
        strip_parenthetical("president").alias("president"),
        F.col("congress"),
        clean_text("congress_start_year").try_cast("int").alias("congress_start_year"),
        clean_text("congress_end_year").try_cast("int").alias("congress_end_year"),
        "nominee", "court_name",
        F.when(F.col("nomination_date").endswith(" 00:00:00"), F.try_to_date("nomination_date", "yyyy-MM-dd HH:mm:ss"))
        .alias("nomination_date"),
        text_to_bool("recess_appointment").alias("recess_appointment"),
        "outcome",
        *(carry or []),
    )


def load_failed_nominations(sheet: DataFrame) -> DataFrame:
    """The unsuccessful-nomination table: distinct converted rows."""
    return convert_failed_sheet(sheet).distinct()


def unreadable_rows(sheet: DataFrame) -> DataFrame:
    """Sheet rows whose president has no bracketed years or whose date text does not parse."""
    read = convert_failed_sheet(sheet, [F.struct(*sheet.columns).alias("given")])
    bad_date = clean_text("given.nomination_date").isNotNull() & F.col("nomination_date").isNull()
    return read.select("given.*", F.col("president").isNull().alias("no_bracket"), bad_date.alias("bad_date")) \
        .where("no_bracket or bad_date")


def failed_sheet_violations(sheet: DataFrame) -> DataFrame:
    """One row of rule counts over the distinct converted rows.

    ``no_bracket``: president without a bracketed suffix; ``not_null``: NULL
    president, period start or date; ``bad_date``: distinct non-blank date texts that
    did not parse, for each loaded row. No join.
    """
    unread = F.when(F.col("nomination_date").isNull(), F.col("_date_text"))
    conv = convert_failed_sheet(sheet, [clean_text("nomination_date").alias("_date_text")]) \
        .groupBy(*FAILED_COLUMNS).agg(F.count_distinct(unread).alias("_unread"))
    return conv.agg(
        F.count_if(F.col("president").isNull()).alias("no_bracket"),
        F.count_if(F.col("president").isNull() | F.col("congress_start_year").isNull()
                   | F.col("nomination_date").isNull()).alias("not_null"),
        F.coalesce(F.sum("_unread"), F.lit(0)).alias("bad_date"),
    )


def failed_by_president(failed: DataFrame, after: int = 1900) -> DataFrame:
    """Failed nominations per (president, period start) since ``after``."""
    return failed.where(F.col("congress_start_year") > F.lit(after)).groupBy(
        "president", "congress_start_year").agg(F.count(F.lit(1)).alias("count"))


def failed_by_party(failed: DataFrame, appointments: DataFrame) -> DataFrame:
    """Failed nominations per (president, party, period start).

    The party comes from the distinct (appointing president, party) pairs of
    the appointments: a president without appointments drops, and one with
    two parties counts under each. Both sides are aggregated before the
    join: nominations to one row per (president, period), so a president
    holding many rows is combined map-side, and pairs to distinct values.
    """
    pairs = appointments.select(
        F.col("appointing_president").alias("president"),
        F.col("party_of_appointing_president").alias("party")).distinct()
    per_period = failed.groupBy("president", "congress_start_year").agg(
        F.count(F.lit(1)).alias("count"), F.min("nomination_date").alias("_first"))
    j = per_period.join(pairs, "president", "inner")
    return j.orderBy("congress_start_year", "_first", "party", "president").select(
        "president", "party", "congress_start_year", "count")


def failed_detail(failed: DataFrame, congress: DataFrame) -> DataFrame:
    """Each failed nomination with its period's attributes and a later-appointed flag."""
    dim_cols = [F.col(c).alias("congress_president" if c == "president" else c) for c in schemas.CONGRESS_NAMES]
    dim = broadcast_if_small(congress.select(*dim_cols))
    j = failed.join(dim, failed["congress_start_year"] == dim["start_year"], "inner")
    cols = FAILED_COLUMNS + [("congress_president" if c == "president" else c) for c in schemas.CONGRESS_NAMES]
    return j.select(*[failed[c] if c in FAILED_COLUMNS else dim[c] for c in cols],
                    marker_flag(failed["nominee"], ["(1)", "(2)"]).alias("later_appointed"))


def failed_share_by_period(appointments: DataFrame, failed: DataFrame, congress: DataFrame) -> DataFrame:
    """Per congress: confirmed appointments against failed nominations, and the failed share."""
    confirmed = appointments.where(F.col("confirmation_date").isNotNull() & F.col("nomination_date").isNotNull())
    per_year = confirmed.groupBy(F.year("nomination_date").alias("year")).agg(F.count("*").alias("n"))
    span = ["start_year", "end_year"]  # congresses with the same years share their counts
    n_conf = period_years(congress.select(*span).distinct()).join(per_year, "year").groupBy(*span).agg(F.sum("n").alias("n_confirmed"))
    n_fail = failed.groupBy(F.col("congress_start_year").alias("start_year")).agg(
        F.count(F.lit(1)).alias("n_failed"))
    base = congress.select(*span, "president")
    out = base.join(n_conf, span, "left").join(n_fail, "start_year", "left")
    nc = F.coalesce(F.col("n_confirmed"), F.lit(0)).cast("bigint")
    nf = F.coalesce(F.col("n_failed"), F.lit(0)).cast("bigint")
    return out.select("start_year", "president", nc.alias("n_confirmed"), nf.alias("n_failed"),
                      F.try_divide(nf.cast("double"), (nf + nc).cast("double")).alias("failed_share"))


# Reference SQL (DuckDB, over a view named failed_nomination_sheet).
LOAD_FAILED_NOMINATIONS_SQL = """SELECT DISTINCT
  NULLIF(regexp_extract(president, '([\\pL\\pN_].*)[^\\pL\\pN_]\\(', 1), '') AS president,
  congress,
  TRY_CAST(NULLIF(trim(congress_start_year), '') AS INTEGER) AS congress_start_year,
  TRY_CAST(NULLIF(trim(congress_end_year), '') AS INTEGER) AS congress_end_year,
  nominee, court_name,
  TRY_CAST(TRY_STRPTIME(nomination_date, '%Y-%m-%d %H:%M:%S') AS DATE) AS nomination_date,
  coalesce(recess_appointment = 'True', false) AS recess_appointment,
  outcome
FROM failed_nomination_sheet"""

FAILED_BY_PRESIDENT_SQL = f"""WITH failed AS ({LOAD_FAILED_NOMINATIONS_SQL})
SELECT president, congress_start_year, count(*) AS count FROM failed
WHERE congress_start_year > 1900 GROUP BY president, congress_start_year"""

FAILED_BY_PARTY_SQL = f"""WITH failed AS ({LOAD_FAILED_NOMINATIONS_SQL}),
{people.APPOINTMENTS_CTES_SQL},
pairs AS (SELECT DISTINCT appointing_president, party_of_appointing_president FROM appointments)
SELECT f.president, p.party_of_appointing_president AS party, f.congress_start_year, count(*) AS count
FROM failed f JOIN pairs p ON p.appointing_president = f.president
GROUP BY f.president, p.party_of_appointing_president, f.congress_start_year"""

FAILED_DETAIL_SQL = f"""WITH failed AS ({LOAD_FAILED_NOMINATIONS_SQL}),
congress AS (SELECT DISTINCT * FROM congress_sheet)
SELECT f.*, c.title, c.time_span, c.start_year, c.end_year, c.total_senators, c.senate_democrats,
  c.senate_republicans, c.total_house, c.house_democrats, c.house_republicans, c.president AS congress_president,
  c.party_of_president, c.senate_independents, c.house_independents, c.senate_dem_caucus, c.senate_rep_caucus,
  c.senate_majority_party, c.president_party_senate_majority, c.president_party_senate_majority_perc,
  coalesce(contains(f.nominee, '(1)') OR contains(f.nominee, '(2)'), false) AS later_appointed
FROM failed f JOIN congress c ON c.start_year = f.congress_start_year"""

FAILED_SHARE_BY_PERIOD_SQL = f"""WITH failed AS ({LOAD_FAILED_NOMINATIONS_SQL}),
{people.APPOINTMENTS_CTES_SQL},
congress AS (SELECT DISTINCT * FROM congress_sheet),
conf AS (SELECT c.start_year, count(DISTINCT a.id) AS n FROM congress c JOIN appointments a
  ON a.confirmation_date IS NOT NULL AND a.nomination_date IS NOT NULL
  AND c.start_year <= year(a.nomination_date) AND year(a.nomination_date) < c.end_year GROUP BY c.start_year),
fail AS (SELECT congress_start_year AS start_year, count(*) AS n FROM failed GROUP BY congress_start_year)
SELECT c.start_year, c.president, CAST(coalesce(conf.n, 0) AS BIGINT) AS n_confirmed,
  CAST(coalesce(fail.n, 0) AS BIGINT) AS n_failed,
  CASE WHEN coalesce(conf.n, 0) + coalesce(fail.n, 0) = 0 THEN NULL
       ELSE coalesce(fail.n, 0) / (coalesce(fail.n, 0) + coalesce(conf.n, 0)) END AS failed_share
FROM congress c LEFT JOIN conf ON conf.start_year = c.start_year LEFT JOIN fail ON fail.start_year = c.start_year"""
