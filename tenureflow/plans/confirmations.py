"""How confirmations went: votes, the days of each step, vacant seats, and the weight of the Senate margin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenureflow.operators.stats import discrete_median
from tenureflow.plans import people
from tenureflow.plans.composition import category_frame
from tenureflow.plans.congress import period_years
from tenureflow.plans.waits import WAIT_VS_MARGIN_SQL
from tenureflow.session import broadcast_if_small

# Each step of a confirmation, from one date to the next.
STAGES = [
    ("referral", "nomination_date", "committee_referral_date"),
    ("hearing", "committee_referral_date", "hearing_date"),
    ("committee", "hearing_date", "committee_action_date"),
    ("vote", "committee_action_date", "confirmation_date"),
    ("commission", "confirmation_date", "commission_date"),
]
TALLY = r"\A([0-9]{1,3})/([0-9]{1,3})\z"


def _in_period(appointments: DataFrame, congress: DataFrame, date_col: str) -> DataFrame:
    """Add ``period``, the start year of the congress sitting in the date's year; others drop."""
    years = period_years(congress).select(F.col("start_year").alias("period"), "year").distinct()
    keyed = appointments.withColumn("year", F.year(date_col))
    return keyed.join(broadcast_if_small(years), "year").drop("year")


def confirmation_votes(appointments: DataFrame, congress: DataFrame) -> DataFrame:
    """Per period of confirmation: how many were confirmed, how many with a vote tally, and the share of ayes."""
    part = lambda n: F.regexp_extract("ayes_nays", TALLY, n).try_cast("int")
    share = F.when(part(1) + part(2) > 0, part(1) / F.nullif(part(1) + part(2), F.lit(0)))
    voted = _in_period(appointments.where("confirmation_date is not null"), congress, "confirmation_date")
    return voted.select(F.col("period").alias("start_year"), share.alias("share")).groupBy("start_year").agg(
        F.count("*").alias("n_confirmed"), F.count("share").alias("n_tallied"),
        F.avg("share").alias("mean_aye_share"), F.min("share").alias("min_aye_share"))


def stage_waits(appointments: DataFrame, congress: DataFrame) -> DataFrame:
    """Median days of each step per period of nomination; a step lacking a date is left out."""
    steps = F.array(*[F.struct(F.lit(name).alias("stage"), F.datediff(end, start).alias("days")) for name, start, end in STAGES])
    timed = _in_period(appointments, congress, "nomination_date").select(F.col("period").alias("start_year"), F.inline(steps))
    return timed.where("days is not null").groupBy("start_year", "stage").agg(
        F.count("*").alias("n"), discrete_median("days").alias("median_days"))


def seat_vacancies(appointments: DataFrame) -> DataFrame:
    """Days between one holder of a seat and the next; negative when they overlap."""
    order = Window.partitionBy("seat_id").orderBy("start_date", "id")
    held = appointments.where("seat_id is not null and start_date is not null").select(
        "id", "seat_id", F.lag("id").over(order).alias("previous_id"),
        F.lag("end_date").over(order).alias("vacant_from"), F.col("start_date").alias("filled_on"))
    return held.where("previous_id is not null").withColumn("vacancy_days", F.datediff("filled_on", "vacant_from"))


def margin_correlation(spark: SparkSession, by_margin: DataFrame) -> DataFrame:
    """Correlation and least-squares line of waits on the Senate margin as it is, its exponential and its logarithm.

    The logarithm leaves out margins that aren't positive. With fewer than two distinct
    margins nothing is fitted; equal waits have no correlation.
    """
    m, y = F.col("president_party_senate_majority_perc"), F.col("days_to_confirm").cast("double")
    scales = {"margin": m, "exp": F.exp(m), "log": F.when(m > 0, F.ln(m))}
    pairs = by_margin.select(m.alias("m"), y.alias("y"), F.inline(F.array(*[
        F.struct(F.lit(name).alias("scale"), x.alias("x")) for name, x in scales.items()]))).where("x is not null")
    varied = F.min("m") < F.max("m")
    fitted = pairs.groupBy("scale").agg(
        F.count("*").alias("n"),
        F.when(varied & (F.min("y") < F.max("y")), F.corr("x", "y")).alias("correlation"),
        F.when(varied, F.regr_slope("y", "x")).alias("slope"),
        F.when(varied, F.regr_intercept("y", "x")).alias("intercept"))
    return category_frame(spark, "scale", scales).join(F.broadcast(fitted), "scale", "left").na.fill(0, ["n"])


# Reference SQL (DuckDB, over views judge_export and congress_sheet).
CONFIRMATION_VOTES_SQL = f"""WITH {people.APPOINTMENTS_CTES_SQL},
c AS (SELECT DISTINCT start_year, end_year FROM congress_sheet),
v AS (SELECT DISTINCT c.start_year, a.id,
    CASE WHEN regexp_full_match(a.ayes_nays, '[0-9]{{1,3}}/[0-9]{{1,3}}') THEN CAST(split_part(a.ayes_nays, '/', 1) AS DOUBLE) END AS ayes,
    CASE WHEN regexp_full_match(a.ayes_nays, '[0-9]{{1,3}}/[0-9]{{1,3}}') THEN CAST(split_part(a.ayes_nays, '/', 2) AS DOUBLE) END AS nays
  FROM appointments a JOIN c ON c.start_year <= year(a.confirmation_date) AND year(a.confirmation_date) < c.end_year)
SELECT start_year, count(*) AS n_confirmed, count(*) FILTER (ayes + nays > 0) AS n_tallied,
  avg(ayes / (ayes + nays)) FILTER (ayes + nays > 0) AS mean_aye_share,
  min(ayes / (ayes + nays)) FILTER (ayes + nays > 0) AS min_aye_share
FROM v GROUP BY start_year"""

STAGE_WAITS_SQL = f"""WITH {people.APPOINTMENTS_CTES_SQL},
c AS (SELECT DISTINCT start_year, end_year FROM congress_sheet),
s AS ({" UNION ALL ".join(f"SELECT id, nomination_date AS nominated, '{name}' AS stage, {end} - {start} AS days FROM appointments" for name, start, end in STAGES)}),
d AS (SELECT DISTINCT c.start_year, s.id, s.stage, s.days FROM s JOIN c
  ON c.start_year <= year(s.nominated) AND year(s.nominated) < c.end_year WHERE s.days IS NOT NULL)
SELECT start_year, stage, count(*) AS n, CAST(quantile_disc(days, 0.5) AS INTEGER) AS median_days FROM d GROUP BY start_year, stage"""

SEAT_VACANCIES_SQL = f"""WITH {people.APPOINTMENTS_CTES_SQL},
h AS (SELECT *, row_number() OVER (PARTITION BY seat_id ORDER BY start_date, id) AS place
  FROM appointments WHERE seat_id IS NOT NULL AND start_date IS NOT NULL)
SELECT b.id, b.seat_id, a.id AS previous_id, a.end_date AS vacant_from, b.start_date AS filled_on,
  CAST(b.start_date - a.end_date AS INTEGER) AS vacancy_days
FROM h b JOIN h a ON a.seat_id = b.seat_id AND a.place = b.place - 1"""

MARGIN_CORRELATION_SQL = f"""WITH p AS (SELECT days_to_confirm AS y, president_party_senate_majority_perc AS m FROM ({WAIT_VS_MARGIN_SQL})),
x AS (SELECT 'margin' AS scale, m AS x, y FROM p UNION ALL SELECT 'exp', exp(m), y FROM p
  UNION ALL SELECT 'log', ln(m), y FROM p WHERE m > 0)
SELECT scale, count(*) AS n, corr(y, x) AS correlation, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
FROM x GROUP BY scale"""
