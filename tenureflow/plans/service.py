"""How many serve on a day, for how long, and which party has the majority of a court."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenureflow.operators.running import in_ranges, running
from tenureflow.plans import people
from tenureflow.plans.composition import PARTIES


def _days(appointments: DataFrame, by: list[str]) -> DataFrame:
    """``(by, day, n_started, n_ended)`` for every day on which an appointment starts or ends."""
    event = lambda day, started: F.struct(F.col(day).alias("day"), F.lit(started).alias("n_started"), F.lit(1 - started).alias("n_ended"))
    rows = appointments.select(*by, F.inline(F.array(event("start_date", 1), event("end_date", 0)))).where("day is not null")
    return rows.groupBy(*by, "day").agg(F.sum("n_started").alias("n_started"), F.sum("n_ended").alias("n_ended"))


def _in_office(appointments: DataFrame) -> DataFrame:
    return appointments.where("start_date is not null and (end_date is null or end_date > start_date)")


def peak_service(appointments: DataFrame) -> DataFrame:
    """How many are in office on each day that changes it, and the most there had ever been.

    Appointments that don't end after they start are left out. Starts and ends are summed
    by day before they are put in order.
    """
    days = in_ranges(_days(_in_office(appointments), []), "day")
    counted = running(days, "day", F.sum, F.col("n_started") - F.col("n_ended"), "in_office")
    return running(counted, "day", F.max, F.col("in_office"), "peak").select("day", "n_started", "n_ended", "in_office", "peak")


def latest_day(export: DataFrame) -> DataFrame:
    """One row: the calendar date of the latest run, as stored, whatever the session's time zone."""
    micros = F.max(F.unix_micros("exported_at"))
    return export.agg(F.date_from_unix_date(F.floor(micros / 86_400_000_000).cast("int")).alias("cut_off"))


def tenure_survival(appointments: DataFrame, cut_off: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of how long appointments of each court type last.

    Those still open at the cut-off count for as long as they have lasted by then and aren't
    seen to end. Appointments that start after it, or end before they start, are left
    out. Numbers of days are counted first, so the windows run over at most one row
    per court type and number of days.
    """
    known = appointments.join(F.broadcast(cut_off)).where("start_date <= cut_off and (end_date is null or end_date >= start_date)")  # one row
    ended = F.coalesce(F.col("end_date") <= F.col("cut_off"), F.lit(False))
    days = F.datediff(F.when(ended, F.col("end_date")).otherwise(F.col("cut_off")), "start_date")
    counts = known.select("court_type", days.alias("days"), ended.alias("ended")).groupBy("court_type", "days").agg(
        F.count("*").alias("n"), F.count_if("ended").alias("n_ended"))
    longer = Window.partitionBy("court_type").orderBy(F.desc("days"))
    so_far = Window.partitionBy("court_type").orderBy("days")
    lasting = counts.withColumn("at_risk", F.sum("n").over(longer)).where("n_ended > 0")
    left = 1 - F.col("n_ended") / F.col("at_risk")
    return lasting.select("court_type", "days", "at_risk", "n_ended", F.product(left).over(so_far).alias("survival"))


def majority_flips(appointments: DataFrame) -> DataFrame:
    """The days on which a court's majority passed from one party's appointees to the other's.

    On a tie, or with nobody in office, the majority stays what it was. A court's first
    majority is no flip. Starts and ends are summed by court, party and day first.
    """
    court, party = ["court_type", "court_name"], "party_of_appointing_president"
    known = _in_office(appointments).where(F.col(party).isin(*PARTIES)).where("court_type is not null and court_name is not null")
    moves = _days(known, [*court, party]).withColumn("moved", F.col("n_started") - F.col("n_ended"))
    days = moves.groupBy(*court, "day").agg(*[F.sum(F.when(F.col(party) == p, F.col("moved")).otherwise(0)).alias(p) for p in PARTIES])
    order = Window.partitionBy(*court).orderBy("day")
    one, other = (F.col(p) for p in PARTIES)
    majority: Column = F.when(one > other, PARTIES[0]).when(other > one, PARTIES[1])
    counted = days.select(*court, "day", *[F.sum(p).over(order).alias(p) for p in PARTIES]).withColumn("party", majority)
    # Days without a majority of their own change nothing, so the last one with any decides.
    changed = counted.where("party is not null").withColumn("before", F.lag("party").over(order)).where("before != party")
    return changed.select(*court, F.col("day").alias("flipped_on"), "party", F.greatest(one, other).alias("n_majority"), F.least(one, other).alias("n_minority"))


# Reference SQL (DuckDB, over a view named judge_export): each day against every appointment.
PEAK_SERVICE_SQL = f"""WITH {people.APPOINTMENTS_CTES_SQL},
a AS (SELECT * FROM appointments WHERE start_date IS NOT NULL AND (end_date IS NULL OR end_date > start_date)),
days AS (SELECT start_date AS day FROM a UNION SELECT end_date FROM a WHERE end_date IS NOT NULL),
n AS (SELECT day, count(*) FILTER (start_date = day) AS n_started, count(*) FILTER (end_date = day) AS n_ended,
    count(*) FILTER (start_date <= day AND (end_date > day OR end_date IS NULL)) AS in_office
  FROM days, a GROUP BY day)
SELECT *, max(in_office) OVER (ORDER BY day) AS peak FROM n"""

TENURE_SURVIVAL_SQL = f"""WITH {people.APPOINTMENTS_CTES_SQL},
a AS (SELECT court_type, start_date, end_date, (SELECT CAST(max(exported_at) AS DATE) FROM judge_export) AS cut_off FROM appointments),
t AS (SELECT court_type, coalesce(end_date <= cut_off, false) AS ended,
    CASE WHEN end_date <= cut_off THEN end_date ELSE cut_off END - start_date AS days
  FROM a WHERE start_date <= cut_off AND (end_date IS NULL OR end_date >= start_date)),
e AS (SELECT court_type, days, count(*) AS n_ended FROM t WHERE ended GROUP BY court_type, days),
r AS (SELECT e.*, (SELECT count(*) FROM t WHERE t.court_type IS NOT DISTINCT FROM e.court_type AND t.days >= e.days) AS at_risk FROM e)
SELECT court_type, CAST(days AS INTEGER) AS days, at_risk, n_ended,
  (SELECT product(1 - s.n_ended / s.at_risk) FROM r s WHERE s.court_type IS NOT DISTINCT FROM r.court_type AND s.days <= r.days) AS survival
FROM r"""

MAJORITY_FLIPS_SQL = f"""WITH {people.APPOINTMENTS_CTES_SQL},
a AS (SELECT court_type, court_name, party_of_appointing_president AS party, start_date, end_date FROM appointments
  WHERE start_date IS NOT NULL AND court_type IS NOT NULL AND court_name IS NOT NULL AND party_of_appointing_president IN ('Democratic', 'Republican')),
days AS (SELECT court_type, court_name, start_date AS day FROM a UNION SELECT court_type, court_name, end_date FROM a WHERE end_date IS NOT NULL),
n AS (SELECT court_type, court_name, day, count(*) FILTER (party = 'Democratic') AS d, count(*) FILTER (party = 'Republican') AS r
  FROM days JOIN a USING (court_type, court_name) WHERE start_date <= day AND (end_date > day OR end_date IS NULL) GROUP BY ALL),
m AS (SELECT *, CASE WHEN d > r THEN 'Democratic' ELSE 'Republican' END AS party FROM n WHERE d != r),
p AS (SELECT *, lag(party) OVER (PARTITION BY court_type, court_name ORDER BY day) AS before FROM m)
SELECT court_type, court_name, day AS flipped_on, party, greatest(d, r) AS n_majority, least(d, r) AS n_minority FROM p WHERE before != party"""
