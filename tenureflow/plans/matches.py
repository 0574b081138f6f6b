"""Failed nominees who later reached the bench, matched by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenureflow.functions.text import WHITESPACE, clean_text
from tenureflow.plans import people
from tenureflow.plans.failed import FAILED_COLUMNS, LOAD_FAILED_NOMINATIONS_SQL

NAME_FIELDS = ["first_name", "middle_name", "last_name", "suffix"]


def comparable_name(name: Column) -> Column:
    """Lower case, without full stops, each run of white space one space; NULL when nothing is left."""
    return clean_text(F.regexp_replace(F.replace(F.lower(name), F.lit("."), F.lit("")), f"[{WHITESPACE}]+", " "))


def name_forms() -> Column:
    """The ways to write a person's name: with the middle name, its initial or neither, and with or without the suffix."""
    first, middle, last, suffix = (comparable_name(F.col(c)) for c in NAME_FIELDS)
    join = lambda *parts: F.concat(*[x for p in parts for x in (F.lit(" "), p)][1:])  # NULL if a part is
    plain = [join(first, last), join(first, F.left(middle, F.lit(1)), last), join(first, middle, last)]
    return F.array_distinct(F.array_compact(F.array(*plain, *[join(p, suffix) for p in plain])))


def failed_nominee_matches(failed: DataFrame, appointments: DataFrame) -> DataFrame:
    """Each failed nomination with the first later appointment of every person of that name.

    ``appointments`` carries the name fields of its person. A number in brackets after
    a nominee's name is no part of it.
    """
    later = appointments.where("start_date is not null").select(
        "nid", F.struct("start_date", "id", "court_name").alias("appointment"), F.explode(name_forms()).alias("name"))
    nominee = comparable_name(F.regexp_replace("nominee", r"\([0-9]+\)", ""))
    wanted = failed.where("nomination_date is not null").withColumn("name", nominee)
    met = wanted.join(later, "name").where("appointment.start_date > nomination_date")
    return met.groupBy(*FAILED_COLUMNS, "nid").agg(F.min("appointment").alias("a")).select(
        *FAILED_COLUMNS, "nid", F.col("a.id").alias("appointment_id"), F.col("a.court_name").alias("appointed_court"),
        F.col("a.start_date").alias("start_date"), F.datediff("a.start_date", "nomination_date").alias("days_later"))


def _sql_name(text: str) -> str:
    return f"NULLIF(trim(regexp_replace(replace(lower({text}), '.', ''), '[{WHITESPACE}]+', ' ', 'g')), '')"


# Reference SQL (DuckDB, over views judge_export and failed_nomination_sheet).
FAILED_NOMINEE_MATCHES_SQL = f"""WITH failed AS ({LOAD_FAILED_NOMINATIONS_SQL}),
{people.APPOINTMENTS_CTES_SQL},
n AS (SELECT nid, {", ".join(f"{_sql_name(c)} AS {c}" for c in NAME_FIELDS)} FROM kept),
forms AS (SELECT nid, suffix, unnest([first_name || ' ' || last_name, first_name || ' ' || middle_name[1] || ' ' || last_name,
  first_name || ' ' || middle_name || ' ' || last_name]) AS name FROM n),
names AS (SELECT nid, name FROM forms WHERE name IS NOT NULL UNION SELECT nid, name || ' ' || suffix FROM forms WHERE name || suffix IS NOT NULL),
m AS (SELECT f.*, a.nid, a.id AS appointment_id, a.court_name AS appointed_court, a.start_date,
    row_number() OVER (PARTITION BY {", ".join(f"f.{c}" for c in FAILED_COLUMNS)}, a.nid ORDER BY a.start_date, a.id) AS place
  FROM failed f JOIN names ON names.name = {_sql_name("regexp_replace(f.nominee, '[(][0-9]+[)]', '', 'g')")}
  JOIN appointments a ON a.nid = names.nid AND a.start_date > f.nomination_date)
SELECT * EXCLUDE (place), CAST(start_date - nomination_date AS INTEGER) AS days_later FROM m WHERE place = 1"""
