"""Normalise the wide person export into judge, appointment and education tables.

The export repeats a person in every run, with corrections. The kept version
of a person is the newest run's row; exact repeats count once, and a person
whose newest rows disagree is quarantined instead of guessed. All three
tables come from that one kept row per person, so they are built from a single
aggregation over the export followed by generators, with no joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenureflow import schemas
from tenureflow.functions.text import (
    WHITESPACE,
    clean_text,
    clean_year,
    digits_or_null,
    parse_iso_date,
)
from tenureflow.operators.reshape import child_id, filled_slots, present_slots, slot_mask, unpivot_slots
from tenureflow.operators.versions import latest_versions


@dataclass
class People:
    """Kept export rows (one per person) and the quarantined people."""

    kept: DataFrame
    conflicts: DataFrame


# Appointment fields behind the period series, waits and rosters: the court,
# the appointing president and party, and every date the interval and the
# wait are derived from.
CORE_APPOINTMENT_FIELDS = [
    "court_type", "court_name", "appointing_president", "party_of_appointing_president",
    "recess_appointment_date", "nomination_date", "confirmation_date", "commission_date",
    "senior_status_date", "termination_date",
]


def select_people(export: DataFrame, appointment_fields: list[str] | None = None,
                  person_fields: list[str] | None = None, education: bool = True,
                  materialize: bool = False) -> People:
    """Newest agreeing export row per ``nid``; conflicting people go aside.

    With ``appointment_fields`` the kept rows carry only those slot fields
    (plus ``person_fields`` and, with ``education``, the degree slots) and a
    ``_slots`` bitmask of which appointment slots are filled, computed from
    all fields before the shuffle. Conflicts are still judged on whole rows.
    ``materialize`` checkpoints the aggregate for callers that derive several
    tables from it.
    """
    if appointment_fields is None:
        v = latest_versions(export, key="nid", order="exported_at", materialize=materialize)
        return People(kept=v.kept, conflicts=v.conflicts)
    have = set(export.columns)
    slots = present_slots(export.columns, schemas.APPOINTMENT_FIELDS, schemas.APPOINTMENT_SLOTS)
    cols = ["nid", "jid", *(person_fields or [])]
    cols += [f"{f}_{n}" for n in slots for f in appointment_fields if f"{f}_{n}" in have]
    if education:
        cols += [f"{f}_{n}" for n in range(1, schemas.EDUCATION_SLOTS + 1)
                 for f in schemas.EDUCATION_FIELDS if f"{f}_{n}" in have]
    mask = slot_mask(export.columns, schemas.APPOINTMENT_FIELDS, slots, clean_text).alias("_slots")
    v = latest_versions(export, key="nid", order="exported_at", payload=[*cols, mask], materialize=materialize)
    return People(kept=v.kept, conflicts=v.conflicts)


def judge_columns(available: set[str] | None = None) -> list:
    """Typed judge columns of a kept export row, in table order.

    With ``available``, only the person fields among those names.
    """
    def wanted(c: str) -> bool:
        return available is None or c in available

    out = [F.col("nid").cast("bigint").alias("nid"), F.col("jid").cast("bigint").alias("jid")]
    out += [clean_text(F.col(c)).alias(c) for c in schemas.JUDGE_TEXT if wanted(c)]
    for c in schemas.JUDGE_INTS:
        if wanted(c):
            t = clean_text(F.col(c))
            out.append((clean_year(t) if c == "birth_year" else digits_or_null(t)).alias(c))
    return out


def typed_people(kept: DataFrame) -> DataFrame:
    """Kept rows with typed judge columns and the raw slot columns beside them."""
    person = set(schemas.PERSON_FIELDS) | {"nid", "jid", "exported_at"}
    return kept.select(*judge_columns(set(kept.columns)), *[c for c in kept.columns if c not in person])


def judge_table_columns() -> list[str]:
    """Judge table column names, in table order."""
    return ["nid", "jid", *schemas.JUDGE_TEXT, *schemas.JUDGE_INTS]


def judge_table(kept: DataFrame) -> DataFrame:
    """One clean, typed row per kept person."""
    return kept.select(*judge_columns())


def _appointment_values(fields: list[str]) -> list:
    cols = [F.col(c).alias(c) for c in schemas.APPOINTMENT_TEXT if c in fields]
    cols += [parse_iso_date(F.col(c)).alias(c) for c in schemas.APPOINTMENT_DATES if c in fields]
    cols += [digits_or_null(F.col(c)).alias(c) for c in schemas.APPOINTMENT_YEARS if c in fields]
    return cols


APPOINTMENT_COLUMNS = (
    ["id", "nid", "slot"] + schemas.APPOINTMENT_TEXT + schemas.APPOINTMENT_DATES
    + schemas.APPOINTMENT_YEARS
    + ["start_date", "end_date", "start_year", "end_year", "days_to_confirm"]
)


def appointment_table(kept: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per kept person and filled appointment slot.

    ``start_date`` is the earliest of confirmation, recess appointment and
    commission date; ``end_date`` the earliest of senior status and
    termination. ``days_to_confirm`` is confirmation minus nomination. Odd
    intervals (no start, end before start, negative waits) are kept for the
    quality reports. ``carry`` names columns of ``kept`` to copy onto each
    appointment; with :func:`typed_people` this brings judge columns along
    without a join back to the person table. When ``kept`` carries only some
    slot fields (see :func:`select_people`), the table has only those.
    """
    carry = carry or []
    cols = set(kept.columns)
    slots = present_slots(kept.columns, schemas.APPOINTMENT_FIELDS, schemas.APPOINTMENT_SLOTS)
    fields = [f for f in schemas.APPOINTMENT_FIELDS if any(f"{f}_{n}" in cols for n in slots)]
    mask = "_slots" if "_slots" in cols else None
    rows = unpivot_slots(kept, [F.col("nid").cast("bigint").alias("nid"), *carry],
                         fields, slots, clean_text, mask=mask)
    typed = rows.select(
        child_id("nid").alias("id"), "nid", F.col("slot").cast("int").alias("slot"),
        *_appointment_values(fields), *carry,
    )
    start = F.least("confirmation_date", "recess_appointment_date", "commission_date")
    end = F.least("senior_status_date", "termination_date")
    derived = typed.select(
        "*",
        start.alias("start_date"),
        end.alias("end_date"),
        F.year(start).alias("start_year"),
        F.year(end).alias("end_year"),
        F.datediff("confirmation_date", "nomination_date").alias("days_to_confirm"),
    )
    out = [c for c in APPOINTMENT_COLUMNS if c in set(derived.columns)]
    return derived.select(*out, *carry)


def education_table(kept: DataFrame) -> DataFrame:
    """One row per kept person and filled degree slot.

    School and degree keep their trimmed text and case; the degree year is
    read from its last four characters.
    """
    slots = present_slots(kept.columns, schemas.EDUCATION_FIELDS, schemas.EDUCATION_SLOTS)
    rows = unpivot_slots(kept, [F.col("nid").cast("bigint").alias("nid")],
                         schemas.EDUCATION_FIELDS, slots, clean_text)
    return rows.select(
        child_id("nid").alias("id"), "nid", F.col("slot").cast("int").alias("slot"),
        "school", "degree", clean_year(F.col("degree_year")).alias("degree_year"),
    )


def education_by_person(kept: DataFrame) -> DataFrame:
    """The judge table with each person's rows of the education table nested in it, by slot.

    Degrees lie on the person's own row, so nothing is joined or grouped. A person
    without degrees has an empty array.
    """
    slots = present_slots(kept.columns, schemas.EDUCATION_FIELDS, schemas.EDUCATION_SLOTS)
    degrees = filled_slots(kept.columns, schemas.EDUCATION_FIELDS, slots, clean_text)
    nid = F.col("nid").cast("bigint")
    return kept.select(*judge_columns(), F.transform(degrees, lambda d: F.struct(
        (nid * 100 + d["slot"]).alias("id"), nid.alias("nid"), d["slot"].alias("slot"), d["school"].alias("school"),
        d["degree"].alias("degree"), clean_year(d["degree_year"]).alias("degree_year"))).alias("education"))


def bad_date_texts(kept: DataFrame) -> DataFrame:
    """Non-blank appointment date texts that do not parse, one row each.

    Columns: ``nid``, ``slot``, ``field``, ``text``.
    """
    slots = present_slots(kept.columns, schemas.APPOINTMENT_FIELDS, schemas.APPOINTMENT_SLOTS)
    have = set(kept.columns)
    texts = ", ".join(f"struct({n} AS slot, '{f}' AS field, `{f}_{n}` AS text)"
                      for n in slots for f in schemas.APPOINTMENT_DATES if f"{f}_{n}" in have)
    given = kept.select(F.col("nid").cast("bigint").alias("nid"), F.inline(F.expr(f"array({texts})")))
    return given.withColumn("text", clean_text("text")).where(F.col("text").isNotNull() & parse_iso_date("text").isNull())


def _sql_clean(col: str) -> str:
    return f"NULLIF(trim({col}, '{WHITESPACE}'), '')"


def _kept_people_ctes() -> str:
    return """src AS (SELECT DISTINCT * FROM judge_export),
latest AS (SELECT nid, max(exported_at) AS at FROM src GROUP BY nid),
cand AS (SELECT s.* FROM src s JOIN latest l ON s.nid = l.nid AND s.exported_at = l.at),
single AS (SELECT nid FROM cand GROUP BY nid HAVING count(*) = 1),
kept AS (SELECT c.* FROM cand c WHERE c.nid IN (SELECT nid FROM single))"""


def _appointments_ctes() -> str:
    parts = []
    for n in range(1, schemas.APPOINTMENT_SLOTS + 1):
        fields = ", ".join(f"{_sql_clean(f'{f}_{n}')} AS {f}" for f in schemas.APPOINTMENT_FIELDS)
        parts.append(f"SELECT nid, {n} AS slot, {fields} FROM kept")
    slots = "\nUNION ALL\n".join(parts)
    present = " OR ".join(f"{f} IS NOT NULL" for f in schemas.APPOINTMENT_FIELDS)
    dates = ", ".join(f"TRY_CAST(TRY_STRPTIME({d}, '%Y-%m-%d') AS DATE) AS {d}" for d in schemas.APPOINTMENT_DATES)
    years = ", ".join(f"CASE WHEN regexp_full_match({y}, '[0-9]+') THEN TRY_CAST({y} AS INTEGER) END AS {y}"
                      for y in schemas.APPOINTMENT_YEARS)
    text = ", ".join(schemas.APPOINTMENT_TEXT)
    return f"""{_kept_people_ctes()},
slots AS ({slots}),
typed AS (SELECT CAST(nid * 100 + slot AS BIGINT) AS id, CAST(nid AS BIGINT) AS nid, CAST(slot AS INTEGER) AS slot,
  {text}, {dates}, {years} FROM slots WHERE {present}),
appointments AS (SELECT *,
  least(confirmation_date, recess_appointment_date, commission_date) AS start_date,
  least(senior_status_date, termination_date) AS end_date,
  CAST(year(least(confirmation_date, recess_appointment_date, commission_date)) AS INTEGER) AS start_year,
  CAST(year(least(senior_status_date, termination_date)) AS INTEGER) AS end_year,
  CAST(confirmation_date - nomination_date AS INTEGER) AS days_to_confirm
  FROM typed)"""


# Reference SQL (DuckDB, over a view named judge_export) for the appointment
# table, written independently of the DataFrame plan: DISTINCT rows, the
# newest run per person by self-join, and one SELECT per slot.
APPOINTMENTS_CTES_SQL = _appointments_ctes()
KEPT_PEOPLE_CTES_SQL = _kept_people_ctes()
LOAD_PEOPLE_SQL = f"WITH {APPOINTMENTS_CTES_SQL}\nSELECT {', '.join(APPOINTMENT_COLUMNS)} FROM appointments"


def _judge_sql() -> str:
    text = ", ".join(f"{_sql_clean(c)} AS {c}" for c in schemas.JUDGE_TEXT)
    ints = []
    for c in schemas.JUDGE_INTS:
        t = _sql_clean(c)
        if c == "birth_year":
            ints.append(f"CASE WHEN regexp_full_match(right({t}, 4), '[0-9]{{4}}') "
                        f"AND CAST(right({t}, 4) AS INTEGER) <> 0 THEN CAST(right({t}, 4) AS INTEGER) END AS {c}")
        else:
            ints.append(f"CASE WHEN regexp_full_match({t}, '[0-9]+') THEN TRY_CAST({t} AS INTEGER) END AS {c}")
    return (f"WITH {_kept_people_ctes()}\nSELECT CAST(nid AS BIGINT) AS nid, CAST(jid AS BIGINT) AS jid, "
            f"{text}, {', '.join(ints)} FROM kept")


def _education_sql() -> str:
    parts = []
    for n in range(1, schemas.EDUCATION_SLOTS + 1):
        parts.append(f"SELECT nid, {n} AS slot, {_sql_clean(f'school_{n}')} AS school, "
                     f"{_sql_clean(f'degree_{n}')} AS degree, {_sql_clean(f'degree_year_{n}')} AS degree_year FROM kept")
    slots = "\nUNION ALL\n".join(parts)
    year = ("CASE WHEN regexp_full_match(right(degree_year, 4), '[0-9]{4}') AND CAST(right(degree_year, 4) AS INTEGER) <> 0 "
            "THEN CAST(right(degree_year, 4) AS INTEGER) END")
    return (f"WITH {_kept_people_ctes()},\nslots AS ({slots})\n"
            f"SELECT CAST(nid * 100 + slot AS BIGINT) AS id, CAST(nid AS BIGINT) AS nid, CAST(slot AS INTEGER) AS slot, "
            f"school, degree, {year} AS degree_year FROM slots "
            f"WHERE school IS NOT NULL OR degree IS NOT NULL OR degree_year IS NOT NULL")


# Reference SQL (DuckDB) for the judge and education tables.
JUDGE_TABLE_SQL = _judge_sql()
EDUCATION_TABLE_SQL = _education_sql()
