"""What the appointment table said after each export run, and which period counts a run revised."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenureflow import schemas
from tenureflow.functions.text import clean_text, parse_iso_date
from tenureflow.operators.intervals import DEFAULT_GRID, PeriodGrid, dense_counts, period_events, sparse_counts
from tenureflow.operators.reshape import pack_text, present_slots, unpack_text
from tenureflow.operators.versions import row_fingerprint
from tenureflow.plans import people
from tenureflow.plans.composition import PARTIES, category_frame
from tenureflow.plans.run_log import RunLog


def run_versions(export: DataFrame, payload: list) -> DataFrame:
    """``(nid, exported_at, agrees, row)``: each person's row in each run that has one.

    Exact repeats count once; ``agrees`` is false where the rows of one run differ.
    Repeats are combined before the shuffle, so a person has at most a row per run after it.
    """
    found, fields = _packed_versions(export, payload)
    return found.withColumn("row", unpack_text("row", fields))


def _packed_versions(export: DataFrame, payload: list) -> tuple[DataFrame, T.StructType]:
    """:func:`run_versions` with ``row`` still packed, and the fields that it unpacks to."""
    h64, h32 = row_fingerprint(export.columns)
    found = export.select("nid", "exported_at", h64.alias("h64"), h32.alias("h32"), F.struct(*payload).alias("row"))
    fields = found.schema["row"].dataType
    agrees = (F.min("h64") == F.max("h64")) & (F.min("h32") == F.max("h32"))
    versions = found.withColumn("row", pack_text("row", fields)).groupBy("nid", "exported_at").agg(agrees.alias("agrees"), F.first("row").alias("row"))
    return versions, fields


def appointment_history(export: DataFrame) -> DataFrame:
    """Every state of every appointment, with the run that brought it and the one that ended it.

    One row per appointment and unbroken stretch of runs with the same loaded values:
    the columns of the appointment table, ``valid_from`` and ``valid_to`` (NULL while it
    holds). An appointment ends when a newer run of its person changes it, lacks it, or
    has rows that disagree. Runs without the person end nothing, and late rows are put
    in their place by run time.
    """
    by_person = Window.partitionBy("nid").orderBy("exported_at")
    slots = present_slots(export.columns, schemas.APPOINTMENT_FIELDS, schemas.APPOINTMENT_SLOTS)
    wanted = {f"{f}_{n}" for n in slots for f in schemas.APPOINTMENT_FIELDS}
    packed, fields = _packed_versions(export, [c for c in export.columns if c in wanted])
    found = packed.withColumn("until", F.lead("exported_at").over(by_person)).where("agrees")
    rows = people.appointment_table(found.select("nid", "exported_at", "until", unpack_text("row", fields).alias("row"))
                                    .select("nid", "exported_at", "until", "row.*"), carry=["exported_at", "until"])
    values = F.struct(*[c for c in people.APPOINTMENT_COLUMNS if c not in ("id", "nid", "slot")])
    # Rows are already dealt by nid, which serves this order as well.
    order = Window.partitionBy("nid", "slot").orderBy("exported_at")
    marked = rows.withColumn("_values", values)
    follows = (F.lag("until").over(order) == F.col("exported_at")) & F.lag("_values").over(order).eqNullSafe(F.col("_values"))
    goes_on = (F.lead("exported_at").over(order) == F.col("until")) & F.lead("_values").over(order).eqNullSafe(F.col("_values"))
    ended = F.when(~F.coalesce(goes_on, F.lit(False)), F.struct("until"))
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    stretches = marked.withColumn("_starts", ~F.coalesce(follows, F.lit(False))).withColumn("_ended", ended) \
        .withColumn("valid_to", F.first("_ended", ignorenulls=True).over(rest)["until"])
    return stretches.where("_starts").select(*people.APPOINTMENT_COLUMNS, F.col("exported_at").alias("valid_from"), "valid_to")


def table_as_of(history: DataFrame, at: Column) -> DataFrame:
    """The appointment table as it stood at the time ``at``."""
    held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(held).drop("valid_from", "valid_to")


def _terms(columns: list[str]) -> Column:
    """The party, first and last year of each appointment that the period counts cover."""
    def read(n: int) -> Column:
        date = lambda field: parse_iso_date(clean_text(F.col(f"{field}_{n}"))) if f"{field}_{n}" in columns else F.lit(None).cast("date")
        party = clean_text(F.col(f"party_of_appointing_president_{n}")) if f"party_of_appointing_president_{n}" in columns else F.lit(None).cast("string")
        return F.struct(party.alias("party"),
                        F.year(F.least(*map(date, ("confirmation_date", "recess_appointment_date", "commission_date")))).alias("start_year"),
                        F.year(F.least(*map(date, ("senior_status_date", "termination_date")))).alias("end_year"))

    slots = present_slots(columns, schemas.APPOINTMENT_FIELDS, schemas.APPOINTMENT_SLOTS)
    return F.filter(F.array(*map(read, slots)), lambda t: t["party"].isin(*PARTIES) & t["start_year"].isNotNull())


def _count_changes(versions: DataFrame, grid: PeriodGrid) -> DataFrame:
    """What each run adds to the period events: those of the new terms less those of the person's terms before."""
    before = F.coalesce(F.lag("terms").over(Window.partitionBy("nid").orderBy("exported_at")), F.array().cast(versions.schema["terms"].dataType))
    moved = versions.select("exported_at", "terms", before.alias("before")).where("terms != before")
    signed = lambda name, sign: F.transform(name, lambda t: F.struct(F.lit(sign).alias("sign"), t["party"].alias("party"), t["start_year"].alias("start_year"), t["end_year"].alias("end_year")))
    terms = moved.select("exported_at", F.inline(F.concat(signed("terms", 1), signed("before", -1))))
    events = period_events(terms, ["exported_at", "party", "sign"], grid)
    return _summed(events.select("exported_at", "party", "k", *[(F.col("sign") * F.col(c)).alias(c) for c in _COUNTS]))


_COUNTS = ["d_serving", "appointed", "terminated"]


def _summed(events: DataFrame, by: tuple[str, ...] = ("exported_at", "party", "k")) -> DataFrame:
    return events.groupBy(*by).agg(*[F.sum(c).alias(c) for c in _COUNTS])


def update_series(export: DataFrame, out: str, grid: PeriodGrid = DEFAULT_GRID) -> DataFrame:
    """Take runs that ``out`` hasn't seen into its stored period counts; returns the stored changes.

    Stored are, per step, the terms that each person had in each run, and by how much the
    runs change the period events. For new runs only their own rows are read, and the
    stored terms of the persons in them: the old differences of these persons are taken
    back and the new ones added. So runs may come late, and one that was applied
    before adds nothing. If a run's content has changed, the counts are built anew.
    """
    spark, log = export.sparkSession, RunLog(export, f"{out}/applied")
    read = lambda states, name, schema: spark.read.schema(schema).parquet(*[f"{s}/{name}" for s in states])
    if log.pending:
        rows = export if log.changed else log.rows_of(export, log.pending)
        state = f"{out}/steps/{log.step + 1}-{uuid.uuid4().hex}"
        found = run_versions(rows, [_terms(export.columns).alias("terms")])
        none = F.array().cast(found.schema["row"].dataType["terms"].dataType)
        found = found.select("nid", "exported_at", F.when(F.col("agrees"), F.col("row.terms")).otherwise(none).alias("terms"))
        found.write.parquet(f"{state}/terms")
        new = spark.read.schema(found.schema).parquet(f"{state}/terms")
        changes = _count_changes(new, grid)
        if log.states and not log.changed:
            old = read(log.states, "terms", found.schema).join(new.select("nid").distinct(), "nid", "left_semi")
            taken_back = _count_changes(old, grid).select("exported_at", "party", "k", *[(-F.col(c)).alias(c) for c in _COUNTS])
            changes = _summed(_count_changes(old.unionByName(new), grid).unionByName(taken_back))
        changes.write.parquet(f"{state}/changes")
        log.record(log.pending, state, anew=log.changed)
    schema = "exported_at timestamp, party string, k int, d_serving bigint, appointed bigint, terminated bigint"
    return _summed(read(log.states, "changes", schema)) if log.states else spark.createDataFrame([], schema)


def series_by_change(changes: DataFrame, grid: PeriodGrid = DEFAULT_GRID) -> DataFrame:
    """By how much each run moved the counts of a period and party, where it moved any."""
    counts = sparse_counts(changes, ["exported_at", "party"], grid)
    return counts.select("exported_at", "year", "party", F.col("serving").alias("d_judges"),
                         F.col("appointed").alias("d_appointed"), F.col("terminated").alias("d_terminated"))


def series_now(changes: DataFrame, grid: PeriodGrid = DEFAULT_GRID) -> DataFrame:
    """The period counts that all changes add up to, without reading any person."""
    parties = category_frame(changes.sparkSession, "party", PARTIES)
    counts = dense_counts(_summed(changes, ("party", "k")), parties, ["party"], grid)
    return counts.select("year", "party", F.col("serving").alias("n_judges"), F.col("appointed").alias("n_appointed"),
                         F.col("terminated").alias("n_terminated"))
