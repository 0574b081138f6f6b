"""Full refresh and run-by-run merges of the seven stored tables.

A full refresh builds every table from the raw inputs, validates them, stages
them in a new version folder and then publishes that folder in one step. The
newest export rows are checkpointed first, so the aggregation over the export
runs once for the three person tables and the report.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenureflow.operators.intervals import DEFAULT_GRID, PeriodGrid
from tenureflow.operators.versions import conflicting_rows, latest_versions
from tenureflow.plans import congress, failed, people, quality, schools
from tenureflow.plans.composition import PARTIES
from tenureflow.plans.run_log import RunLog
from tenureflow.session import work_root
from tenureflow.sources import sinks, tables

TABLES = ["judge", "appointment", "education", "congress", "unsuccessful_nomination", "court", "year_party"]


def year_party(spark: SparkSession, grid: PeriodGrid = DEFAULT_GRID) -> DataFrame:
    """Every period year crossed with both parties, by a generator."""
    return grid.frame(spark).select(
        "year", F.explode(F.array(*[F.lit(p) for p in PARTIES])).alias("party"))


def refresh_all_tables(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Build, validate and publish all seven tables; returns row counts per table.

    The congress sheet is validated before anything is written: a duplicate
    title or a NULL fails the job and the previous publication stays. Other
    violations are written as a report beside the tables. A stop part-way
    leaves an unpublished folder that no reader sees; running again
    publishes a complete new version.
    """
    sheet = tables.read_congress_sheet(spark, root)
    cv = congress.sheet_violations(sheet).first()
    if cv["pk_duplicate"] or cv["not_null"]:
        raise congress.LoadError(
            f"congress sheet rejected: {cv['pk_duplicate']} duplicate titles, {cv['not_null']} rows with NULLs")

    version = sinks.new_version()
    export = tables.read_export(spark, root)
    work_root(spark)
    ppl = people.select_people(export, materialize=True)
    kept = ppl.kept

    appointment = people.appointment_table(kept)
    failed_sheet = tables.read_failed_sheet(spark, root)
    built = {
        "judge": people.judge_table(kept),
        "appointment": appointment,
        "education": people.education_table(kept),
        "congress": sheet.select(*congress.schemas.CONGRESS_NAMES).distinct(),
        "unsuccessful_nomination": failed.load_failed_nominations(failed_sheet),
        "court": schools.court_catalog(appointment),
        "year_party": year_party(spark),
    }
    paths = sinks.stage_tables(built, out_root, version)
    staged = {name: spark.read.parquet(path) for name, path in paths.items()}
    report = quality.check_constraints(
        spark,
        conflicts=ppl.conflicts,
        judge=staged["judge"], appointments=staged["appointment"], education=staged["education"],
        bad_dates=people.bad_date_texts(kept),
        congress_violations=congress.sheet_violations(sheet),
        failed_violations=failed.failed_sheet_violations(failed_sheet),
    )
    report.coalesce(1).write.mode("errorifexists").parquet(sinks.version_path(out_root, version, "_violations"))
    sinks.commit_version(spark, out_root, version)
    counts = [(name, staged[name].count()) for name in TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def merge_export_runs(spark: SparkSession, root: str, out_root: str, runs_per_step: int | None = None) -> DataFrame:
    """Merge export runs that ``out_root`` hasn't seen into its tables; returns the appointment table.

    The state holds each person's newest rows: one if they agree, else all that
    differ, so a quarantined person stays out until a newer run settles it. Merging
    takes the newest rows of the state and the pending runs together. Runs may
    therefore come late, in any order or twice, and the result is that of a full load.

    Only pending runs are merged, ``runs_per_step`` at a time, all at once by default.
    If a run holds something else than when it was merged, what it replaced can't be
    taken back, so all runs of the export are merged anew in one step. Each step writes
    a new folder with the state, the judge, appointment and education tables and the
    quarantined rows, then records its runs, so an interrupted merge goes on where it
    stopped and nothing is overwritten.
    """
    export = tables.read_export(spark, root)
    log = RunLog(export, f"{out_root}/applied")
    size = len(log.pending) if log.changed else runs_per_step or max(len(log.pending), 1)
    for start in range(0, len(log.pending), size):
        block = log.pending[start:start + size]
        rows = export if log.changed else log.rows_of(export, block)
        if log.states and not log.changed:
            rows = rows.unionByName(spark.read.schema(export.schema).parquet(f"{log.states[-1]}/people", f"{log.states[-1]}/quarantine"))
        v = latest_versions(rows, "nid", "exported_at")
        state = f"{out_root}/state/{log.step + 1}-{uuid.uuid4().hex}"
        v.kept.write.mode("errorifexists").parquet(f"{state}/people")
        conflicting_rows(rows, v.conflicts, "nid", "exported_at").write.mode("errorifexists").parquet(f"{state}/quarantine")
        kept = spark.read.schema(export.schema).parquet(f"{state}/people")
        for name, table in (("judge", people.judge_table), ("appointment", people.appointment_table), ("education", people.education_table)):
            table(kept).write.mode("errorifexists").parquet(f"{state}/{name}")
        log.record(block, state, anew=log.changed)
    if not log.states:
        return people.appointment_table(spark.createDataFrame([], export.schema))
    return spark.read.parquet(f"{log.states[-1]}/appointment")
