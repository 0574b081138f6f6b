"""Keep the person tables and period counts current while the export arrives as a stream.

The stream is the wide export read file by file; the checkpoint says which files were
taken in. Each micro-batch reduces its rows to the newest one per person, with a note
whether that run's rows agree, and writes them into a new folder per attempt, which is
then recorded as committed, so a replayed batch is read once and nothing is overwritten.

From time to time, and when the stream has caught up, these changes are merged with the
tables published before: the newest state of every person, the judge, appointment and
education tables, and the people in quarantine because their newest rows disagree. All of
them appear in one step. Merging takes the newest rows again, so late rows of older runs
and repeated rows change nothing. What is known of a person is kept in the published
tables alone, not in a streaming state beside them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenureflow import schemas
from tenureflow.operators.intervals import DEFAULT_GRID, PeriodGrid
from tenureflow.operators.versions import newest_rows
from tenureflow.plans import people
from tenureflow.plans.composition import composition_by_period
from tenureflow.sources import sinks

# Bumped whenever the state or change layout changes, so a checkpoint written
# by another layout is never resumed.
STATE_VERSION = 4


def run_people_stream(spark: SparkSession, source: str, out: str, batch_bytes: int = 16 << 30,
                      publish_every: int = 20) -> None:
    """Process everything available in ``source``, resuming from the checkpoint under ``out``.

    A micro-batch takes files up to ``batch_bytes``, at least one. Tables are
    published after every ``publish_every`` batches and at the end. Stopping at any
    point and calling again continues without applying a row twice.
    """
    export = spark.readStream.schema(schemas.export_schema()).option("maxBytesPerTrigger", batch_bytes).parquet(source)

    def sink(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        newest = newest_rows(batch, "nid", "exported_at")
        sinks.write_batch(newest.withColumn("batch_id", F.lit(batch_id).cast("long")), out, "changes", batch_id, attempt)
        sinks.commit_batch(batch.sparkSession, out, batch_id, attempt)
        if (batch_id + 1) % publish_every == 0:
            publish_people(batch.sparkSession, out)

    query = (export.writeStream.foreachBatch(sink)
             .option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    publish_people(spark, out)


def _merged(changes: DataFrame) -> DataFrame:
    """``(nid, exported_at, agrees, row)`` with each person's newest row among several changes.

    Changes of the same run agree if each of them does and their rows are equal.
    """
    found = newest_rows(changes.select("row.*", F.col("agrees").alias("_agreed")), "nid", "exported_at")
    return found.select("nid", "exported_at", (F.col("agrees") & F.col("row._agreed")).alias("agrees"),
                        F.col("row").dropFields("_agreed").alias("row"))


def publish_people(spark: SparkSession, out: str) -> None:
    """Merge the changes since the last publication into a new version of all tables, if there are any."""
    published, covered = sinks.published_version(spark, out), -1
    if published is not None:
        before = sinks.read_published(spark, out, "people")
        covered = before.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
    paths = sinks.committed_paths(spark, out, "changes", after=covered)
    if not paths:
        return
    newest = spark.read.parquet(*paths)
    if published is not None or len(paths) > 1:  # a single batch has a row per person already
        last = newest.agg(F.max("batch_id")).first()[0]
        newest = _merged(newest if published is None else newest.unionByName(before)) \
            .withColumn("batch_id", F.lit(covered if last is None else last).cast("long"))

    version = sinks.new_version()
    stored = spark.read.parquet(sinks.stage_tables({"people": newest}, out, version)["people"])
    kept = stored.where("agrees").select("row.*")
    sinks.stage_tables({
        "judge": people.judge_table(kept),
        "appointment": people.appointment_table(kept),
        "education": people.education_table(kept),
        "quarantine": stored.where("not agrees").select("nid", "exported_at"),
    }, out, version)
    sinks.commit_version(spark, out, version)


def current_appointments(spark: SparkSession, out: str) -> DataFrame:
    """The published appointment table; empty before the first export row."""
    if sinks.published_version(spark, out) is None:
        return people.appointment_table(spark.createDataFrame([], schemas.export_schema()))
    return sinks.read_published(spark, out, "appointment")


def current_series(spark: SparkSession, out: str, grid: PeriodGrid = DEFAULT_GRID) -> DataFrame:
    """The flagship series of the published appointments."""
    return composition_by_period(spark, current_appointments(spark, out), grid)
