"""Writers: CSV sheets, JSON Lines exports, and all-or-nothing publication of tables."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Headed CSV, columns in frame order, quoted only where needed, nothing trimmed.

    ``single_file`` gathers the rows in one task and file, for small sheets read by
    other tools. The target must not exist.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("errorifexists")
     .option("header", True)
     .option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", "yyyy-MM-dd")
     .csv(path))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """What :func:`write_csv` wrote, columns named by the header and all text; empty text reads as NULL.

    Line breaks inside quotes stay; outer white space stays.
    """
    return (spark.read.option("header", True).option("multiLine", True).option("enforceSchema", False)
            .option("quote", '"').option("escape", '"').csv(path))


def write_json_lines(df: DataFrame, path: str) -> None:
    """JSON Lines, one object per row, NULL fields kept, dates as ``yyyy-MM-dd``; the target must not exist."""
    (df.write.mode("errorifexists")
     .option("ignoreNullFields", False)
     .option("dateFormat", "yyyy-MM-dd")
     .json(path))


_MARKER_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])


def read_if_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The Parquet rows under ``path``, or None if nothing was ever written there.

    Any other failure to read is raised, so it can't pass for an empty table.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def new_version() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def version_path(root: str, version: str, table: str | None = None) -> str:
    base = f"{root.rstrip('/')}/versions/{version}"
    return f"{base}/{table}" if table else base


def stage_tables(tables: dict[str, DataFrame], root: str, version: str) -> dict[str, str]:
    """Write every table into a version folder that no reader looks at yet."""
    paths = {}
    for name, df in tables.items():
        path = version_path(root, version, name)
        df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths


def commit_version(spark: SparkSession, root: str, version: str) -> None:
    """Make a staged version the published one, in one step.

    Publication is one appended single-row file in the marker table;
    readers take the newest marker, so they see either the previous version
    or the whole new one. A staged version without a marker is never read.
    """
    marker = spark.createDataFrame(
        [(version, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))], _MARKER_SCHEMA)
    marker.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/published")


def published_version(spark: SparkSession, root: str) -> str | None:
    """The version named by the newest marker, or None before the first publication."""
    markers = read_if_stored(spark, f"{root.rstrip('/')}/published", _MARKER_SCHEMA)
    if markers is None:
        return None
    row = markers.agg(F.max(F.struct("published_at", "version")).alias("m")).first()
    return None if row is None or row["m"] is None else row["m"]["version"]


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    version = published_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(version_path(root, version, table))


_ATTEMPT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("attempt", T.StringType()),
])


def write_batch(df: DataFrame, root: str, name: str, batch_id: int, attempt: str) -> None:
    """Write one micro-batch's output into a folder of its own attempt; nothing is replaced."""
    df.write.mode("errorifexists").parquet(f"{root}/{name}/attempt={attempt}/batch={batch_id}")


def commit_batch(spark: SparkSession, root: str, batch_id: int, attempt: str) -> None:
    """Record that an attempt wrote all outputs of a batch (one appended single-row file)."""
    spark.createDataFrame([(batch_id, attempt)], _ATTEMPT_SCHEMA).coalesce(1) \
        .write.mode("append").parquet(f"{root}/committed")


def committed_paths(spark: SparkSession, root: str, name: str, after: int = -1) -> list[str]:
    """One committed attempt's folder for each batch ``after`` the given one; a replayed batch is read once."""
    log = read_if_stored(spark, f"{root}/committed", _ATTEMPT_SCHEMA)
    if log is None:
        return []
    rows = log.filter(F.col("batch_id") > after).groupBy("batch_id").agg(F.max("attempt").alias("attempt")).collect()
    return [f"{root}/{name}/attempt={r['attempt']}/batch={r['batch_id']}" for r in rows]
