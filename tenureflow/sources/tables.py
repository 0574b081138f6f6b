"""Readers of stored tables.

Each input is one Parquet table under a root folder. Readers bind columns by
name with an explicit schema, so a reordered file cannot shift values, and
every later ``select`` or ``where`` reaches the scan as column pruning and
pushed filters.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tenureflow import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """A glob for a file stream over a table stored as one file or as a folder of files.

    A file stream source needs a folder or a glob, never a bare file path.
    """
    return table_path(root, name) + "*"


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def check_export_columns(columns: list[str]) -> None:
    """Fail on an export that lacks a key or person column, or has more slots than are read.

    Slot columns may be absent and then count as empty; one beyond the known slots
    would be lost silently.
    """
    missing = [c for c in ("nid", "jid", "exported_at", *schemas.PERSON_FIELDS) if c not in columns]
    if missing:
        raise ValueError(f"the export lacks columns: {missing}")
    known = set(schemas.export_columns())
    slot = re.compile(f"({'|'.join(schemas.APPOINTMENT_FIELDS + schemas.EDUCATION_FIELDS)})_[0-9]+")
    extra = [c for c in columns if slot.fullmatch(c) and c not in known]
    if extra:
        raise ValueError(f"the export has slots that aren't read: {extra}")


def read_export(spark: SparkSession, root: str) -> DataFrame:
    """The wide person export with an explicit all-text schema, its columns checked first."""
    check_export_columns(read_table(spark, root, "judge_export").columns)
    return read_table(spark, root, "judge_export", schemas.export_schema())


def read_raw_export(spark: SparkSession, root: str) -> DataFrame:
    """The export with whatever columns its files have, for reports about the columns."""
    return read_table(spark, root, "judge_export")


def read_congress_sheet(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "congress_sheet", schemas.congress_schema())


def read_failed_sheet(spark: SparkSession, root: str) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in schemas.FAILED_SHEET_COLUMNS])
    return read_table(spark, root, "failed_nomination_sheet", schema)


def read_pages(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name, schemas.pages_schema())


def read_patches(spark: SparkSession, root: str) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("title", "field", "value")])
    return read_table(spark, root, "period_patches", schema)
