"""The person export as it is published: headed CSV files with titles for people."""

from __future__ import annotations

import csv
import re
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenureflow import schemas
from tenureflow.sources.tables import check_export_columns


def column_name(title: str) -> str:
    """The column a title stands for: ``Court Type (1)`` is ``court_type_1``."""
    name = re.sub(r"[^a-z0-9]+", "_", title.strip().lower().removeprefix("\ufeff")).strip("_")
    return re.sub(r"^2nd_", "second_", name)


def file_headers(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The files of a folder by the text of their first line.

    Files are listed without their content. Of each one only the first line is read, several
    files at a time; it is all that reaches the driver.
    """
    listed = spark.read.format("binaryFile").load(folder).where("length > 0").select("path").collect()
    files = [r["path"] for r in listed]
    with ThreadPool(16) as pool:
        first = pool.map(lambda path: spark.read.text(path).first()["value"], files)
    by_header: dict[str, list[str]] = {}
    for path, header in zip(files, first):
        by_header.setdefault(header, []).append(path)
    return by_header


def read_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """All CSV files of ``folder`` with the columns of the export table.

    Fields bind by title, so files may order their columns differently. Values keep
    commas, quotes, backslashes and line breaks. A file without a key or person column
    is refused; a slot column that is absent is NULL, and unknown columns are ignored.
    """
    schema, parts = schemas.export_schema(), []
    for header, files in sorted(file_headers(spark, folder).items()):
        names = [column_name(t) for t in next(csv.reader([header]))]
        check_export_columns(names)
        text = T.StructType([T.StructField(f"{i}_{n}", T.StringType()) for i, n in enumerate(names)])
        rows = (spark.read.schema(text).option("header", True).option("multiLine", True)
                .option("quote", '"').option("escape", '"').csv(files))
        place = {n: f"{i}_{n}" for i, n in enumerate(names)}
        parts.append(rows.select(*[
            (F.col(place[f.name]) if f.name in place else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]))
    if not parts:
        raise FileNotFoundError(f"no CSV rows under {folder}")
    return reduce(DataFrame.unionByName, parts)
