"""Small inputs built by the tests. All names, courts and dates are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tenureflow import schemas

RUN_1 = dt.datetime(2020, 1, 1, 6, 0)
RUN_2 = dt.datetime(2021, 1, 1, 6, 0)
RUN_3 = dt.datetime(2022, 1, 1, 6, 0)


def export_row(nid: int, at: dt.datetime = RUN_1, jid: int | None = None, **fields) -> dict:
    """One wide export row; unspecified text fields are NULL."""
    row = {c: None for c in schemas.export_columns()}
    row.update(fields)
    row["nid"] = nid
    row["jid"] = jid if jid is not None else nid
    row["exported_at"] = at
    return row


def appointment_fields(n: int, **fields) -> dict:
    """Fields of appointment slot ``n`` given by their plain names."""
    return {f"{k}_{n}": v for k, v in fields.items()}


def export_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    schema = schemas.export_schema()
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)


def intervals_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Minimal appointment rows: (id, nid, party, court_name, start_year, end_year)."""
    return spark.createDataFrame(
        rows, "id long, nid long, party_of_appointing_president string, court_name string, "
              "start_year int, end_year int")
