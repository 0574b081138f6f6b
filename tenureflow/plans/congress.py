"""The congress (two-year period) dimension: load, validate and join to facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenureflow import schemas
from tenureflow.session import broadcast_if_small


class LoadError(ValueError):
    """Input that must not be loaded: the message names the failed rule."""


def sheet_violations(sheet: DataFrame) -> DataFrame:
    """Counts of the sheet's key and NOT NULL violations, after exact repeats are removed.

    One row: ``pk_duplicate`` (rows beyond the first per title) and
    ``not_null`` (rows with any NULL).
    """
    rows = sheet.select(*schemas.CONGRESS_NAMES).distinct()
    any_null = F.lit(False)
    for c in schemas.CONGRESS_NAMES:
        any_null = any_null | F.col(c).isNull()
    return rows.agg(
        (F.count(F.lit(1)) - F.count_distinct("title")
         - F.max(F.col("title").isNull().cast("int")).cast("bigint")).alias("pk_duplicate"),
        F.count_if(any_null).alias("not_null"),
    ).select(
        F.greatest(F.col("pk_duplicate"), F.lit(0)).cast("bigint").alias("pk_duplicate"),
        F.coalesce(F.col("not_null"), F.lit(0)).cast("bigint").alias("not_null"),
    )


def load_congress_sheet(sheet: DataFrame) -> DataFrame:
    """Distinct rows of the curated sheet, validated.

    Two different rows with one title, or a NULL anywhere, fail the load
    instead of one row being picked. The check is one small aggregation.
    """
    v = sheet_violations(sheet).first()
    if v["pk_duplicate"] or v["not_null"]:
        raise LoadError(
            f"congress sheet rejected: {v['pk_duplicate']} duplicate titles, {v['not_null']} rows with NULLs")
    return sheet.select(*schemas.CONGRESS_NAMES).distinct()


def read_sheet_text(sheet: DataFrame) -> DataFrame:
    """The sheet's columns, in order and typed, from a frame of texts bound by name.

    A missing column fails the load. Missing text is empty text; a number that is empty or
    can't be read is NULL, which :func:`load_congress_sheet` refuses.
    """
    missing = [c for c in schemas.CONGRESS_NAMES if c not in sheet.columns]
    if missing:
        raise LoadError(f"the congress sheet lacks columns: {missing}")
    return sheet.select(*[
        (F.coalesce(f.name, F.lit("")) if f.dataType == T.StringType() else F.col(f.name).try_cast(f.dataType)).alias(f.name)
        for f in schemas.congress_schema()])


def period_years(congress: DataFrame) -> DataFrame:
    """Each congress expanded into the calendar years of ``[start_year, end_year)``.

    Joining facts on ``year`` then replaces a range join by an equi-join.
    """
    span = F.when(F.col("end_year") > F.col("start_year"),
                  F.sequence(F.col("start_year"), F.col("end_year") - 1))
    return congress.select("*", F.explode(span).alias("year"))


def _one_title(congress: DataFrame, key: str) -> DataFrame:
    """One congress per value of ``key``: the one with the smallest title, if several share it."""
    chosen = congress.groupBy(F.col(key).alias("_key")).agg(F.min_by(F.struct(*congress.columns), "title").alias("congress"))
    return chosen.select("congress.*")


def assign_period(facts: DataFrame, congress: DataFrame, date_col: str = "nomination_date",
                  prefix: str = "") -> DataFrame:
    """Attach the congress with ``start_year <= year(date) < end_year`` (inner join).

    Each fact appears once: where titles share a year, the smallest one supplies
    the period. The period table is broadcast after a row-count check; facts are
    never shuffled for it.
    """
    years = _one_title(period_years(congress), "year")
    if prefix:
        years = years.select(*[F.col(c).alias(prefix + c) if c != "year" else F.col(c) for c in years.columns])
    dim = broadcast_if_small(years)
    keyed = facts.withColumn("_year", F.year(F.col(date_col)))
    return keyed.join(dim, keyed["_year"] == dim["year"], "inner").drop("_year", "year")


def match_period_start(facts: DataFrame, congress: DataFrame, date_col: str = "nomination_date",
                       columns: list[str] | None = None) -> DataFrame:
    """Attach the congress whose ``start_year`` equals ``year(date)`` (inner join).

    Nominations in a period's second year find no match and drop. Where titles share a
    start year, the smallest one is attached.
    """
    cols = columns or schemas.CONGRESS_NAMES
    dim = broadcast_if_small(_one_title(congress, "start_year").select(F.col("start_year").alias("_start"), *[c for c in cols if c != "start_year"]))
    keyed = facts.withColumn("_year", F.year(F.col(date_col)))
    return keyed.join(dim, keyed["_year"] == dim["_start"], "inner").drop("_year", "_start")


# Reference SQL (DuckDB, over a view named congress_sheet).
LOAD_CONGRESS_SHEET_SQL = "SELECT DISTINCT " + ", ".join(schemas.CONGRESS_NAMES) + " FROM congress_sheet"
