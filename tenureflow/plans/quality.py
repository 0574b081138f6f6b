"""Quality reports and validation of the raw export and the loaded tables.

Every report is an aggregation job; violations are counted, not collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenureflow import schemas
from tenureflow.functions.text import WHITESPACE, clean_text, is_blank_sql, parse_iso_date, sql_name
from tenureflow.operators.reshape import named_values
from tenureflow.operators.versions import conflicting_rows
from tenureflow.plans import people


def null_profile(export: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Missing values per column: NULL or blank after trimming, and the ratio to all rows.

    One pass computes every count; the one wide row is then unpivoted into
    one row per column. Asking for an unknown column is an error.
    """
    cols = columns or export.columns
    unknown = [c for c in cols if c not in export.columns]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    dtypes = dict(export.dtypes)

    missing = lambda c: is_blank_sql(c) if dtypes[c] == "string" else f"{sql_name(c)} IS NULL"
    wide = export.agg(F.count(F.lit(1)).alias("_rows"), *[F.expr(f"count_if({missing(c)}) AS _n{i}") for i, c in enumerate(cols)])
    pairs = named_values({c: f"_n{i}" for i, c in enumerate(cols)}, "column_name", "null_count")
    long = wide.select("_rows", F.inline(pairs))
    return long.select("column_name", F.col("null_count").cast("bigint").alias("null_count"),
                       F.try_divide(F.col("null_count").cast("double"), F.col("_rows").cast("double"))
                       .alias("null_ratio"))


def ratio_histogram(profile: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width histogram of the missing ratios, every bin present.

    Bin ``b`` covers ``[lo + (b-1) w, lo + b w)`` with ``w = (hi - lo) / bins``;
    the last bin also takes ``hi``. With ``lo = hi`` every value is in bin 1.
    The profile has one row per column, so the whole-frame window is small.
    """
    r = F.col("null_ratio")
    everything = Window.partitionBy()
    p = profile.where(r.isNotNull()).select(
        r, F.min(r).over(everything).alias("lo"), F.max(r).over(everything).alias("hi"))
    lo, hi = F.col("lo"), F.col("hi")
    w = (hi - lo) / F.lit(bins)

    def lower(b):
        return lo + (b - F.lit(1)) * w

    def upper(b):
        return lo + b * w

    b0 = F.coalesce(F.least(F.greatest(F.floor(F.try_divide(r - lo, w)).cast("int") + 1, F.lit(1)), F.lit(bins)),
                    F.lit(1))
    binned = p.select(r, lo, hi, b0.alias("b0"))
    b = F.col("b0")
    fixed = F.when(hi == lo, F.lit(1)) \
        .when((b > 1) & (r < lower(b)), b - 1) \
        .when((b < bins) & (r >= upper(b)), b + 1) \
        .otherwise(b)
    counts = binned.select(fixed.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n_columns"))
    bounds = profile.agg(F.min(r).alias("lo"), F.max(r).alias("hi"))
    grid = bounds.select(lo, hi, F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, "bin", "left")
    bn = F.col("bin")
    return out.select(
        bn.cast("int").alias("bin"),
        lower(bn).cast("double").alias("lower"),
        upper(bn).cast("double").alias("upper"),
        F.coalesce(F.col("n_columns"), F.lit(0)).cast("bigint").alias("n_columns"),
    )


def quarantined_rows(export: DataFrame, conflicts: DataFrame) -> DataFrame:
    """The distinct newest rows, compared as given, of people whose newest rows disagree."""
    return conflicting_rows(export, conflicts, "nid", "exported_at")


def conflict_report(rows: DataFrame) -> DataFrame:
    """How many different newest rows each quarantined person has."""
    return rows.groupBy("nid", "exported_at").agg(F.count(F.lit(1)).alias("n_versions"))


def missing_confirmation(kept: DataFrame, slots: int = schemas.APPOINTMENT_SLOTS) -> DataFrame:
    """People whose first appointment has no confirmation date, with later confirmed slots."""
    have = set(kept.columns)
    later = [F.when(clean_text(F.col(f"confirmation_date_{n}")).isNotNull(), 1).otherwise(0)
             for n in range(2, slots + 1) if f"confirmation_date_{n}" in have]
    n_later = reduce(lambda a, b: a + b, later, F.lit(0))
    return kept.where(clean_text(F.col("confirmation_date_1")).isNull()).select(
        F.col("nid").cast("bigint").alias("nid"),
        clean_text(F.col("court_name_1")).alias("court_name_1"),
        clean_text(F.col("nomination_date_1")).alias("nomination_date_1"),
        n_later.cast("int").alias("n_later_confirmed"),
    )


# What a number may look like, with the control characters around it that a cast ignores.
_NUMBER = r"(?i)^[\x00-\x20]*[-+]?(nan|inf|infinity|0x.*|([0-9]+[.]?[0-9]*|[.][0-9]+)(e[-+]?[0-9]+)?[fd]?)[\x00-\x20]*$"

# Candidate types tried for each text column, narrowest first. A text is parsed only if it
# has the outline of the type: a failed parse costs many times as much as a look at it.
_TYPE_TESTS = [
    ("int", lambda t: t.rlike(r"^[+-]?[0-9]+$") & t.try_cast("int").isNotNull()),
    ("bigint", lambda t: t.rlike(r"^[+-]?[0-9]+$") & t.try_cast("bigint").isNotNull()),
    ("double", lambda t: t.rlike(_NUMBER) & t.try_cast("double").isNotNull()),
    ("date", lambda t: t.rlike(r"^[+-]?[0-9]+-[0-9]+-[0-9]+$") & parse_iso_date(t).isNotNull()),
    ("timestamp", lambda t: t.rlike(r"^[+-]?[0-9]+-[0-9]+-[0-9]+ [0-9]+:[0-9]+:[0-9]+$")
     & F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()),
    ("boolean", lambda t: F.lower(t).isin("true", "false")),
]


def inferred_types(export: DataFrame) -> DataFrame:
    """The narrowest type every non-blank value of each column parses as.

    Text columns are unpivoted into (column, value) pairs by a generator and
    grouped by column, so the aggregation has a handful of expressions
    whatever the width of the table and is combined map-side. A column whose
    values all pass a candidate test gets that type; otherwise, or with no
    values, it stays ``string``. Typed columns keep their type. Columns:
    ``column_name``, ``inferred_type``, ``non_blank``.
    """
    text_cols = [n for n, t in export.dtypes if t == "string"]
    pairs = named_values({c: c for c in text_cols}, "column_name", "v")
    long = export.select(F.inline(pairs)).withColumn("v", clean_text("v")).where(F.col("v").isNotNull())
    v = F.col("v")
    counts = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("non_blank"),
        *[F.count_if(~test(v)).alias(f"_fail_{name}") for name, test in _TYPE_TESTS],
    )
    kind = F.lit("string")
    for name, _ in reversed(_TYPE_TESTS):
        kind = F.when(F.col(f"_fail_{name}") == 0, F.lit(name)).otherwise(kind)
    inferred = counts.select("column_name", kind.alias("inferred_type"), F.col("non_blank").cast("bigint"))
    names = export.sparkSession.createDataFrame(
        [(n, t if t != "string" else None, i) for i, (n, t) in enumerate(export.dtypes)],
        "column_name string, fixed_type string, position int")
    out = names.join(inferred, "column_name", "left")
    typed_counts = export.agg(*[F.count(F.col(n)).alias(n) for n, t in export.dtypes if t != "string"])
    fixed = typed_counts.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(n).cast("bigint").alias("n"))
        for n, t in export.dtypes if t != "string"])))
    out = out.join(fixed, "column_name", "left")
    return out.orderBy("position").select(
        "column_name",
        F.coalesce(F.col("fixed_type"), F.col("inferred_type"), F.lit("string")).alias("inferred_type"),
        F.coalesce(F.col("n"), F.col("non_blank"), F.lit(0)).cast("bigint").alias("non_blank"),
    )


def tenure_anomalies(appointments_with_death: DataFrame) -> DataFrame:
    """Implausible intervals and waits, one row per (appointment, issue).

    Expects appointments carrying the person's ``death_year``.
    """
    issues = F.array(
        F.when(F.col("start_date").isNull(), F.lit("no_start")),
        F.when(F.col("end_date") < F.col("start_date"), F.lit("inverted")),
        F.when(F.col("days_to_confirm") < 0, F.lit("negative_wait")),
        F.when(F.col("start_year") > F.col("death_year"), F.lit("after_death")),
    )
    return appointments_with_death.select(
        "id", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"), "nid")


def _rules(counts: DataFrame, table: str, *rules: str) -> DataFrame:
    """One row per rule from a single row of violation counts, each column named for its rule."""
    each = [F.struct(F.lit(table).alias("table_name"), F.lit(r).alias("rule"),
                     F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("violations")) for r in rules]
    return counts.select(F.inline(F.array(*each)))


def check_constraints(spark: SparkSession, *, conflicts: DataFrame, judge: DataFrame,
                      appointments: DataFrame, education: DataFrame, bad_dates: DataFrame,
                      congress_violations: DataFrame, failed_violations: DataFrame) -> DataFrame:
    """Violation counts per (table, rule); 0 when clean.

    Each table is read once, children joined to their parents by the person
    key. Rules: judge pk_duplicate; appointment fk_missing, bad_date,
    no_start, inverted; education fk_missing; congress pk_duplicate,
    not_null; unsuccessful_nomination not_null, bad_date.
    """
    parents = judge.select("nid", F.lit(True).alias("_parent"))
    orphans = F.count_if(F.col("_parent").isNull()).alias("fk_missing")
    return reduce(DataFrame.unionByName, [
        _rules(conflicts.agg(F.count("*").alias("pk_duplicate")), "judge", "pk_duplicate"),
        _rules(appointments.join(parents, "nid", "left").agg(
            orphans,
            F.count_if(F.col("start_date").isNull()).alias("no_start"),
            F.count_if(F.col("end_date") < F.col("start_date")).alias("inverted"),
        ), "appointment", "fk_missing", "no_start", "inverted"),
        _rules(bad_dates.agg(F.count("*").alias("bad_date")), "appointment", "bad_date"),
        _rules(education.join(parents, "nid", "left").agg(orphans), "education", "fk_missing"),
        _rules(congress_violations, "congress", "pk_duplicate", "not_null"),
        _rules(failed_violations, "unsuccessful_nomination", "not_null", "bad_date"),
    ])


# Reference SQL (DuckDB, over a view named judge_export).
EXPORT_CONFLICTS_SQL = """WITH d AS (SELECT DISTINCT * FROM judge_export),
l AS (SELECT nid, max(exported_at) AS at FROM d GROUP BY nid)
SELECT d.nid, d.exported_at, count(*) AS n_versions
FROM d JOIN l ON d.nid = l.nid AND d.exported_at = l.at
GROUP BY d.nid, d.exported_at HAVING count(*) > 1"""

TENURE_ANOMALIES_SQL = f"""WITH {people.APPOINTMENTS_CTES_SQL},
j AS ({people.JUDGE_TABLE_SQL}),
a AS (SELECT a.id, a.nid, a.start_date, a.end_date, a.days_to_confirm, a.start_year, j.death_year
  FROM appointments a LEFT JOIN j ON j.nid = a.nid)
SELECT id, 'no_start' AS issue, nid FROM a WHERE start_date IS NULL
UNION ALL SELECT id, 'inverted', nid FROM a WHERE end_date < start_date
UNION ALL SELECT id, 'negative_wait', nid FROM a WHERE days_to_confirm < 0
UNION ALL SELECT id, 'after_death', nid FROM a WHERE start_year > death_year"""

APPOINTMENTS_MISSING_CONFIRMATION_SQL = f"""WITH {people.KEPT_PEOPLE_CTES_SQL}
SELECT CAST(nid AS BIGINT) AS nid, NULLIF(trim(court_name_1, '{WHITESPACE}'), '') AS court_name_1,
  NULLIF(trim(nomination_date_1, '{WHITESPACE}'), '') AS nomination_date_1,
  CAST({" + ".join(f"(NULLIF(trim(confirmation_date_{n}, '{WHITESPACE}'), '') IS NOT NULL)::INT" for n in range(2, 7))}
    AS INTEGER) AS n_later_confirmed
FROM kept WHERE NULLIF(trim(confirmation_date_1, '{WHITESPACE}'), '') IS NULL"""
