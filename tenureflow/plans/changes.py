"""What changed in a person's record from one export run to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenureflow import schemas
from tenureflow.functions.text import WHITESPACE, clean_text, sql_name


def export_change_log(export: DataFrame) -> DataFrame:
    """One row per value that differs from the same person's version just before.

    Values compare after trimming, empty text as NULL. Versions follow one another by
    run time, whenever they arrived. Exact repeats lie side by side and differ in
    nothing; of disagreeing rows of one run, the order is that of their content's hash.
    """
    names = [c for c in export.columns if c not in ("nid", "exported_at")]
    texts = F.expr(f"array({', '.join(f'CAST({sql_name(c)} AS STRING)' for c in names)})")
    values = F.transform(texts, clean_text)
    rows = export.select("nid", "exported_at", values.alias("now"))
    order = Window.partitionBy("nid").orderBy("exported_at", F.xxhash64("now"))
    pairs = rows.withColumn("before", F.lag("now").over(order)).where("before is not null and before != now")
    changes = F.zip_with(
        F.array(*map(F.lit, names)), F.arrays_zip("before", "now"),
        lambda name, v: F.struct(name.alias("column_name"), v["before"].alias("old_value"), v["now"].alias("new_value")))
    differ = F.filter(changes, lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    return pairs.select("nid", "exported_at", F.inline(differ))


_NAMES = [c for c in schemas.export_columns() if c not in ("nid", "exported_at")]
# Reference SQL (DuckDB, over a view named judge_export): one row per value, then the value before it.
EXPORT_CHANGE_LOG_SQL = f"""WITH v AS (SELECT nid, exported_at,
    unnest([{", ".join(f"'{c}'" for c in _NAMES)}]) AS column_name,
    unnest([{", ".join(f"NULLIF(trim(CAST({c} AS VARCHAR), '{WHITESPACE}'), '')" for c in _NAMES)}]) AS new_value
  FROM (SELECT DISTINCT * FROM judge_export)),
p AS (SELECT nid, exported_at, column_name, lag(new_value) OVER w AS old_value, new_value, row_number() OVER w AS place
  FROM v WINDOW w AS (PARTITION BY nid, column_name ORDER BY exported_at))
SELECT nid, exported_at, column_name, old_value, new_value FROM p WHERE place > 1 AND old_value IS DISTINCT FROM new_value"""
