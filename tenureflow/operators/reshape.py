"""Reshape repeating groups of a wide record into child rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenureflow.functions.text import sql_name


def present_slots(columns: list[str], fields: list[str], max_slots: int) -> list[int]:
    """Slot numbers 1..max_slots for which the frame has at least one field column."""
    have = set(columns)
    return [n for n in range(1, max_slots + 1) if any(f"{f}_{n}" in have for f in fields)]


def _holds_text(columns: list[str], fields: list[str], slot: int, clean: Callable[[Column], Column]) -> Column:
    """Whether any field of a slot is more than blank. ``clean`` turns blank text to NULL, so it can judge them joined."""
    have = set(columns)
    names = [f"`{f}_{slot}`" for f in fields if f"{f}_{slot}" in have]
    return clean(F.expr(f"concat_ws({', '.join(["''", *names])})")).isNotNull()


def slot_mask(columns: list[str], fields: list[str], slots: list[int],
              clean: Callable[[Column], Column]) -> Column:
    """Bit ``n - 1`` set when any cleaned field of slot ``n`` is non-NULL."""
    mask = F.lit(0)
    for n in slots:
        mask = mask + F.when(_holds_text(columns, fields, n, clean), 1 << (n - 1)).otherwise(0)
    return mask


def _raw_slots(columns: list[str], fields: list[str], slots: list[int],
               clean: Callable[[Column], Column], mask: str | None = None) -> Column:
    """An array with ``slot`` and the raw ``fields`` of each slot that has any, by slot.

    Written as SQL text, since a wide record has too many fields to name each in a call of its own.
    """
    have = set(columns)

    def slot(n: int) -> Column:
        value = lambda f: f"`{f}_{n}`" if f"{f}_{n}" in have else "CAST(NULL AS STRING)"
        filled = F.col(mask).bitwiseAND(1 << (n - 1)) != 0 if mask else _holds_text(columns, fields, n, clean)
        return F.when(filled, F.expr(f"struct({n} AS slot, {', '.join(f'{value(f)} AS `{f}`' for f in fields)})"))

    return F.array_compact(F.array(*map(slot, slots)))


def filled_slots(columns: list[str], fields: list[str], slots: list[int],
                 clean: Callable[[Column], Column]) -> Column:
    """An array with ``slot`` and the cleaned ``fields`` of each slot that has any, by slot.

    Fields missing from the frame count as NULL.
    """
    return F.transform(_raw_slots(columns, fields, slots, clean), lambda s: F.struct(
        s["slot"].alias("slot"), *[clean(s[f]).alias(f) for f in fields]))


def unpivot_slots(df: DataFrame, keep: list, fields: list[str], slots: list[int],
                  clean: Callable[[Column], Column], mask: str | None = None) -> DataFrame:
    """One row per (record, slot) where any cleaned field of the slot is non-NULL.

    ``keep`` columns are carried onto every child row; ``slot`` is added. When ``mask``
    names a :func:`slot_mask` column, it decides which slots exist, so the frame may
    carry only some of the fields. This is a generator over one scan: no shuffle, no
    join. Only filled slots are cleaned.
    """
    rows = df.select(*keep, F.inline(_raw_slots(df.columns, fields, slots, clean, mask)))
    return rows.select(*[clean(F.col(c)).alias(c) if c in fields else c for c in rows.columns])


def named_values(columns: dict[str, str], name: str, value: str) -> Column:
    """An array with a struct of ``name`` and ``value`` for each entry of ``columns``: a label and the column it stands for."""
    text = lambda label: "'" + label.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return F.expr(f"array({', '.join(f'struct({text(label)} AS {name}, {sql_name(c)} AS {value})' for label, c in columns.items())})")


def _text_groups(fields: T.StructType) -> list[list[str]]:
    """The text fields in groups that have a bit each in a bigint."""
    texts = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    return [texts[i:i + 63] for i in range(0, len(texts), 63)]


def pack_text(row: str, fields: T.StructType) -> Column:
    """The struct ``row`` with arrays of its filled text fields, and bits that say which these are.

    Every field of a struct takes room, filled or not. A record with hundreds of text
    fields, few of them filled, is about half as large in this form, and so are sorts
    and shuffles of it. :func:`unpack_text` gives the struct back.
    """
    groups = _text_groups(fields)
    packed = {c for texts in groups for c in texts}
    parts = [f"{row}.{sql_name(c)} AS {sql_name(c)}" for c in fields.names if c not in packed]
    for g, texts in enumerate(groups):
        values = [f"{row}.{sql_name(c)}" for c in texts]
        parts.append(f"{' | '.join(f'IF({v} IS NULL, 0L, {1 << i}L)' for i, v in enumerate(values))} AS _filled{g}")
        parts.append(f"array_compact(array({', '.join(values)})) AS _text{g}")
    return F.expr(f"struct({', '.join(parts)})")


def unpack_text(row: str, fields: T.StructType) -> Column:
    """The struct ``row`` as it was before :func:`pack_text`."""
    value = {c: f"{row}.{sql_name(c)}" for c in fields.names}
    for g, texts in enumerate(_text_groups(fields)):
        for i, c in enumerate(texts):  # a value's place is the number of filled fields before it
            value[c] = f"IF(({row}._filled{g} & {1 << i}L) != 0, get({row}._text{g}, bit_count({row}._filled{g} & {(1 << i) - 1}L)), NULL)"
    return F.expr(f"struct({', '.join(f'{v} AS {sql_name(c)}' for c, v in value.items())})")


def child_id(parent_key: str, slot: str = "slot") -> Column:
    """Deterministic child key ``parent * 100 + slot``; slots stay below 100."""
    return (F.col(parent_key) * F.lit(100) + F.col(slot)).cast("bigint")
