"""Build the congress table from saved revisions of the period HTML page.

Each revision is parsed on its own: the first ``wikitable`` gives one row per
two-year period, rows 1901 to 2019 are kept, the president named in the last
13-cell row above a row applies to it, hand corrections are applied, and the
Senate caucuses, majority and margin are derived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenureflow.functions.text import digits_or_null, digits_or_zero, strip_footnote
from tenureflow.session import broadcast_if_small
from tenureflow.sources.html import class_table_rows

# Background colours of the period table and the party each one stands for.
PARTY_COLOURS = {"#FFB6B6": "Republican", "#B0CEFF": "Democratic"}

# Cell positions of a period row.
TITLE, SPAN = 0, 1
SENATE_CELLS = {"total_senators": 2, "senate_democrats": 3, "senate_republicans": 4, "senate_independents": 5}
HOUSE_CELLS = {"total_house": 7, "house_democrats": 8, "house_republicans": 9, "house_independents": 10}
PRESIDENT = 12
PRESIDENT_ROW_WIDTH = 13

EN_DASH = "–"

# Fields a hand correction may replace: all that are read from the page, but the title it goes by.
PATCHABLE = ["time_span", "start_year", "end_year", *SENATE_CELLS, *HOUSE_CELLS, "president", "party_of_president"]

OUTPUT = [
    "page_id", "title", "time_span", "start_year", "end_year", "total_senators", "senate_democrats",
    "senate_republicans", "total_house", "house_democrats", "house_republicans", "president",
    "party_of_president", "senate_independents", "house_independents", "senate_dem_caucus",
    "senate_rep_caucus", "senate_majority_party", "president_party_senate_majority",
    "president_party_senate_majority_perc",
]


def colour_party(style) -> F.Column:
    """Party named by the colour in a ``background:#RRGGBB`` style; NULL if unknown."""
    colour = F.upper(F.regexp_extract(style, "#[0-9A-Fa-f]{6}", 0))
    mapping = F.create_map(*[x for k, v in PARTY_COLOURS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, colour)


def period_rows(pages: DataFrame, first: str = "1901", last: str = "2019") -> DataFrame:
    """Period rows of each page between the two marker years, with the president carried down.

    Cell texts are cut before their first ``[`` (footnotes). The slice runs
    from the first row whose year span starts with ``first`` through the next
    one starting with ``last``; a marker that is missing falls to the page's
    last row.
    """
    rows = class_table_rows(pages, "wikitable").select(
        "page_id", "row_idx", F.transform("cells", strip_footnote).alias("cells"), "styles")
    page = Window.partitionBy("page_id")
    upto = Window.partitionBy("page_id").orderBy("row_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_president = F.size("cells") == F.lit(PRESIDENT_ROW_WIDTH)
    president = F.when(is_president, F.struct(
        F.col("cells")[PRESIDENT].alias("name"), F.col("styles")[PRESIDENT].alias("style")))
    span = F.coalesce(F.get("cells", F.lit(SPAN)), F.lit(""))
    marked = rows.select(
        "*",
        F.last(president, ignorenulls=True).over(upto).alias("pres"),
        F.coalesce(F.min(F.when(span.startswith(first), F.col("row_idx"))).over(page),
                   F.max("row_idx").over(page)).alias("_from"),
        F.max("row_idx").over(page).alias("_last_row"),
    )
    after = marked.where(F.col("row_idx") >= F.col("_from"))
    bounded = after.select(
        "*", F.coalesce(F.min(F.when(span.startswith(last), F.col("row_idx"))).over(page),
                        F.col("_last_row")).alias("_to"))
    return bounded.where(F.col("row_idx") <= F.col("_to")).drop("_from", "_to", "_last_row")


def extract_periods(rows: DataFrame) -> DataFrame:
    """Typed fields of each period row, before corrections."""
    cell = lambda i: F.get("cells", F.lit(i))  # a short row has NULL in its last places
    style = F.get("styles", F.lit(SENATE_CELLS["senate_independents"]))
    years = F.split(cell(SPAN), EN_DASH)
    counts = {name: digits_or_zero(cell(i)).alias(name) for name, i in {**SENATE_CELLS, **HOUSE_CELLS}.items()}
    return rows.select(
        "page_id", "row_idx",
        cell(TITLE).alias("title"),
        cell(SPAN).alias("time_span"),
        digits_or_null(F.trim(F.get(years, F.lit(0)))).alias("start_year"),
        digits_or_null(F.trim(F.try_element_at(years, F.lit(2)))).alias("end_year"),
        *counts.values(),
        F.col("pres.name").alias("president"),
        colour_party(F.col("pres.style")).alias("party_of_president"),
        colour_party(style).alias("independents_party"),
        F.col("pres.style").alias("_president_style"),
        style.alias("_independents_style"),
    )


def apply_patches(periods: DataFrame, patches: DataFrame) -> DataFrame:
    """Replace fields of periods by title; a text that is no number leaves a number as it is.

    Patches are a small hand-kept table, broadcast after a row-count check;
    a title may have several fields and may match no period. Of several values for
    one field the largest text counts.
    """
    kinds = {f: t for f, t in periods.dtypes if f in PATCHABLE}
    fixes = patches.groupBy("title").agg(*[F.max(F.when(F.col("field") == f, F.col("value"))).alias(f"_{f}") for f in kinds])
    j = periods.join(broadcast_if_small(fixes), "title", "left")
    return j.select(*[F.coalesce(F.col(f"_{c}").try_cast(kinds[c]), F.col(c)).alias(c) if c in kinds else F.col(c)
                      for c in periods.columns])


def derive_majority(periods: DataFrame) -> DataFrame:
    """Caucus sizes, majority party and the president's signed margin.

    Independents join the caucus their colour names (neither if uncoloured).
    A tie goes to the president's party. Any non-Republican president counts
    as Democratic for the margin; its share divides by all senators.
    """
    ind = F.col("senate_independents")
    dem = F.col("senate_democrats") + F.when(F.col("independents_party") == "Democratic", ind).otherwise(0)
    rep = F.col("senate_republicans") + F.when(F.col("independents_party") == "Republican", ind).otherwise(0)
    with_caucus = periods.select("*", dem.alias("senate_dem_caucus"), rep.alias("senate_rep_caucus"))
    d, r = F.col("senate_dem_caucus"), F.col("senate_rep_caucus")
    majority = F.when(d > r, F.lit("Democratic")).when(r > d, F.lit("Republican")).otherwise(F.col("party_of_president"))
    margin = F.when(F.col("party_of_president") == "Republican", r - d).otherwise(d - r)
    return with_caucus.select(
        "*", majority.alias("senate_majority_party"), margin.alias("president_party_senate_majority"),
        F.try_divide(margin.cast("double"), F.col("total_senators").cast("double"))
        .alias("president_party_senate_majority_perc"),
    )


def build_congress(pages: DataFrame, patches: DataFrame) -> DataFrame:
    """Congress rows 1901-2019 of every saved page revision, keyed by (page, title)."""
    periods = apply_patches(extract_periods(period_rows(pages)), patches)
    return derive_majority(periods).select(*OUTPUT)


def congress_violations(pages: DataFrame) -> DataFrame:
    """Colours that name no party and year spans that don't read, in one pass over the pages.

    Columns: ``page_id``, ``title``, ``rule`` (``unknown_colour`` or
    ``bad_year_span``), ``text``. Independents may have no colour, presidents must.
    """
    issue = lambda found, rule, text: F.when(found, F.struct(F.lit(rule).alias("rule"), F.col(text).alias("text")))
    issues = F.array(
        issue(F.col("party_of_president").isNull(), "unknown_colour", "_president_style"),
        issue(F.col("independents_party").isNull() & F.contains("_independents_style", F.lit("#")), "unknown_colour", "_independents_style"),
        issue(F.col("start_year").isNull() | F.col("end_year").isNull(), "bad_year_span", "time_span"))
    found = extract_periods(period_rows(pages)).select("page_id", "title", F.explode(F.filter(issues, lambda i: i.isNotNull())).alias("i"))
    return found.select("page_id", "title", "i.rule", "i.text")


def latest_page(pages: DataFrame) -> DataFrame:
    """The page with the latest ``fetched_at`` (ties: the larger id)."""
    pick = pages.agg(F.max(F.struct("fetched_at", "page_id")).alias("m")).select(F.col("m.page_id").alias("page_id"))
    # One row by construction.
    return pages.join(F.broadcast(pick), "page_id", "left_semi")


def latest_congress(pages: DataFrame, patches: DataFrame) -> DataFrame:
    """Congress rows of the most recently fetched page, without the page id."""
    return build_congress(latest_page(pages), patches).drop("page_id")
