"""Jobs over a folder of input tables.

Every function here takes a Spark session and the folder holding the input
Parquet tables (``judge_export``, ``congress_sheet``, ``failed_nomination_sheet``,
``period_pages``, ``period_patches``, ``nomination_pages``) and returns a lazy
DataFrame; nothing is collected. Court, year and period choices that the
dashboard offers are keyword arguments with the dashboard's defaults.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenureflow import schemas
from tenureflow.operators.intervals import DEFAULT_GRID
from tenureflow.plans import composition as comp
from tenureflow.plans import (
    careers,
    changes,
    confirmations,
    congress,
    failed,
    history,
    matches,
    nomination_pages,
    people,
    period_pages,
    quality,
    refresh,
    schools,
    service,
    summaries,
    waits,
)
from tenureflow.session import fresh_folder, work_root
from tenureflow.streaming import people as people_stream
from tenureflow.sources import html
from tenureflow.sources import sinks, tables
from tenureflow.sources.csv_export import read_csv_export


# --- people -----------------------------------------------------------------

def kept_people(spark: SparkSession, root: str) -> people.People:
    """Newest agreeing export row per person, every column carried."""
    return people.select_people(tables.read_export(spark, root))


def core_people(spark: SparkSession, root: str, person_fields: list[str] | None = None,
                education: bool = False) -> people.People:
    """Newest agreeing export row per person, carrying only the core appointment fields."""
    return people.select_people(tables.read_export(spark, root), people.CORE_APPOINTMENT_FIELDS,
                                person_fields, education)


def appointments(spark: SparkSession, root: str) -> DataFrame:
    """Appointments with the core fields: court, president, party, dates, interval and wait."""
    return people.appointment_table(core_people(spark, root).kept)


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under the work folder, and read from there."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_people(export: DataFrame, out: str) -> DataFrame:
    """Write the judge, appointment and education tables under ``out``; returns the second.

    ``quarantine`` there names the people left out because their newest rows disagree,
    and ``violations`` has the date texts that don't parse and the appointments without
    a start date.
    """
    spark = export.sparkSession
    work_root(spark)
    found = people.select_people(export, materialize=True)
    for name, table in (("judge", people.judge_table), ("appointment", people.appointment_table), ("education", people.education_table)):
        table(found.kept).write.parquet(f"{out}/{name}")
    found.conflicts.write.parquet(f"{out}/quarantine")
    appointment = spark.read.parquet(f"{out}/appointment")
    no_start = appointment.where("start_date is null").select(
        "nid", "slot", F.lit("start_date").alias("field"), F.lit(None).cast("string").alias("text"))
    people.bad_date_texts(found.kept).unionByName(no_start).write.parquet(f"{out}/violations")
    return appointment


def load_people(spark: SparkSession, root: str) -> DataFrame:
    """Load the export into new judge, appointment and education tables; returns one row per kept person and filled slot."""
    return write_people(tables.read_export(spark, root), fresh_folder(spark, "people_tables"))


def load_people_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The same from published CSV files."""
    return write_people(read_csv_export(spark, folder), fresh_folder(spark, "people_tables"))


def judge_table(spark: SparkSession, root: str) -> DataFrame:
    """One clean, typed row per kept person."""
    ppl = people.select_people(tables.read_export(spark, root), [], schemas.PERSON_FIELDS, education=False)
    return people.judge_table(ppl.kept)


def education_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per kept person and filled degree slot."""
    ppl = people.select_people(tables.read_export(spark, root), [], education=True)
    return people.education_table(ppl.kept)


def education_by_person(spark: SparkSession, root: str) -> DataFrame:
    """The judge table with each person's degrees nested in it."""
    ppl = people.select_people(tables.read_export(spark, root), [], schemas.PERSON_FIELDS, education=True)
    return people.education_by_person(ppl.kept)


# --- period composition -----------------------------------------------------

def composition_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Serving, appointed and terminated counts per period and party (flagship)."""
    return comp.composition_by_period(spark, appointments(spark, root), DEFAULT_GRID)


def composition_top_court(spark: SparkSession, root: str) -> DataFrame:
    """The flagship series for the court with the most appointments."""
    return comp.composition_top_court(spark, appointments(spark, root), DEFAULT_GRID)


def composition_appeals_courts(spark: SparkSession, root: str,
                               court_type: str = "U.S. Court of Appeals") -> DataFrame:
    """The flagship series over one court type, as the dashboard filter gives it."""
    return comp.composition_by_period(spark, appointments(spark, root), DEFAULT_GRID, court_type=court_type)


def composition_by_court(spark: SparkSession, root: str) -> DataFrame:
    """Sparse series per court and party, for the flat line-graph extract."""
    return comp.composition_by_court(appointments(spark, root), DEFAULT_GRID)


def composition_by_court_type(spark: SparkSession, root: str) -> DataFrame:
    """Dense series per court type and party."""
    return comp.composition_by_court_type(spark, appointments(spark, root), DEFAULT_GRID)


def demographics_by_period(spark: SparkSession, root: str) -> DataFrame:
    """The flagship counts by gender and race or ethnicity."""
    fields = ["gender", "race_or_ethnicity"]
    typed = people.typed_people(core_people(spark, root, fields).kept)
    return comp.demographics(people.appointment_table(typed, carry=fields), DEFAULT_GRID)


def composition_cube(spark: SparkSession, root: str) -> DataFrame:
    """The flagship counts for every choice of court type, court name, gender and race or ethnicity."""
    fields = ["gender", "race_or_ethnicity"]
    typed = people.typed_people(core_people(spark, root, fields).kept)
    return summaries.composition_cube(people.appointment_table(typed, carry=fields), DEFAULT_GRID)


def peak_concurrent_service(spark: SparkSession, root: str) -> DataFrame:
    """Size of the bench on each day that changes it, and the highest it had ever stood."""
    work_root(spark)
    return service.peak_service(appointments(spark, root))


def tenure_survival(spark: SparkSession, root: str) -> DataFrame:
    """How long appointments last per court type, counting those still open."""
    return service.tenure_survival(appointments(spark, root), service.latest_day(tables.read_export(spark, root)))


def court_majority_flips(spark: SparkSession, root: str) -> DataFrame:
    """When each court's majority passed from one party's appointees to the other's."""
    return service.majority_flips(appointments(spark, root))


def court_paths(spark: SparkSession, root: str) -> DataFrame:
    """The sequences of courts that many careers share."""
    work_root(spark)
    return careers.court_paths(appointments(spark, root))


def vacancy_chains(spark: SparkSession, root: str) -> DataFrame:
    """Appointments that followed one another because each opened a seat for the next."""
    work_root(spark)
    return careers.vacancy_chains(_appointments_with(spark, root, "seat_id").checkpoint())


def court_slice_totals(spark: SparkSession, root: str, court_type: str = "U.S. District Court",
                       year: int = 1955) -> DataFrame:
    """The three measures per party over one court type in one period."""
    return comp.slice_totals(spark, composition_by_court(spark, root), court_type, year)


def headcount_change(spark: SparkSession, root: str) -> DataFrame:
    """Appointments in office at each period's start, by party, and the change."""
    return comp.headcount_change(spark, appointments(spark, root), DEFAULT_GRID)


def court_headcount_change(spark: SparkSession, root: str) -> DataFrame:
    """Appointments in office at each period's start, by court type and party, and the change."""
    return comp.court_headcount_change(appointments(spark, root), DEFAULT_GRID)


def total_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Appointments in office at each period's start, both parties together."""
    return comp.total_headcount(headcount_change(spark, root))


def composition_series_arrays(spark: SparkSession, root: str) -> DataFrame:
    """The flagship series as one year-ordered array per party and measure."""
    return comp.series_arrays(composition_by_period(spark, root))


def series_extent(spark: SparkSession, root: str) -> DataFrame:
    """Global extremes of the series and of the waits."""
    appts = appointments(spark, root)
    return comp.series_extent(
        comp.headcount_change(spark, appts, DEFAULT_GRID),
        comp.composition_by_period(spark, appts, DEFAULT_GRID),
        appts, DEFAULT_GRID)


def line_graph_export(spark: SparkSession, root: str) -> DataFrame:
    """Court-grain series nested per year, also written as JSON Lines to a new folder."""
    work_root(spark)
    entries = comp.line_graph_entries(composition_by_court(spark, root)).checkpoint()
    sinks.write_json_lines(entries, fresh_folder(spark, "line_graph"))
    return entries


# --- congress dimension and waits ------------------------------------------

def _congress(spark: SparkSession, root: str) -> DataFrame:
    return congress.load_congress_sheet(tables.read_congress_sheet(spark, root))


def load_congress_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Validate the curated sheet and write it as the congress table, to a new folder."""
    return _written(_congress(spark, root), "congress")


def load_congress_csv(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Load the curated sheet from its headed CSV file and publish it as the congress table under ``out``.

    A sheet that is refused leaves the published table as it was.
    """
    out = out or _out_folder(spark, path, "congress_table")
    loaded = congress.load_congress_sheet(congress.read_sheet_text(sinks.read_csv(spark, path)))
    version = sinks.new_version()
    sinks.stage_tables({"congress": loaded}, out, version)
    sinks.commit_version(spark, out, version)
    return sinks.read_published(spark, out, "congress")


def headcount_with_margin(spark: SparkSession, root: str) -> DataFrame:
    """Point-in-time counts beside the Senate margin of the period."""
    return comp.with_margin(headcount_change(spark, root), _congress(spark, root))


def waits_by_president(spark: SparkSession, root: str) -> DataFrame:
    """Waits per period president as aligned arrays, for box plots; presidents in order of time."""
    found = waits.waits_by_president(appointments(spark, root), _congress(spark, root))
    return found.orderBy(F.array_min("start_years"), "president", "party")


def waits_by_president_district_courts(spark: SparkSession, root: str,
                                       court_type: str = "U.S. District Court") -> DataFrame:
    """Waits per period president over one court type."""
    appts = comp.filter_courts(appointments(spark, root), court_type=court_type)
    return waits.waits_by_president(appts, _congress(spark, root))


def waits_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Sorted waits per period with its president and party."""
    return waits.waits_by_period(appointments(spark, root), _congress(spark, root))


def waits_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Waits in five named nomination-date ranges."""
    return waits.waits_by_cohort(appointments(spark, root))


def _wait_detail(spark: SparkSession, root: str, person_fields: list[str]) -> DataFrame:
    """Waits with their period; only the person fields asked for are carried through the shuffle."""
    typed = people.typed_people(core_people(spark, root, person_fields).kept)
    carry = [c for c in people.judge_table_columns() if c in typed.columns and c in ("jid", *person_fields)]
    return waits.wait_detail(people.appointment_table(typed, carry=carry), _congress(spark, root), ["nid", *carry])


def wait_detail(spark: SparkSession, root: str) -> DataFrame:
    """One row per wait with the person, the period and its margin."""
    return _wait_detail(spark, root, schemas.PERSON_FIELDS)


def wait_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Exact box-plot statistics of waits per period and presidential party."""
    return waits.wait_box_stats(_wait_detail(spark, root, []))


def wait_box_stats_by_court_type(spark: SparkSession, root: str) -> DataFrame:
    """Exact box-plot statistics of waits per period, presidential party and court type."""
    detail = waits.wait_detail(appointments(spark, root), _congress(spark, root), ["court_type"])
    return waits.wait_box_stats_by_court_type(detail)


def president_wait_summary(spark: SparkSession, root: str) -> DataFrame:
    """Number of waits and their exact quartiles per period president."""
    return waits.president_wait_summary(appointments(spark, root), _congress(spark, root))


def wait_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Waits outside their group's box-plot fences."""
    work_root(spark)
    detail = _wait_detail(spark, root, []).select(
        "id", "congress_start_year", "party_of_president", "days_to_confirm").checkpoint()
    return waits.wait_outliers(detail, waits.wait_box_stats(detail))


def wait_vs_margin(spark: SparkSession, root: str) -> DataFrame:
    """Each wait beside the margin of the congress that began in its nomination year."""
    return waits.wait_vs_margin(appointments(spark, root), _congress(spark, root)) \
        .orderBy(F.desc("start_year"))


def median_wait_vs_margin(spark: SparkSession, root: str) -> DataFrame:
    """Discrete median wait per appointment start year and margin, after 1980."""
    by_margin = waits.wait_vs_margin(appointments(spark, root), _congress(spark, root))
    return waits.median_wait_vs_margin(by_margin)


def median_wait_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Number of waits and discrete median per period."""
    return waits.median_wait_by_period(appointments(spark, root), _congress(spark, root))


def period_detail(spark: SparkSession, root: str, start_year: int = 1969) -> DataFrame:
    """Drill-down of one period's confirmed appointments."""
    return waits.period_detail(_wait_detail(spark, root, ["first_name", "last_name"]), start_year)


def approx_wait_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based quartiles of waits per period and party."""
    return waits.approx_wait_quartiles(_wait_detail(spark, root, []))


def _appointments_with(spark: SparkSession, root: str, *fields: str) -> DataFrame:
    """Appointments with the core fields and ``fields``."""
    wanted = [*people.CORE_APPOINTMENT_FIELDS, *fields]
    return people.appointment_table(people.select_people(tables.read_export(spark, root), wanted, education=False).kept)


def confirmation_votes_by_period(spark: SparkSession, root: str) -> DataFrame:
    """How contested confirmations were, by the Senate's recorded votes."""
    return confirmations.confirmation_votes(_appointments_with(spark, root, "ayes_nays"), _congress(spark, root))


def wait_quantile_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of waits for every choice of court and president, from stored sketches."""
    sketches = summaries.wait_sketches(appointments(spark, root), _congress(spark, root))
    return summaries.wait_quantiles(_written(sketches, "wait_sketches"))


def stage_waits_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Median days of each step from nomination to commission."""
    dates = ("committee_referral_date", "hearing_date", "committee_action_date")
    return confirmations.stage_waits(_appointments_with(spark, root, *dates), _congress(spark, root))


def seat_vacancies(spark: SparkSession, root: str) -> DataFrame:
    """How long each seat stood empty between two holders."""
    return confirmations.seat_vacancies(_appointments_with(spark, root, "seat_id"))


def wait_margin_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Whether waits depend on the president's Senate margin, on three scales."""
    return confirmations.margin_correlation(spark, waits.wait_vs_margin(appointments(spark, root), _congress(spark, root)))


# --- failed nominations -----------------------------------------------------

def _failed(spark: SparkSession, root: str) -> DataFrame:
    return failed.load_failed_nominations(tables.read_failed_sheet(spark, root))


def load_failed_nominations(spark: SparkSession, root: str) -> DataFrame:
    """Write the typed unsuccessful-nomination table to a new folder, and beside it the rows with unreadable parts."""
    _written(failed.unreadable_rows(tables.read_failed_sheet(spark, root)), "unsuccessful_nomination_violations")
    return _written(_failed(spark, root), "unsuccessful_nomination")


def failed_by_president(spark: SparkSession, root: str) -> DataFrame:
    """Failed nominations per president and period since 1900."""
    return failed.failed_by_president(_failed(spark, root)) \
        .orderBy("congress_start_year", "president")


def failed_by_party(spark: SparkSession, root: str) -> DataFrame:
    """Failed nominations per president, party (from their appointments) and period."""
    return failed.failed_by_party(_failed(spark, root), appointments(spark, root))


def failed_detail(spark: SparkSession, root: str) -> DataFrame:
    """Each failed nomination with its period's attributes; the export."""
    return failed.failed_detail(_failed(spark, root), _congress(spark, root))


def failed_share_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed appointments against failed nominations per period."""
    return failed.failed_share_by_period(
        appointments(spark, root), _failed(spark, root), _congress(spark, root))


def failed_nominee_matches(spark: SparkSession, root: str) -> DataFrame:
    """Failed nominees who were appointed later, matched by name."""
    kept = core_people(spark, root, matches.NAME_FIELDS).kept
    return matches.failed_nominee_matches(_failed(spark, root), people.appointment_table(kept, carry=matches.NAME_FIELDS))


# --- rosters and schools ----------------------------------------------------

def roster_overlap(spark: SparkSession, root: str) -> DataFrame:
    """About how many people of one period serve in each later one too, from a stored sketch per period."""
    sketches = _written(summaries.roster_sketches(period_roster(spark, root)), "roster_sketches")
    return summaries.roster_overlap(spark, sketches)


def period_roster(spark: SparkSession, root: str) -> DataFrame:
    """Every appointment serving in each period."""
    return schools.period_roster(appointments(spark, root))


def _school_counts(spark: SparkSession, root: str) -> DataFrame:
    return schools.school_counts(core_people(spark, root, education=True).kept)


def schools_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Nested school export per period."""
    kept = core_people(spark, root, education=True).kept
    return schools.schools_by_period(spark, schools.period_roster(people.appointment_table(kept)), schools.school_counts(kept))


def school_counts_long(spark: SparkSession, root: str) -> DataFrame:
    """Degree counts per period and school, long form."""
    return schools.school_counts_long(_school_counts(spark, root))


def latest_school_share(spark: SparkSession, root: str, back: int = 0) -> DataFrame:
    """J.D. shares by school in the latest period, or ``back`` periods before it."""
    return schools.latest_school_share(_school_counts(spark, root), back=back)


def school_share_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Each school's share of all degrees per period."""
    return schools.school_share_by_period(_school_counts(spark, root))


def approx_distinct_schools(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct schools among each period's members."""
    return schools.approx_distinct_schools(spark, _school_counts(spark, root))


def roster_diff(spark: SparkSession, root: str, before: int = 2015, after: int = 2017) -> DataFrame:
    """People who left or joined between two periods' rosters."""
    return schools.roster_diff(appointments(spark, root), before, after)


def court_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Modern courts offered as dashboard filters."""
    return schools.court_catalog(appointments(spark, root))


def court_name_options(spark: SparkSession, root: str) -> DataFrame:
    """Court names offered for each court type, and for all types when none is chosen."""
    return schools.court_name_options(court_catalog(spark, root))


def court_names_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Court names grouped under each court type."""
    return schools.court_names_by_type(court_catalog(spark, root))


# --- saved HTML pages -------------------------------------------------------

def period_table_cells(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the first wikitable of each saved period page."""
    return html.class_table_rows(tables.read_pages(spark, root, "period_pages"), "wikitable")


def build_congress(spark: SparkSession, root: str) -> DataFrame:
    """Congress rows 1901-2019 of every saved period page, corrected and derived."""
    return period_pages.build_congress(tables.read_pages(spark, root, "period_pages"), tables.read_patches(spark, root))


def latest_congress_csv(spark: SparkSession, root: str) -> DataFrame:
    """Congress rows of the most recently fetched period page, also written as one headed CSV file."""
    work_root(spark)
    rows = period_pages.latest_congress(
        tables.read_pages(spark, root, "period_pages"), tables.read_patches(spark, root)).checkpoint()
    sinks.write_csv(rows, fresh_folder(spark, "latest_congress"), single_file=True)  # a row per period
    return rows


def nomination_table_cells(spark: SparkSession, root: str) -> DataFrame:
    """Titled rows of every table of each saved nomination page."""
    return nomination_pages.nomination_table_cells(tables.read_pages(spark, root, "nomination_pages"))


def build_failed_nominations(spark: SparkSession, root: str) -> DataFrame:
    """Typed failed nominations parsed from the saved pages."""
    return nomination_pages.failed_nomination_rows(tables.read_pages(spark, root, "nomination_pages"))


def scrape_failed_to_sheet(spark: SparkSession, root: str) -> DataFrame:
    """The failed-nomination text sheet, also written as headed CSV files."""
    work_root(spark)
    rows = nomination_pages.failed_sheet_text(tables.read_pages(spark, root, "nomination_pages")).checkpoint()
    sinks.write_csv(rows, fresh_folder(spark, "failed_nomination_sheet"))
    return rows


def load_scraped_nominations(spark: SparkSession, root: str) -> DataFrame:
    """Saved pages to the unsuccessful-nomination table, by way of the CSV sheet; unreadable rows are written beside it."""
    path = fresh_folder(spark, "scraped_sheet")
    sinks.write_csv(nomination_pages.failed_sheet_text(tables.read_pages(spark, root, "nomination_pages")), path)
    texts = ["congress", "nominee", "court_name", "outcome"]
    sheet = sinks.read_csv(spark, path).select(*schemas.FAILED_SHEET_COLUMNS).na.fill("", texts)
    loaded = _written(failed.load_failed_nominations(sheet), "unsuccessful_nomination")
    _written(loaded.where("president is null or nomination_date is null"), "unsuccessful_nomination_violations")
    return loaded


# --- quality ----------------------------------------------------------------

def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing-value count and ratio per raw export column."""
    return quality.null_profile(tables.read_raw_export(spark, root))


def null_ratio_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Ten-bin histogram of the export's per-column missing ratios."""
    return quality.ratio_histogram(null_profile(spark, root))


def appointments_missing_confirmation(spark: SparkSession, root: str) -> DataFrame:
    """People whose first appointment lacks a confirmation date."""
    fields = ["court_name", "nomination_date", "confirmation_date"]
    ppl = people.select_people(tables.read_export(spark, root), fields, education=False)
    return quality.missing_confirmation(ppl.kept)


def export_inferred_types(spark: SparkSession, root: str) -> DataFrame:
    """Narrowest type that fits each raw export column."""
    return quality.inferred_types(tables.read_raw_export(spark, root))


def export_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """People whose newest export rows disagree; the rows themselves go to a new quarantine table."""
    export = tables.read_export(spark, root)
    return quality.conflict_report(_written(quality.quarantined_rows(export, people.select_people(export).conflicts), "quarantine"))


def export_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Which values of a person changed from one export run to the next."""
    return changes.export_change_log(tables.read_export(spark, root))


def tenure_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Appointments with no start, inverted intervals, negative waits or service after death."""
    typed = people.typed_people(core_people(spark, root, ["death_year"]).kept)
    return quality.tenure_anomalies(people.appointment_table(typed, carry=["death_year"]))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts of the loaded tables per (table, rule)."""
    fields = sorted(set(people.CORE_APPOINTMENT_FIELDS) | set(schemas.APPOINTMENT_DATES))
    work_root(spark)
    ppl = people.select_people(tables.read_export(spark, root), fields, schemas.PERSON_FIELDS, education=True,
                               materialize=True)
    return quality.check_constraints(
        spark,
        conflicts=ppl.conflicts,
        judge=people.judge_table(ppl.kept),
        appointments=people.appointment_table(ppl.kept),
        education=people.education_table(ppl.kept),
        bad_dates=people.bad_date_texts(ppl.kept),
        congress_violations=congress.sheet_violations(tables.read_congress_sheet(spark, root)),
        failed_violations=failed.failed_sheet_violations(tables.read_failed_sheet(spark, root)),
    )


# --- stored tables ----------------------------------------------------------

def _out_folder(spark: SparkSession, root: str, purpose: str) -> str:
    return f"{work_root(spark)}/{purpose}/{hashlib.sha1(root.encode()).hexdigest()[:16]}"


def refresh_all_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build, validate and publish all seven tables under ``out``; row counts.

    Without ``out`` they go to the work folder, which may be cleaned.
    """
    return refresh.refresh_all_tables(spark, root, out or _out_folder(spark, root, "tenure_tables"))


def merge_export_runs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge export runs not applied before into the tables stored in ``out``; the resulting appointment table."""
    return refresh.merge_export_runs(spark, root, out or _out_folder(spark, root, "merged_tables"))


def appointments_as_of(spark: SparkSession, root: str, at: str | None = None) -> DataFrame:
    """Write the history of the appointment table over all export runs, and return it.

    With ``at``, a time such as ``2021-06-30``, the result is the table as it stood then.
    """
    told = _written(history.appointment_history(tables.read_export(spark, root)), "appointment_history")
    return told if at is None else history.table_as_of(told, F.lit(at).cast("timestamp"))


def series_by_change(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Which period counts each export run revised, from counts stored in ``out`` and kept up run by run."""
    changes = history.update_series(tables.read_export(spark, root), out or _out_folder(spark, root, "series_changes"))
    return history.series_by_change(changes)


# --- dashboard --------------------------------------------------------------

def dashboard_refresh(spark: SparkSession, root: str, court_type: str | None = "U.S. District Court",
                      court_name: str | None = None) -> DataFrame:
    """Both dashboard results for one court choice, one row per party.

    The period series as year-ordered arrays, and the waits of the
    presidents of that party's periods as aligned arrays. A party with waits but
    without a series, as before 1901, has NULL for the series.
    """
    appts = comp.filter_courts(appointments(spark, root), court_type, court_name)
    series = comp.series_arrays(comp.composition_by_period(spark, appts, DEFAULT_GRID))
    by_president = waits.waits_by_president(appts, _congress(spark, root))
    nested = by_president.groupBy("party").agg(
        F.sort_array(F.collect_list(F.struct("president", "start_years", "days_to_confirm"))).alias("waits"))
    return series.join(nested, "party", "full").select(
        "party", "years", "n_judges", "n_appointed", "n_terminated",
        F.coalesce(F.col("waits"), F.array().cast(
            "array<struct<president:string,start_years:array<int>,days_to_confirm:array<int>>>")).alias("waits"))


# --- streaming --------------------------------------------------------------

def _stream(spark: SparkSession, root: str) -> str:
    out = _out_folder(spark, root, f"people_stream_v{people_stream.STATE_VERSION}")
    people_stream.run_people_stream(spark, tables.stream_path(root, "judge_export"), out)
    return out


def stream_people_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The appointment table kept current from the export read as a stream."""
    return people_stream.current_appointments(spark, _stream(spark, root))


def stream_composition_by_period(spark: SparkSession, root: str) -> DataFrame:
    """The flagship series kept current from the export read as a stream."""
    return people_stream.current_series(spark, _stream(spark, root))


def period_page_violations(spark: SparkSession, root: str) -> DataFrame:
    """Period rows with an unknown president colour or an unreadable year span."""
    return period_pages.congress_violations(tables.read_pages(spark, root, "period_pages"))


def nomination_page_violations(spark: SparkSession, root: str) -> DataFrame:
    """Nomination rows whose date text is present but unreadable."""
    return nomination_pages.bad_nomination_dates(tables.read_pages(spark, root, "nomination_pages"))
