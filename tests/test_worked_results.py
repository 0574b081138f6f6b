"""Jobs and plans over a few made-up rows, with results worked by hand."""

import datetime as dt

import pytest

from builders import RUN_1, RUN_2, appointment_fields, export_frame, export_row
from tenureflow import jobs, schemas
from tenureflow.plans import composition, congress, failed, people, quality
from tenureflow.sources import sinks

DISTRICT, APPEALS = "U.S. District Court", "U.S. Court of Appeals"


def term(n, court_type, court, president, party, start, end=None, **more):
    return appointment_fields(n, court_type=court_type, court_name=court, appointing_president=president,
                              party_of_appointing_president=party, confirmation_date=start, termination_date=end, **more)


def period(title, start, president, party, margin):
    return (title, f"{start}–{start + 2}", start, start + 2, 90, 40, 50, 300, 150, 150, president, party, 0, 0, 40, 50, party, margin, margin / 90)


PERIODS = [period("91st", 1969, "Ada", "Republican", 9), period("116th", 2019, "Bo", "Democratic", -18)]
NOMINATIONS = [("Ada (1969-1974) ", "91st", "1969", "1971", "Nell (1)", "X", "1969-05-01 00:00:00", "False", "rejected"),
               ("Ada (1969-1974) ", "91st", "1969", "1971", "Otto", "X", "1970-05-01 00:00:00", "True", "withdrawn"),
               ("Cy (1850-1853)", "31st", "1850", "1851", "Pia", "Y", "1850-05-01 00:00:00", "False", "rejected")]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Two people with degrees, one without a first confirmation, and one left out because rows disagree."""
    folder = str(tmp_path_factory.mktemp("inputs"))
    rows = [
        export_row(1, first_name="Una", last_name="Ash", gender="Female", school_1="Alder", degree_1="J.D.", degree_year_1="1960", school_3="Birch ",
                   **term(1, DISTRICT, "X", "Ada", "Republican", "1969-03-11", "1990-01-01", nomination_date="1969-03-01"),
                   **term(2, APPEALS, "Z", "Ada", "Republican", "1990-02-01", nomination_date="1989-02-01")),
        export_row(2, last_name="Elm", school_1="Alder", degree_1="j.d.",
                   **term(1, DISTRICT, "X", "Bo", "Democratic", "2019-04-10", nomination_date="2019-04-01")),
        export_row(3, last_name="Fir", **appointment_fields(1, court_name="W"), **term(2, DISTRICT, "W", "Cy", "Whig", "1850-01-01")),
        export_row(4, last_name="Oak"), export_row(4, last_name="Yew")]
    export_frame(spark, rows).write.parquet(f"{folder}/judge_export.parquet")
    spark.createDataFrame(PERIODS, schemas.congress_schema()).write.parquet(f"{folder}/congress_sheet.parquet")
    spark.createDataFrame(NOMINATIONS, ", ".join(f"{c} string" for c in schemas.FAILED_SHEET_COLUMNS)).write.parquet(f"{folder}/failed_nomination_sheet.parquet")
    return folder


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_education_nested_under_its_person(spark, root):
    got = {r.nid: r for r in jobs.education_by_person(spark, root).collect()}
    assert [tuple(d) for d in got[1].education] == [(101, 1, 1, "Alder", "J.D.", 1960), (103, 1, 3, "Birch", None, None)]
    assert got[3].education == [] and set(got) == {1, 2, 3} and got[1].first_name == "Una"


def test_periods_and_waits(spark, root):
    assert rows_of(jobs.period_detail(spark, root)) == [(101, "Una Ash", "X", "Ada", 10, dt.date(1969, 3, 1), pytest.approx(55))]
    assert rows_of(jobs.approx_wait_quartiles(spark, root)) == [(1969, "Republican", 1, 10, 10, 10), (2019, "Democratic", 1, 9, 9, 9)]
    assert rows_of(jobs.waits_by_president_district_courts(spark, root)) == [("Ada", "Republican", [1969], [10]), ("Bo", "Democratic", [2019], [9])]
    assert [r.president for r in jobs.waits_by_president(spark, root).collect()] == ["Ada", "Bo"]
    board = {r.party: r for r in jobs.dashboard_refresh(spark, root).collect()}
    assert [w.president for w in board["Republican"].waits] == ["Ada"] and board["Democratic"].n_appointed[-1] == 1


def test_courts_and_schools(spark, root):
    assert rows_of(jobs.court_catalog(spark, root)) == [(APPEALS, "Z"), (DISTRICT, "X")]
    assert rows_of(jobs.court_names_by_type(spark, root)) == [(APPEALS, ["Z"]), (DISTRICT, ["X"])]
    assert rows_of(jobs.latest_school_share(spark, root)) == [("Alder", 2, 1.0)]
    assert rows_of(jobs.latest_school_share(spark, root, back=1)) == [("Alder", 1, 1.0)]
    assert rows_of(jobs.appointments_missing_confirmation(spark, root)) == [(3, "W", None, 1)]
    assert rows_of(jobs.roster_diff(spark, root, 2017, 2019)) == [(2, "joined")]


def test_headcounts(spark, root):
    appointments = jobs.appointments(spark, root)
    counts = composition.headcount_change(spark, appointments)
    totals = {r.year: r.total_judges for r in composition.total_headcount(counts).collect()}
    assert (totals[1969], totals[1971], totals[1991], totals[2019]) == (1, 1, 1, 2)
    beside = {(r.year, r.party): r.president_party_senate_majority for r in jobs.headcount_with_margin(spark, root).collect()}
    assert (beside[1969, "Democratic"], beside[2019, "Republican"], beside[1971, "Republican"]) == (9, -18, None)
    assert rows_of(jobs.court_slice_totals(spark, root, DISTRICT, 1969)) == [("Democratic", 0, 0, 0), ("Republican", 0, 1, 1)]


def test_failed_nominations(spark, root):
    assert rows_of(jobs.failed_by_president(spark, root)) == [("Ada", 1969, 2)]
    assert rows_of(jobs.failed_by_party(spark, root)) == [("Ada", "Republican", 1969, 2), ("Cy", "Whig", 1850, 1)]
    detail = {r.nominee: r for r in jobs.failed_detail(spark, root).collect()}
    assert {n: (r.later_appointed, r.congress_president, r.title) for n, r in detail.items()} == {"Nell (1)": (True, "Ada", "91st"), "Otto": (False, "Ada", "91st")}


def test_every_rule_is_counted(spark):
    """Rows that break each of the ten rules; two unreadable dates that load as one row are one row but two texts."""
    export = export_frame(spark, [export_row(1, RUN_2, **appointment_fields(1, nomination_date="n.d.", hearing_date="1950-13-01", court_name="X"))])
    conflicts = spark.createDataFrame([(7, RUN_1), (8, RUN_1)], "nid long, exported_at timestamp")
    day = dt.date
    appointments = spark.createDataFrame([(1, None, None), (1, day(1950, 1, 2), day(1950, 1, 1)), (2, day(1950, 1, 1), None)], "nid long, start_date date, end_date date")
    sheet = [PERIODS[0], PERIODS[0], PERIODS[0][:-1] + (0.5,), PERIODS[1][:10] + (None,) + PERIODS[1][11:]]
    bad = [NOMINATIONS[0][:6] + (text,) + NOMINATIONS[0][7:] for text in ("soon", "later", "later")] + [("nobody", *NOMINATIONS[1][1:])]
    report = quality.check_constraints(
        spark, conflicts=conflicts, judge=spark.createDataFrame([(1,)], "nid long"), appointments=appointments,
        education=spark.createDataFrame([(1,), (3,), (4,), (5,)], "nid long"), bad_dates=people.bad_date_texts(export),
        congress_violations=congress.sheet_violations(spark.createDataFrame(sheet, schemas.congress_schema())),
        failed_violations=failed.failed_sheet_violations(spark.createDataFrame(bad, ", ".join(f"{c} string" for c in schemas.FAILED_SHEET_COLUMNS))))
    assert {(r.table_name, r.rule): r.violations for r in report.collect()} == {
        ("judge", "pk_duplicate"): 2, ("appointment", "fk_missing"): 1, ("appointment", "bad_date"): 2, ("appointment", "no_start"): 1,
        ("appointment", "inverted"): 1, ("education", "fk_missing"): 3, ("congress", "pk_duplicate"): 1, ("congress", "not_null"): 1,
        ("unsuccessful_nomination", "not_null"): 2, ("unsuccessful_nomination", "bad_date"): 2}


def test_congress_sheet_from_csv(spark, tmp_path):
    """Columns in any order, tricky text, repeats; a refused sheet leaves the published table alone."""
    out, tricky = f"{tmp_path}/out", ' a, "b" \\ c\nd é '  # made up to hold everything that CSV has to quote
    rows = [PERIODS[0][:10] + (tricky,) + PERIODS[0][11:], PERIODS[1][:1] + ("",) + PERIODS[1][2:]]
    sheet = spark.createDataFrame([*rows, rows[0]], schemas.congress_schema())

    def load(name, df):
        sinks.write_csv(df, f"{tmp_path}/{name}", single_file=True)
        return rows_of(jobs.load_congress_csv(spark, f"{tmp_path}/{name}", out))

    assert load("good", sheet.select(*sheet.columns[::-1])) == sorted(rows, key=str)
    text = sheet.select(*[sheet[c].cast("string").alias(c) for c in sheet.columns])
    for name, broken in (("missing", text.drop("end_year")), ("unread", text.replace("300", "many", "total_house")), ("empty", text.replace("300", None, "total_house")),
                         ("twice", text.unionByName(text.replace("300", "301", "total_house")))):
        with pytest.raises(congress.LoadError):
            load(name, broken)
    assert rows_of(sinks.read_published(spark, out, "congress")) == sorted(rows, key=str)
