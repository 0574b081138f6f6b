"""Name matching, the change log and the CSV sheet on small rows. All people are made up."""

import datetime as dt
import tempfile

from builders import RUN_1, RUN_2, RUN_3, appointment_fields, export_frame, export_row
from tenureflow.plans import changes, failed, matches, people
from tenureflow.sources import sinks


def test_nominees_match_every_form_of_a_name(spark):
    slots = appointment_fields(1, court_name="A", commission_date="1930-01-01") | appointment_fields(2, court_name="B", commission_date="1950-01-01")
    export = export_frame(spark, [
        export_row(1, first_name="Ann", middle_name="Bea", last_name="Oak", suffix="Jr.", **slots),
        export_row(2, first_name="Ann", last_name="Oak", **appointment_fields(1, court_name="C", commission_date="1920-01-01"))])
    appointments = people.appointment_table(people.select_people(export).kept, carry=matches.NAME_FIELDS)
    nominees = ["Ann  B. Oak Jr. (1)", "ann bea oak", "Ann Oak", "Ann C. Oak", "Oak"]
    rows = [("P", "c", 1939, 1941, n, "X", dt.date(1940, 1, 1), False, "o") for n in nominees]
    table = spark.createDataFrame(rows, "president string, congress string, congress_start_year int, congress_end_year int, nominee string, "
                                        "court_name string, nomination_date date, recess_appointment boolean, outcome string")
    got = matches.failed_nominee_matches(table, appointments).collect()
    assert sorted(r.nominee for r in got) == sorted(nominees[:3])
    assert {(r.nid, r.appointment_id, r.appointed_court, r.days_later) for r in got} == {(1, 102, "B", 3653)}


def test_change_log_follows_run_times(spark):
    rows = [export_row(1, RUN_3, last_name="Oak"), export_row(1, RUN_1, last_name="Oak "), export_row(1, RUN_2, last_name="Elm", gender="\xa0"),
            export_row(1, RUN_2, last_name="Elm", gender="\xa0"), export_row(2, RUN_1)]
    got = changes.export_change_log(export_frame(spark, rows)).collect()
    assert sorted((r.nid, r.column_name, r.old_value, r.new_value) for r in got) == [(1, "last_name", "Elm", "Oak"), (1, "last_name", "Oak", "Elm")]


def test_sheet_survives_its_csv_file(spark):
    texts = ['a,"b"', " two\nlines ", "back\\slash\"", "plain"]
    sheet = spark.createDataFrame([(t, "", str(i)) for i, t in enumerate(texts)], "nominee string, congress string, place string")
    path = f"{tempfile.mkdtemp(prefix='sheet-test-')}/csv"
    sinks.write_csv(sheet, path)
    got = sinks.read_csv(spark, path).orderBy("place").collect()
    assert [(r.nominee, r.congress or "") for r in got] == [(t, "") for t in texts]
