"""The published CSV form of the export reads back as the rows it was made of."""

import csv
import uuid

import pytest

from builders import RUN_1, RUN_2, appointment_fields, export_frame, export_row
from tenureflow import jobs, schemas
from tenureflow.plans import people
from tenureflow.sources.csv_export import column_name, read_csv_export

TITLES = ["nid", "jid", "exported_at"] + [
    " ".join(w.capitalize() for w in c.rstrip("_0123456789").split("_")) + (f" ({c.rsplit('_', 1)[1]})" if c[-1].isdigit() else "")
    for c in schemas.export_columns()]


def write(path, rows, titles, quoting):
    with open(path, "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, quoting=quoting)
        out.writerow(titles)
        out.writerows([[r[column_name(t)] for t in titles] for r in rows])


@pytest.fixture
def rows():
    tricky = 'a, "b" \\ c\nd é'  # made up to hold everything that CSV has to quote
    one = export_row(1, RUN_1, last_name=tricky, school_2=" Alder ", **appointment_fields(
        1, court_name=tricky, nomination_date="1950-01-01", confirmation_date="1950-02-01"))
    return [one, one | {"exported_at": RUN_2, "death_year": "1999"}, export_row(2, last_name="\\", **appointment_fields(3, court_name='"'))]


def test_titles():
    assert [column_name(t) for t in ("Court Type (1)", "2nd Service as Chief Judge, Begin (2)", "Ayes/Nays (6)")] == [
        "court_type_1", "second_service_as_chief_judge_begin_2", "ayes_nays_6"]


def test_columns_bind_by_title_in_every_file(spark, rows, tmp_path):
    write(tmp_path / "a.csv", rows[:2], TITLES, csv.QUOTE_MINIMAL)
    write(tmp_path / "b.csv", rows[2:], TITLES[::-1], csv.QUOTE_ALL)
    got = read_csv_export(spark, str(tmp_path))
    want = [tuple(r[f.name] or None for f in schemas.export_schema()) for r in rows]
    assert sorted((tuple(x or None for x in r) for r in got.collect()), key=str) == sorted(want, key=str)
    table = jobs.load_people_csv(spark, str(tmp_path))
    assert sorted(map(str, table.collect())) == sorted(map(str, people.appointment_table(people.select_people(export_frame(spark, rows)).kept).collect()))


def test_missing_person_column_is_refused(spark, rows, tmp_path):
    write(tmp_path / f"{uuid.uuid4().hex}.csv", rows, [t for t in TITLES if t != "Gender"], csv.QUOTE_MINIMAL)
    with pytest.raises(ValueError, match="gender"):
        read_csv_export(spark, str(tmp_path))
    (tmp_path / "fewer").mkdir()
    write(tmp_path / "fewer/x.csv", rows, [t for t in TITLES if "(6)" not in t], csv.QUOTE_MINIMAL)
    assert read_csv_export(spark, str(tmp_path / "fewer")).count() == 3
