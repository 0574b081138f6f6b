"""Jobs that promise files write them to a new folder under the work folder."""

import csv
import glob
import json

import pytest

from tenureflow import jobs
from tenureflow.session import work_root


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.001"


def new_files(spark, name, kind, run):
    pattern = f"{work_root(spark).removeprefix('file://')}/{name}/*/**/part-*.{kind}"
    before = set(glob.glob(pattern, recursive=True))
    rows = run().collect()
    return rows, sorted(set(glob.glob(pattern, recursive=True)) - before)


def test_congress_csv_has_a_header_and_all_rows(spark, root):
    rows, files = new_files(spark, "latest_congress", "csv", lambda: jobs.latest_congress_csv(spark, root))
    assert len(files) == 1
    with open(files[0], newline="", encoding="utf-8") as f:
        got = list(csv.DictReader(f))
    assert list(got[0]) == list(rows[0].asDict()) and sorted(r["title"] for r in got) == sorted(r.title for r in rows)


def test_line_graph_is_written_as_json_lines(spark, root):
    rows, files = new_files(spark, "line_graph", "json", lambda: jobs.line_graph_export(spark, root))
    years = []
    for name in files:
        with open(name, encoding="utf-8") as f:
            years += [json.loads(line)["year"] for line in f]
    assert sorted(years) == sorted(r.year for r in rows)


def test_people_tables_are_written_with_their_reports(spark, root):
    rows, files = new_files(spark, "people_tables", "parquet", lambda: jobs.load_people(spark, root))
    tables = {f.split("/")[-2]: f.rsplit("/", 1)[0] for f in files}
    assert set(tables) == {"judge", "appointment", "education", "quarantine", "violations"}
    found = spark.read.parquet(tables["violations"])
    assert found.where("field = 'start_date'").count() == sum(r.start_date is None for r in rows)
    assert found.where("field != 'start_date' and text is null").count() == 0
