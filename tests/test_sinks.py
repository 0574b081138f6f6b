"""Writers round-trip their rows."""

import datetime as dt
import json
import os
import tempfile

import pytest

from tenureflow.sources import sinks

ROWS = [("57th ", "1901–1903", dt.date(1789, 7, 4), None, 'say "hi", then go'),
        ("", None, None, 3, "plain")]
SCHEMA = "title string, span string, d date, n int, note string"


def test_csv_round_trip_keeps_spaces_quotes_and_nulls(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "sheet")
    df = spark.createDataFrame(ROWS, SCHEMA)
    sinks.write_csv(df, path)
    back = spark.read.option("header", True).option("escape", '"').option("quote", '"') \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
        .schema(SCHEMA).csv(path)
    got = sorted(back.collect(), key=lambda r: r.note)
    assert got[0].note == "plain" and got[0].n == 3 and got[0].span is None
    assert got[1].title == "57th " and got[1].span == "1901–1903" and str(got[1].d) == "1789-07-04"
    assert got[1].note == 'say "hi", then go'
    with pytest.raises(Exception):
        sinks.write_csv(df, path)          # never replaces an existing output


def test_json_lines_keep_nulls_and_iso_dates(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="json-"), "export")
    sinks.write_json_lines(spark.createDataFrame(ROWS, SCHEMA), path)
    lines = [json.loads(line) for f in sorted(os.listdir(path)) if f.endswith(".json")
             for line in open(os.path.join(path, f))]
    by_note = {x["note"]: x for x in lines}
    assert by_note["plain"]["d"] is None and "d" in by_note["plain"]
    assert by_note['say "hi", then go']["d"] == "1789-07-04"
