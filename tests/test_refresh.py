"""Publication of the stored tables and run-by-run merges."""

import os
import shutil
import tempfile

import pytest

from builders import RUN_1, RUN_2, RUN_3, appointment_fields, export_frame, export_row
from tenureflow.plans import congress as cg
from tenureflow.plans import people, refresh
from tenureflow.sources import sinks


def _inputs(folder, spark, data_root):
    """A small input folder: the sf0.001 tables, with a made-up export."""
    src = f"{data_root}/sf0.001"
    for name in ("congress_sheet", "failed_nomination_sheet", "period_pages", "period_patches", "nomination_pages"):
        shutil.copy(f"{src}/{name}.parquet", f"{folder}/{name}.parquet")
    rows = [
        export_row(1, RUN_1, last_name="A", **appointment_fields(1, court_name="X", confirmation_date="1950-01-01")),
        export_row(1, RUN_2, last_name="A", **appointment_fields(1, court_name="X", confirmation_date="1950-01-02"),
                   **appointment_fields(2, court_name="Y", confirmation_date="1960-01-01")),
        export_row(2, RUN_1, last_name="B", **appointment_fields(1, court_name="Z", confirmation_date="1970-01-01"),
                   **appointment_fields(3, court_name="Z2", nomination_date="1980-01-01")),
        export_row(2, RUN_3, last_name="B", **appointment_fields(1, court_name="Z", confirmation_date="1970-01-01")),
        export_row(3, RUN_2, last_name="C", **appointment_fields(1, court_name="W")),
        export_row(3, RUN_2, last_name="C2", **appointment_fields(1, court_name="W")),   # conflict
    ]
    export_frame(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/judge_export.parquet")


def test_refresh_publishes_all_tables_together(spark, data_root):
    folder = tempfile.mkdtemp(prefix="refresh-in-")
    out = tempfile.mkdtemp(prefix="refresh-out-")
    _inputs(folder, spark, data_root)
    counts = {r.table_name: r.row_count for r in refresh.refresh_all_tables(spark, folder, out).collect()}
    assert counts["judge"] == 2 and counts["appointment"] == 3 and counts["year_party"] == 120
    assert set(counts) == set(refresh.TABLES)
    first = sinks.published_version(spark, out)
    report = sinks.read_published(spark, out, "_violations")
    assert {(r.table_name, r.rule): r.violations for r in report.collect()}[("judge", "pk_duplicate")] == 1

    # A sheet with two different rows for one title fails before anything is written.
    sheet = spark.read.parquet(f"{folder}/congress_sheet.parquet")
    from pyspark.sql import functions as F
    bad = sheet.unionByName(sheet.limit(1).withColumn("president", F.lit("Someone Else")))
    bad_folder = tempfile.mkdtemp(prefix="refresh-bad-")
    for name in os.listdir(folder):
        if name != "congress_sheet.parquet":
            os.symlink(f"{folder}/{name}", f"{bad_folder}/{name}")
    bad.write.parquet(f"{bad_folder}/congress_sheet.parquet")
    with pytest.raises(cg.LoadError):
        refresh.refresh_all_tables(spark, bad_folder, out)
    assert sinks.published_version(spark, out) == first

    # A staged version without its marker stays invisible.
    sinks.stage_tables({"judge": spark.range(1)}, out, "unfinished")
    assert sinks.published_version(spark, out) == first


def test_merging_runs_equals_a_full_load_and_reruns_change_nothing(spark, data_root):
    folder = tempfile.mkdtemp(prefix="merge-in-")
    work = tempfile.mkdtemp(prefix="merge-work-")
    _inputs(folder, spark, data_root)
    merged = refresh.merge_export_runs(spark, folder, work)
    full = people.appointment_table(people.select_people(spark.read.parquet(f"{folder}/judge_export.parquet")).kept)
    assert sorted(merged.collect()) == sorted(full.collect())
    assert sorted(r.id for r in merged.collect()) == [101, 102, 201]
    again = refresh.merge_export_runs(spark, folder, work)
    assert sorted(again.collect()) == sorted(full.collect())
    one_by_one = refresh.merge_export_runs(spark, folder, tempfile.mkdtemp(prefix="merge-work-"), runs_per_step=1)
    assert sorted(one_by_one.collect()) == sorted(full.collect())


def test_only_new_runs_are_read_and_late_or_conflicting_ones_count(spark, tmp_path):
    """Made-up runs: a late old one, a repeated one, a conflict, an old row of its person, and a newer row that settles it."""
    court = lambda name: appointment_fields(1, court_name=name, confirmation_date="1950-01-01")
    batches = [
        [export_row(1, RUN_2, **court("A2")), export_row(2, RUN_2, **court("B2"))],
        [export_row(1, RUN_1, **court("A1")), export_row(3, RUN_1, **court("C1"))],
        [export_row(2, RUN_2, **court("other")), export_row(2, RUN_2, **court("B2"))],
        [export_row(2, RUN_1, **court("B1"))],
        [export_row(2, RUN_3, **court("B3"))],
    ]
    folder, out, seen = str(tmp_path), f"{tmp_path}/out", []
    courts = []
    for batch in batches:
        seen += batch
        export_frame(spark, batch).coalesce(1).write.mode("append").parquet(f"{folder}/judge_export.parquet")
        merged = refresh.merge_export_runs(spark, folder, out)
        full = people.appointment_table(people.select_people(export_frame(spark, seen)).kept)
        assert sorted(map(str, merged.collect())) == sorted(map(str, full.collect()))
        courts.append({r.nid: r.court_name for r in merged.collect()})
    assert courts == [{1: "A2", 2: "B2"}, {1: "A2", 2: "B2", 3: "C1"}, {1: "A2", 3: "C1"}, {1: "A2", 3: "C1"}, {1: "A2", 2: "B3", 3: "C1"}]
    steps = spark.read.parquet(f"{out}/applied").groupBy("step").count().collect()
    assert {r["step"]: r["count"] for r in steps} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1}
    refresh.merge_export_runs(spark, folder, out)
    assert spark.read.parquet(f"{out}/applied").count() == 5


def test_a_replaced_run_of_the_same_length_is_merged(spark, tmp_path):
    """Made-up run that is delivered again with another court and without one of its people, but as many rows."""
    court = lambda nid, at, name: export_row(nid, at, **appointment_fields(1, court_name=name, confirmation_date="1950-01-01"))
    kept = [court(1, RUN_1, "First"), court(3, RUN_3, "C")]
    for i, run in enumerate(([court(1, RUN_2, "Old"), court(2, RUN_2, "B")], [court(1, RUN_2, "New"), court(4, RUN_2, "D")], [court(4, RUN_2, "D"), court(4, RUN_2, "D")])):
        folder = f"{tmp_path}/delivery-{i}"
        export_frame(spark, kept + run).coalesce(1).write.parquet(f"{folder}/judge_export.parquet")
        merged = refresh.merge_export_runs(spark, folder, f"{tmp_path}/out")
        courts = {r.nid: r.court_name for r in merged.collect()}
        assert courts == [{1: "Old", 2: "B", 3: "C"}, {1: "New", 3: "C", 4: "D"}, {1: "First", 3: "C", 4: "D"}][i]
