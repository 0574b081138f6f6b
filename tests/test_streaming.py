"""The streaming jobs converge to the batch results across batches and restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from builders import RUN_1, RUN_2, RUN_3, appointment_fields, export_frame, export_row
from tenureflow.operators.intervals import PeriodGrid
from tenureflow.operators.versions import newest_rows
from tenureflow.plans import composition as comp
from tenureflow.plans import people
from tenureflow.sources import sinks
from tenureflow.streaming import people as stream

GRID = PeriodGrid(first=1901, last=1929, width=2)


def _slot(n, party, start, end=None):
    return appointment_fields(n, court_name=f"Court {n}", party_of_appointing_president=party,
                              confirmation_date=f"{start}-03-01", termination_date=f"{end}-01-01" if end else None)


def _files():
    """Export rows in arrival order, split into files. All people are made up."""
    return [
        [export_row(1, RUN_1, **_slot(1, "Republican", 1903)),
         export_row(2, RUN_2, **_slot(1, "Democratic", 1905, 1915))],
        [export_row(1, RUN_2, **_slot(1, "Republican", 1903, 1911), **_slot(2, "Democratic", 1911)),
         export_row(2, RUN_1, **_slot(1, "Whig", 1901))],                       # late older run
        [export_row(3, RUN_2, **_slot(1, "Democratic", 1907)),
         export_row(1, RUN_2, **_slot(1, "Republican", 1903, 1911), **_slot(2, "Democratic", 1911))],  # repeat
        [export_row(3, RUN_2, **_slot(1, "Republican", 1907)),                  # conflict: withdraws nid 3
         export_row(4, RUN_3, **_slot(1, "Republican", 1921))],
        [export_row(1, RUN_3, **_slot(1, "Republican", 1903, 1913))],            # correction drops slot 2
    ]


def _write_files(spark, folder, files):
    for i, rows in enumerate(files):
        export_frame(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i:03d}")


def test_stream_survives_restarts_and_matches_batch(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    src, out = f"{base}/src", f"{base}/out"
    os.makedirs(src)
    files = _files()
    run = lambda: stream.run_people_stream(spark, f"{src}/*", out, batch_bytes=1, publish_every=2)  # a file per batch
    # First run sees three files, the restarted run the rest.
    _write_files(spark, src, files[:3])
    run()
    assert {r.nid for r in stream.current_appointments(spark, out).collect()} == {1, 2, 3}
    _write_files(spark, src, files)
    run()
    last = sinks.published_version(spark, out)
    run()   # nothing new
    assert sinks.published_version(spark, out) == last

    everything = export_frame(spark, [r for f in files for r in f])
    found = people.select_people(everything)
    streamed = stream.current_appointments(spark, out)
    assert sorted(r.id for r in streamed.collect()) == [101, 201, 401]
    for name, table in (("judge", people.judge_table), ("appointment", people.appointment_table), ("education", people.education_table)):
        assert sorted(map(str, sinks.read_published(spark, out, name).collect())) == sorted(map(str, table(found.kept).collect()))
    assert [r.nid for r in sinks.read_published(spark, out, "quarantine").collect()] == [3]

    want = sorted(comp.composition_by_period(spark, people.appointment_table(found.kept), GRID).collect())
    got = sorted(stream.current_series(spark, out, GRID).collect())
    assert got == want


def test_a_replayed_batch_and_an_empty_source_are_harmless(spark):
    """A batch committed twice counts once, and before any row the tables are empty."""
    out = tempfile.mkdtemp(prefix="stream-test-")
    assert stream.current_appointments(spark, out).count() == 0
    rows = newest_rows(export_frame(spark, [export_row(1, RUN_1, **_slot(1, "Republican", 1903))]), "nid", "exported_at")
    for attempt in ("first", "second"):
        sinks.write_batch(rows.withColumn("batch_id", F.lit(0).cast("long")), out, "changes", 0, attempt)
        sinks.commit_batch(spark, out, 0, attempt)
    stream.publish_people(spark, out)
    assert [r.id for r in stream.current_appointments(spark, out).collect()] == [101]


def test_a_conflict_between_batches_lasts_until_a_newer_run(spark):
    """What is known of a person stays in the published tables; the checkpoint holds no copy of it."""
    base = tempfile.mkdtemp(prefix="stream-test-")
    src, out = f"{base}/src", f"{base}/out"
    one, other = (export_row(1, RUN_2, **_slot(1, party, 1903)) for party in ("Republican", "Democratic"))
    files = [[one], [other], [one], [export_row(1, RUN_1, **_slot(1, "Whig", 1901))], [export_row(1, RUN_3, **_slot(1, "Republican", 1903))]]
    held = []
    for n in (1, 2, 3, 4, 5):
        _write_files(spark, src, files[:n])
        stream.run_people_stream(spark, f"{src}/*", out, batch_bytes=1)
        held.append((stream.current_appointments(spark, out).count(), sinks.read_published(spark, out, "quarantine").count()))
    assert held == [(1, 0), (0, 1), (0, 1), (0, 1), (1, 0)]
    assert not os.path.exists(f"{out}/checkpoint/state")
