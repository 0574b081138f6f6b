"""Appointment history and revised counts over made-up export runs, against full loads of what each run could see."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from builders import appointment_fields, export_frame, export_row
from tenureflow.operators.intervals import PeriodGrid
from tenureflow.plans import composition, history, people

RUNS = [dt.datetime(2020 + i, 3, 1, 6) for i in range(5)]
GRID = PeriodGrid(first=1951, last=1959)
PARTIES = ("Democratic", "Republican", "Whig", None)


def load(spark, rows):
    return people.appointment_table(people.select_people(export_frame(spark, rows)).kept)


def term(n, party, start, end=None, **more):
    return appointment_fields(n, party_of_appointing_president=party, confirmation_date=start, termination_date=end, **more)


def made_rows(seed=4):
    """People who come back changed, unchanged, with a term less, in disagreeing rows and in copies."""
    rnd, rows = random.Random(seed), []
    for nid in range(1, 13):
        fields = term(1, rnd.choice(PARTIES), f"195{rnd.randint(0, 9)}-02-01")
        for at in RUNS:
            if rnd.random() < .4:
                continue
            change = rnd.randint(0, 5)
            if change == 1:
                fields = fields | term(2, rnd.choice(PARTIES), f"195{rnd.randint(0, 9)}-05-01", rnd.choice([None, "1957-01-01"]))
            elif change == 2:
                fields = {k: v for k, v in fields.items() if k.endswith("_1")}
            elif change == 3:
                fields = fields | {"court_name_1": rnd.choice("XYZ") + " "}
            rows.append(export_row(nid, at, death_year=str(rnd.randint(1960, 1990)), **fields))
            if change == 4:
                rows.append(export_row(nid, at, last_name="Other", **fields))
            if change == 5:
                rows.append(dict(rows[-1]))
    rnd.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_rows()


def test_history_gives_the_table_after_each_run(spark, rows):
    told = history.appointment_history(export_frame(spark, rows).repartition(3)).cache()
    for at in RUNS:
        then = history.table_as_of(told, F.lit(at))
        assert sorted(map(str, then.collect())) == sorted(map(str, load(spark, [r for r in rows if r["exported_at"] <= at]).collect()))
    stretches = [r for r in told.collect()]
    assert len({(r.id, r.valid_from) for r in stretches}) == len(stretches)
    assert all(r.valid_to is None or r.valid_from < r.valid_to for r in stretches)


def test_history_joins_what_did_not_change(spark):
    """One appointment: unchanged but for white space and a death year, changed, taken away, and back again."""
    one = lambda at, court, **more: export_row(7, at, **term(1, "Whig", "1950-01-01", court_name=court), **more)
    rows = [one(RUNS[0], "X"), one(RUNS[1], " X ", death_year="1999"), one(RUNS[2], "Y"), export_row(7, RUNS[3]), one(RUNS[4], "Y")]
    told = history.appointment_history(export_frame(spark, rows)).orderBy("valid_from").collect()
    assert [(r.id, r.court_name, r.valid_from, r.valid_to) for r in told] == [
        (701, "X", RUNS[0], RUNS[2]), (701, "Y", RUNS[2], RUNS[3]), (701, "Y", RUNS[4], None)]
    assert history.appointment_history(export_frame(spark, [])).count() == 0


def counts(spark, rows):
    found = composition.composition_by_period(spark, load(spark, rows), GRID).collect()
    return {(r.year, r.party): (r.n_judges, r.n_appointed, r.n_terminated) for r in found}


def changes_by_recount(spark, rows):
    before, result = {}, set()
    for at in RUNS:
        now = counts(spark, [r for r in rows if r["exported_at"] <= at])
        for key, n in now.items():
            moved = tuple(a - b for a, b in zip(n, before.get(key, (0, 0, 0))))
            if any(moved):
                result.add((at, *key, *moved))
        before = now
    return result


def test_runs_revise_counts_as_a_recount_would(spark, rows, tmp_path):
    """Runs arrive one after another, the second late; then one is applied again, then one is replaced."""
    out, seen = str(tmp_path), []
    for at in (RUNS[0], RUNS[2], RUNS[1], RUNS[3]):
        seen += [r for r in rows if r["exported_at"] == at]
        found = history.update_series(export_frame(spark, seen), out, GRID)
    assert {tuple(r) for r in history.series_by_change(found, GRID).collect()} == changes_by_recount(spark, seen)
    log = spark.read.parquet(f"{out}/applied")
    assert log.count() == 4 and log.select("base").distinct().count() == 1

    again = history.update_series(export_frame(spark, seen), out, GRID)
    assert spark.read.parquet(f"{out}/applied").count() == 4
    now = {(r.year, r.party): (r.n_judges, r.n_appointed, r.n_terminated) for r in history.series_now(again, GRID).collect()}
    assert now == counts(spark, seen)

    replaced = [export_row(r["nid"], RUNS[1], **term(1, "Republican", "1955-01-01")) if r["exported_at"] == RUNS[1] else r for r in seen]
    found = history.update_series(export_frame(spark, replaced), out, GRID)
    assert {tuple(r) for r in history.series_by_change(found, GRID).collect()} == changes_by_recount(spark, replaced)
