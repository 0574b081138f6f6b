"""Service by day, survival, majorities, careers and vacancy chains, over made-up appointments with results worked by hand."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tenureflow.operators.chains import chain_places
from tenureflow.operators.running import in_ranges, running
from tenureflow.plans import careers, service
from tenureflow.session import work_root


@pytest.fixture(autouse=True)
def checkpoints(spark):
    work_root(spark)


def day(text):
    return text and dt.date.fromisoformat(text)


def served(spark, *rows):
    """(court_type, court_name, party, start, end) rows."""
    return spark.createDataFrame([(i, i, a, b, c, day(s), day(e)) for i, (a, b, c, s, e) in enumerate(rows)],
                                 "id long, nid long, court_type string, court_name string, party_of_appointing_president string, start_date date, end_date date")


def test_peak_counts_days_that_change_the_bench(spark):
    rows = [("T", "X", "Whig", s, e) for s, e in [
        ("1950-01-01", "1950-01-05"), ("1950-01-01", None), ("1950-01-05", "1950-02-01"),
        ("1950-03-01", "1950-03-01"), ("1950-03-02", "1950-03-01"), (None, "1950-04-01")]]
    got = [tuple(r) for r in service.peak_service(served(spark, *rows)).orderBy("day").collect()]
    assert got == [(day("1950-01-01"), 2, 0, 2, 2), (day("1950-01-05"), 1, 1, 2, 2), (day("1950-02-01"), 0, 1, 1, 2)]


def test_running_totals_cross_ranges(spark):
    rnd = random.Random(1)
    values = [rnd.randint(-9, 9) for _ in range(500)]
    df = in_ranges(spark.createDataFrame(list(enumerate(values)), "at int, v int").repartition(7), "at", 5)
    both = running(running(df, "at", F.sum, F.col("v"), "total"), "at", F.max, F.col("total"), "most").orderBy("at").collect()
    totals = [sum(values[:i + 1]) for i in range(500)]
    assert [r.total for r in both] == totals
    assert [r.most for r in both] == [max(totals[:i + 1]) for i in range(500)]
    assert len({r._range for r in both}) > 1


def test_survival_counts_open_appointments(spark):
    """Cut-off on day 10: ended after 4 and 4 days, open after 5 and 10, one ends later, one is inverted, one starts later."""
    rows = [("T", "X", "Whig", s, e) for s, e in [
        ("2020-01-01", "2020-01-05"), ("2020-01-02", "2020-01-06"), ("2020-01-06", None), ("2020-01-01", "2020-01-09"),
        ("2020-01-01", "2020-03-01"), ("2020-01-05", "2020-01-01"), ("2020-02-01", None)]] + [(None, "X", "Whig", "2020-01-01", "2020-01-01")]
    export = spark.createDataFrame([(dt.datetime(2020, 1, 11, 23, 59),), (dt.datetime(2019, 1, 1),)], "exported_at timestamp")
    got = {(r.court_type, r.days): (r.at_risk, r.n_ended, round(r.survival, 9)) for r in
           service.tenure_survival(served(spark, *rows), service.latest_day(export)).collect()}
    assert got == {("T", 4): (5, 2, 0.6), ("T", 8): (2, 1, 0.3), (None, 0): (1, 1, 0.0)}


def test_majority_holds_through_ties(spark):
    d, r = "Democratic", "Republican"
    rows = [("T", "X", d, "1950-01-01", "1950-01-20"), ("T", "X", r, "1950-01-10", None), ("T", "X", r, "1950-02-01", "1950-03-01"),
            ("T", "X", d, "1950-02-01", None), ("T", "X", d, "1950-04-01", None), ("T", "X", "Whig", "1950-01-01", None),
            ("T", None, d, "1950-01-01", None), ("T", "Z", r, "1950-01-01", "1951-01-01")]
    got = [tuple(x) for x in service.majority_flips(served(spark, *rows)).orderBy("flipped_on").collect()]
    assert got == [("T", "X", day("1950-01-20"), r, 1, 0), ("T", "X", day("1950-04-01"), d, 2, 1)]


def test_paths_leave_courts_out_and_count_people_once(spark):
    courts = {1: "ABA", 2: "AB", 3: "BA", 4: "C", 5: "AA"}
    rows = [(nid * 100 + i, nid, c, day(f"19{50 + i}-01-01")) for nid, path in courts.items() for i, c in enumerate(path)]
    rows += [(601, 6, None, day("1950-01-01")), (701, 7, "A", None)]
    appointments = spark.createDataFrame(rows, "id long, nid long, court_name string, start_date date")
    got = {"".join(r.path): r.n_people for r in careers.court_paths(appointments, one_in=3).collect()}
    assert got == {"A": 4, "B": 3, "AB": 2, "BA": 2, "AA": 2}
    assert careers.court_paths(appointments.limit(0)).count() == 0


def test_departures_open_seats_in_turn(spark):
    """1 moves from seat a to b, 2 from c to a after that, 3 takes c; 4 moves but seat d stays empty; 5 leaves e, taken before."""
    rows = [(10, 1, "a", "1950-01-01"), (11, 1, "b", "1960-01-01"), (20, 2, "c", "1951-01-01"), (21, 2, "a", "1961-01-01"),
            (30, 3, "c", "1962-01-01"), (40, 4, "d", "1950-01-01"), (41, 4, None, "1955-01-01"),
            (50, 5, "e", "1950-01-01"), (60, 6, "e", "1951-01-01"), (51, 5, "f", "1952-01-01"), (70, 7, "a", None)]
    appointments = spark.createDataFrame([(i, n, s, day(d)) for i, n, s, d in rows], "id long, nid long, seat_id string, start_date date")
    got = sorted(map(tuple, careers.vacancy_chains(appointments).collect()))
    assert got == [(11, 11, 1, 3, "b"), (21, 11, 2, 3, "a"), (30, 11, 3, 3, "c")]


def test_long_chains_and_rings(spark):
    links = [(i, i - 1) for i in range(2, 38)] + [(101, 100)] + [(201, 200), (200, 201)]
    got = {r.id: (r.chain_id, r.position, r.length) for r in chain_places(spark.createDataFrame(links, "id long, before long").repartition(3)).collect()}
    assert got == {i: (1, i, 37) for i in range(1, 38)} | {100: (100, 1, 2), 101: (100, 2, 2)}
