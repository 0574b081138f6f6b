"""Stored summaries against exact answers, over made-up appointments."""

import datetime as dt
import random

from tenureflow.operators.intervals import DEFAULT_GRID
from tenureflow.plans import summaries

CONGRESS = "title string, start_year int, end_year int, president string"


def test_quartiles_for_every_choice(spark):
    rnd = random.Random(6)
    rows = [(i, rnd.choice(["T", "U", None]), rnd.choice("XYZ"), dt.date(rnd.choice([1901, 1904, 1850]), 5, 1), rnd.randint(-5, 900)) for i in range(20_000)]
    appointments = spark.createDataFrame(rows, "id long, court_type string, court_name string, nomination_date date, days_to_confirm int")
    congress = spark.createDataFrame([("1st", 1901, 1903, "P"), ("2nd", 1901, 1903, "Q"), ("3rd", 1903, 1905, "R")], CONGRESS)
    sketches = summaries.wait_sketches(appointments, congress)
    assert sketches.count() == 18
    exact = {}
    for _, court_type, name, day, days in rows:
        president = {1901: "P", 1904: "R"}.get(day.year)
        for choice in {(a, b, c) for a in (court_type, None) for b in (name, None) for c in (president, None)} if president else ():
            exact.setdefault(choice, []).append(days)
    got = {(r.court_type, r.court_name, r.president): r for r in summaries.wait_quantiles(sketches).collect()}
    assert got.keys() == exact.keys()
    for choice, days in exact.items():
        r, days = got[choice], sorted(days)
        assert r.n == len(days) and r.q1 <= r.median <= r.q3
        for p, value in ((.25, r.q1), (.5, r.median), (.75, r.q3)):
            first, last = days.index(value) + 1, len(days) - days[::-1].index(value)
            assert first - .02 * r.n - 1 <= p * r.n <= last + .02 * r.n + 1


def test_overlap_of_periods(spark):
    rows = [(1901, n) for n in range(3000)] + [(1903, n) for n in range(1000, 5000)] + [(1903, 1000), (2019, 1)]
    sketches = summaries.roster_sketches(spark.createDataFrame(rows, "year int, nid long"))
    got = {(r.year, r.later_year): (r.n_people, r.shared) for r in summaries.roster_overlap(spark, sketches).collect()}
    assert len(got) == 1770
    people, shared = got[1901, 1903]
    assert abs(people - 3000) < 150 and abs(shared - 2000) < 250
    assert got[1901, 2019][1] == 1 and got[1905, 2019] == (0, 0) and got[1903, 1905][1] == 0


def test_cube_leaves_columns_open(spark):
    """Two appointments of one party; the second has no gender, so it counts only where gender is open."""
    rows = [("Democratic", "T", "X", "Female", "White", 2018, None), ("Democratic", "T", "Y", None, "White", 2019, None), ("Whig", "T", "X", "Male", "White", 2019, None)]
    appointments = spark.createDataFrame(rows, "party_of_appointing_president string, court_type string, court_name string, gender string, "
                                               "race_or_ethnicity string, start_year int, end_year int")
    got = {tuple(r)[2:6]: tuple(r)[6:] for r in summaries.composition_cube(appointments, DEFAULT_GRID).where("year = 2019").collect()}
    assert got[None, None, None, None] == (2, 1, 0) and got["T", None, None, "White"] == (2, 1, 0)
    assert got["T", "X", "Female", "White"] == (1, 0, 0) and got[None, "Y", None, None] == (1, 1, 0)
    assert len(got) == 16 + 8 - 4  # the choices that leave the court name open and gender too are shared
    assert not any(choice[2] is None and choice[1] == "Y" and n != (1, 1, 0) for choice, n in got.items())
