"""Period counts: hand-worked cases and a brute-force check of the event rewrite."""

import random

from pyspark.sql import functions as F

from builders import intervals_frame
from tenureflow.operators.intervals import PeriodGrid
from tenureflow.plans import composition as comp
from tenureflow.plans import schools

GRID = PeriodGrid(first=1901, last=1907, width=2)

# Made-up appointments: (id, nid, party, court, start_year, end_year).
CASES = [
    (1, 1, "Republican", "North", 1898, 1900),   # ends before the grid
    (2, 2, "Republican", "North", 1901, 1903),   # ends on a boundary
    (3, 2, "Republican", "First", 1903, None),   # promotion, open end
    (4, 3, "Republican", "South", 1902, 1905),   # earliest of start and end dates
    (5, 4, "Republican", "South", 1902, 1902),   # in one period, never at a period start
    (6, 5, "Republican", "First", 1903, None),
    (7, 6, "Democratic", "North", 1905, 1906),
    (8, 7, "Whig", "South", 1905, None),         # party off the grid
    (9, 8, "Democratic", "North", 1907, 1904),   # inverted interval
    (10, 9, "Republican", "South", 1895, None),  # serving before the grid starts
    (11, 10, "Republican", "South", None, 1904), # no start: never counted
]

EXPECTED = {
    # (year, party): (n_judges, n_appointed, n_terminated, count, delta)
    (1901, "Democratic"): (0, 0, 0, 0, 0),
    (1901, "Republican"): (4, 3, 1, 2, 0),
    (1903, "Democratic"): (0, 0, 0, 0, 0),
    (1903, "Republican"): (5, 2, 1, 4, 2),
    (1905, "Democratic"): (1, 1, 1, 1, 1),
    (1905, "Republican"): (4, 0, 1, 3, -1),
    (1907, "Democratic"): (0, 1, 1, 0, -1),
    (1907, "Republican"): (3, 0, 1, 3, 0),
}


def test_composition_matches_hand_worked_counts(spark):
    appts = intervals_frame(spark, CASES)
    got = {(r.year, r.party): (r.n_judges, r.n_appointed, r.n_terminated)
           for r in comp.composition_by_period(spark, appts, GRID).collect()}
    assert got == {k: v[:3] for k, v in EXPECTED.items()}


def test_headcount_matches_hand_worked_counts(spark):
    appts = intervals_frame(spark, CASES)
    got = {(r.year, r.party): (r["count"], r.delta) for r in comp.headcount_change(spark, appts, GRID).collect()}
    assert got == {k: v[3:] for k, v in EXPECTED.items()}


def _brute(rows, grid, by_court=False):
    out = {}
    for y in grid.years():
        for row in rows:
            _, _, party, court, s, e = row
            if party not in ("Democratic", "Republican") or s is None:
                continue
            key = (y, court, party) if by_court else (y, party)
            c = out.setdefault(key, [0, 0, 0, 0])
            c[0] += s < y + grid.width and (e is None or e >= y)
            c[1] += y <= s < y + grid.width
            c[2] += e is not None and y - grid.width <= e < y
            c[3] += s <= y and (e is None or e > y)
    return out


def _random_rows(seed, n):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        s = rnd.choice([None] + list(range(1880, 1935)))
        e = rnd.choice([None, None] + list(range(1880, 1940)))
        rows.append((i, i % 37, rnd.choice(["Democratic", "Republican", "Whig"]),
                     rnd.choice(["A", "B", None]), s, e))
    return rows


def test_event_rewrite_agrees_with_literal_predicates(spark):
    grid = PeriodGrid(first=1901, last=1929, width=2)
    rows = _random_rows(7, 600)
    appts = intervals_frame(spark, rows)
    want = _brute(rows, grid)
    series = {(r.year, r.party): [r.n_judges, r.n_appointed, r.n_terminated]
              for r in comp.composition_by_period(spark, appts, grid).collect()}
    heads = {(r.year, r.party): r["count"] for r in comp.headcount_change(spark, appts, grid).collect()}
    for key in series:
        w = want.get(key, [0, 0, 0, 0])
        assert series[key] == w[:3], key
        assert heads[key] == w[3], key


def test_sparse_court_counts_agree_and_sum_to_the_dense_series(spark):
    grid = PeriodGrid(first=1901, last=1929, width=2)
    rows = _random_rows(11, 500)
    appts = intervals_frame(spark, rows).withColumn("court_type", F.lit("T"))
    want = {k: v[:3] for k, v in _brute(rows, grid, by_court=True).items() if any(v[:3])}
    got = {(r.year, r.court_name, r.party): [r.n_judges, r.n_appointed, r.n_terminated]
           for r in comp.composition_by_court(appts, grid).collect()}
    assert got == want
    dense = {(r.year, r.party): [r.n_judges, r.n_appointed, r.n_terminated]
             for r in comp.composition_by_period(spark, appts, grid).collect()}
    for (y, party), v in dense.items():
        summed = [sum(c[i] for (yy, _, p), c in got.items() if yy == y and p == party) for i in range(3)]
        assert summed == v


def test_stock_and_flow_identity_for_well_formed_intervals(spark):
    grid = PeriodGrid(first=1901, last=1939, width=2)
    rows = [r for r in _random_rows(3, 400) if r[4] is not None and (r[5] is None or r[5] >= r[4])
            and r[4] >= grid.first]
    appts = intervals_frame(spark, rows)
    s = {(r.year, r.party): r for r in comp.composition_by_period(spark, appts, grid).collect()}
    for (y, p), r in s.items():
        if y == grid.first:
            continue
        prev = s[(y - grid.width, p)]
        assert r.n_judges == prev.n_judges + r.n_appointed - r.n_terminated
        assert r.n_appointed <= r.n_judges


def test_roster_members_match_overlap(spark):
    grid = PeriodGrid(first=1901, last=1929, width=2)
    rows = _random_rows(5, 300)
    appts = intervals_frame(spark, rows)
    got = sorted((r.year, r.id) for r in schools.period_roster(appts, grid).collect())
    want = sorted((y, i) for y in grid.years() for (i, _, p, _, s, e) in rows
                  if p in ("Democratic", "Republican") and s is not None
                  and s < y + grid.width and (e is None or e >= y))
    assert got == want


def test_results_do_not_depend_on_input_partitioning(spark):
    grid = PeriodGrid(first=1901, last=1929, width=2)
    appts = intervals_frame(spark, _random_rows(13, 300))
    a = sorted(comp.composition_by_period(spark, appts.repartition(1), grid).collect())
    b = sorted(comp.composition_by_period(spark, appts.repartition(7), grid).collect())
    assert a == b
