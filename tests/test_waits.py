"""Waits: period assignment by range, exact box statistics, medians and cohorts."""

import datetime as dt

import pytest

from tenureflow.operators.stats import approx_quartiles, box_stats, discrete_median
from tenureflow.plans import congress as cg
from tenureflow.plans import waits
from tenureflow.plans.failed import failed_share_by_period


def _congress(spark):
    # Made-up periods, presidents and margins.
    rows = [("57th", "1901–1903", 1901, 1903, "P1", "Republican", 2, 0.1),
            ("58th", "1903–1905", 1903, 1905, "P1", "Republican", -2, -0.1),
            ("59th", "1905–1907", 1905, 1907, "P2", "Democratic", 4, 0.2)]
    return spark.createDataFrame(rows, "title string, time_span string, start_year int, end_year int, "
                                       "president string, party_of_president string, "
                                       "president_party_senate_majority int, president_party_senate_majority_perc double")


def _appointments(spark):
    d = dt.date
    rows = [(1, d(1901, 3, 1), 10, 1901), (2, d(1902, 3, 1), 20, 1902), (3, d(1902, 6, 1), 30, 1902),
            (4, d(1901, 9, 1), 200, 1902), (5, d(1904, 1, 1), 28, 1904), (6, d(1905, 1, 10), 0, 1905),
            (7, d(1899, 1, 1), 5, 1899), (8, None, 9, None), (9, d(1906, 1, 1), None, None)]
    return spark.createDataFrame(rows, "id long, nomination_date date, days_to_confirm int, start_year int")


def test_box_stats_match_hand_worked_values(spark):
    w = waits.waits_in_periods(_appointments(spark), _congress(spark))
    stats = {r.period_start_year: r for r in box_stats(w, ["period_start_year"], "days_to_confirm").collect()}
    s = stats[1901]
    assert (s.min, s.q1, s.median, s.q3, s.max, s.mean) == (10, 17.5, 25, 72.5, 200, 65)
    assert (s.lower_fence, s.upper_fence) == (10, 155)
    assert stats[1903].median == 28 and stats[1905].upper_fence == 0
    for r in stats.values():
        assert r.min <= r.lower_fence <= r.q1 <= r.median <= r.q3 <= r.upper_fence <= r.max


def test_discrete_median_is_lower_middle(spark):
    w = waits.waits_in_periods(_appointments(spark), _congress(spark))
    got = {r.k: r.m for r in w.groupBy(w.period_start_year.alias("k")).agg(
        discrete_median("days_to_confirm").alias("m")).collect()}
    assert got == {1901: 20, 1903: 28, 1905: 0}


def test_waits_by_president_are_aligned_and_sorted(spark):
    rows = {(r.president, r.party): (r.start_years, r.days_to_confirm)
            for r in waits.waits_by_president(_appointments(spark), _congress(spark)).collect()}
    assert rows[("P1", "Republican")] == ([1901, 1901, 1901, 1901, 1903], [10, 20, 30, 200, 28])
    assert rows[("P2", "Democratic")] == ([1905], [0])


def test_cohorts_have_half_open_ranges(spark):
    d = dt.date
    appts = spark.createDataFrame([(1, d(2009, 1, 19), 1), (2, d(2009, 1, 20), 2), (3, d(2011, 1, 20), 3),
                                   (4, d(2030, 1, 1), 4)], "id long, nomination_date date, days_to_confirm int")
    got = sorted((r.cohort, r.id) for r in waits.waits_by_cohort(appts).collect())
    assert got == [("from_2009", 2), ("from_2011", 3), ("from_2017", 4)]


def test_match_period_start_drops_second_years(spark):
    got = sorted(r.id for r in waits.wait_vs_margin(_appointments(spark), _congress(spark)).collect())
    assert got == [1, 4, 6]


def test_approx_quartiles_are_observed_and_close(spark):
    vals = [(i % 3, v) for i, v in enumerate(range(1000))]
    df = spark.createDataFrame(vals, "g int, v int")
    for r in approx_quartiles(df, ["g"], "v").collect():
        xs = sorted(v for g, v in vals if g == r.g)
        n = len(xs)
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert q in xs
            rank = xs.index(q) + 1
            assert abs(rank - p * n) <= 0.01 * n + 1


def _full_congress(spark, rows):
    from tenureflow import schemas
    return spark.createDataFrame(rows, schemas.congress_schema())


def test_congress_sheet_validation(spark):
    # Made-up period rows with all nineteen columns.
    a = ("57th", "1901–1903", 1901, 1903, 90, 40, 50, 300, 150, 150, "P1", "Republican", 0, 0, 40, 50,
         "Republican", 10, 10 / 90)
    b = ("58th", "1903–1905", 1903, 1905, 90, 50, 40, 300, 150, 150, "P1", "Republican", 0, 0, 50, 40,
         "Democratic", -10, -10 / 90)
    repeated = _full_congress(spark, [a, a, b])
    assert cg.sheet_violations(repeated).first().asDict() == {"pk_duplicate": 0, "not_null": 0}
    assert cg.load_congress_sheet(repeated).count() == 2
    clash = _full_congress(spark, [a, a[:10] + ("Other",) + a[11:], b])
    assert cg.sheet_violations(clash).first()["pk_duplicate"] == 1
    with pytest.raises(cg.LoadError):
        cg.load_congress_sheet(clash)
    holes = _full_congress(spark, [a, b[:10] + (None,) + b[11:]])
    assert cg.sheet_violations(holes).first()["not_null"] == 1
    with pytest.raises(cg.LoadError):
        cg.load_congress_sheet(holes)


def test_a_wait_counts_once_where_titles_share_a_period(spark):
    """Two made-up titles for the first period; the smaller one, the 57th, supplies president and margin."""
    rows = [("57th", 1901, 1903, "P1", "Republican", 2, 0.1), ("57th again", 1901, 1903, "P9", "Democratic", 8, 0.8), ("58th", 1902, 1905, "P2", "Democratic", 4, 0.2)]
    congress = spark.createDataFrame(rows, "title string, start_year int, end_year int, president string, party_of_president string, "
                                           "president_party_senate_majority int, president_party_senate_majority_perc double")
    found = _appointments(spark)
    medians = {r.start_year: (r.n, r.median_days) for r in waits.median_wait_by_period(found, congress).collect()}
    assert medians == {1901: (4, 20), 1902: (1, 28)}
    assert {r.president for r in waits.waits_by_president(found, congress).collect()} == {"P1", "P2"}
    margins = sorted(tuple(r)[::3] for r in waits.wait_vs_margin(found, congress).collect())
    assert margins == [(1, 0.1), (2, 0.2), (3, 0.2), (4, 0.1)]
    failed = spark.createDataFrame([(1901,), (1901,)], "congress_start_year int")
    confirmed = found.withColumn("confirmation_date", found.nomination_date)
    shares = sorted(tuple(r) for r in failed_share_by_period(confirmed, failed, congress).collect())
    assert [r[:4] for r in shares] == [(1901, "P1", 4, 2), (1901, "P9", 4, 2), (1902, "P2", 3, 0)]
