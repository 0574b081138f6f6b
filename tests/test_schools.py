"""School counts, court choices and statistics by president and court type, worked by hand or by other jobs."""

import pytest

from tenureflow import jobs
from tenureflow.plans import people, schools

from builders import appointment_fields, export_frame, export_row


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.001"


def test_degrees_count_once_per_appointment_and_period(spark):
    first = appointment_fields(1, party_of_appointing_president="Democratic", confirmation_date="1901-05-01", termination_date="1904-01-01")
    second = appointment_fields(2, party_of_appointing_president="Republican", confirmation_date="1903-05-01")
    other = appointment_fields(1, party_of_appointing_president="Whig", confirmation_date="1901-05-01")
    rows = [export_row(1, **first, **second, school_1="Alder", degree_1="j.d.", degree_3="B.A."),
            export_row(2, **other, school_1="Birch")]
    kept = people.select_people(export_frame(spark, rows)).kept
    counts = {(r.year, r.school): (r.count_all, r.count_jd) for r in schools.school_counts(kept).collect() if r.count_all}
    assert counts[1901, "Alder"] == (1, 1) and counts[1903, "Alder"] == (2, 2) and counts[1905, "Alder"] == (1, 1)
    assert counts[1903, None] == (2, 0) and counts[2019, None] == (1, 0)
    assert {s for _, s in counts} == {"Alder", None} and len(counts) == 120


def test_school_counts_need_no_join(spark, root):
    plan = jobs.school_counts_long(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("judge_export") == 1


def test_court_name_options_repeat_the_catalogue(spark, root):
    catalog = [(r.court_type, r.court_name) for r in jobs.court_catalog(spark, root).collect()]
    want = [(None, i, n) for i, n in enumerate(sorted(n for _, n in catalog))]
    for t in {t for t, _ in catalog}:
        want += [(t, i, n) for i, n in enumerate(sorted(n for u, n in catalog if u == t))]
    key = lambda r: (r[0] or "", r[1])
    assert sorted((tuple(r) for r in jobs.court_name_options(spark, root).collect()), key=key) == sorted(want, key=key)


def test_headcount_by_court_type_counts_those_in_office(spark, root):
    rows = [r for r in jobs.appointments(spark, root).collect() if r.court_type and r.start_year]
    got = {(r.year, r.court_type, r.party): (r["count"], r.delta) for r in jobs.court_headcount_change(spark, root).collect()}
    assert len(got) == 60 * 2 * len({r.court_type for r in rows})
    for (year, kind, party), (count, delta) in got.items():
        held = lambda y: sum(r.court_type == kind and r.party_of_appointing_president == party and r.start_year <= y
                             and (r.end_year is None or r.end_year > y) for r in rows)
        assert count == held(year) and delta == (count - held(year - 2) if year > 1901 else 0)


def quantile(x, p):
    at = (len(x) - 1) * p
    low = int(at)
    return x[low] + (at - low) * (x[min(low + 1, len(x) - 1)] - x[low])


def test_wait_statistics_by_president_and_court_type(spark, root):
    arrays = {(r.president, r.party): sorted(r.days_to_confirm) for r in jobs.waits_by_president(spark, root).collect()}
    got = {(r.president, r.party): r for r in jobs.president_wait_summary(spark, root).collect()}
    assert got.keys() == arrays.keys()
    for k, x in arrays.items():
        assert (got[k].n_waits, got[k].q1, got[k].median, got[k].q3) == (len(x), *(pytest.approx(quantile(x, p)) for p in (0.25, 0.5, 0.75)))
    kinds = {r.id: r.court_type for r in jobs.appointments(spark, root).collect()}
    groups = {}
    for r in jobs.wait_detail(spark, root).collect():
        groups.setdefault((r.congress_start_year, r.party_of_president, kinds[r.id]), []).append(r.days_to_confirm)
    box = {(r.congress_start_year, r.party_of_president, r.court_type): r for r in jobs.wait_box_stats_by_court_type(spark, root).collect()}
    assert box.keys() == groups.keys()
    for k, x in groups.items():
        assert (box[k].median, box[k].min, box[k].max) == (pytest.approx(quantile(sorted(x), 0.5)), min(x), max(x))
