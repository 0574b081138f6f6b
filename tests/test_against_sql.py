"""Jobs compared with independent reference SQL run by DuckDB over the same tables."""

import math

import duckdb
import pandas as pd
import pytest

from tenureflow import jobs
from tenureflow.plans import changes, composition, confirmations, congress, failed, matches, people, quality, schools, service, summaries, waits

TABLES = ["judge_export", "congress_sheet", "failed_nomination_sheet"]

CASES = [
    (jobs.load_people, people.LOAD_PEOPLE_SQL),
    (jobs.judge_table, people.JUDGE_TABLE_SQL),
    (jobs.education_table, people.EDUCATION_TABLE_SQL),
    (jobs.composition_by_period, composition.COMPOSITION_BY_PERIOD_SQL),
    (jobs.composition_appeals_courts, composition.COMPOSITION_APPEALS_COURTS_SQL),
    (jobs.composition_by_court, composition.COMPOSITION_BY_COURT_SQL),
    (jobs.headcount_change, composition.HEADCOUNT_CHANGE_SQL),
    (jobs.total_headcount, composition.TOTAL_HEADCOUNT_SQL),
    (jobs.load_failed_nominations, failed.LOAD_FAILED_NOMINATIONS_SQL),
    (jobs.failed_by_president, failed.FAILED_BY_PRESIDENT_SQL),
    (jobs.median_wait_by_period, waits.MEDIAN_WAIT_BY_PERIOD_SQL),
    (jobs.wait_box_stats, waits.WAIT_BOX_STATS_SQL),
    (jobs.waits_by_cohort, waits.WAITS_BY_COHORT_SQL),
    (jobs.wait_vs_margin, waits.WAIT_VS_MARGIN_SQL),
    (jobs.median_wait_vs_margin, waits.MEDIAN_WAIT_VS_MARGIN_SQL),
    (jobs.wait_outliers, waits.WAIT_OUTLIERS_SQL),
    (jobs.period_roster, schools.PERIOD_ROSTER_SQL),
    (jobs.school_counts_long, schools.SCHOOL_COUNTS_LONG_SQL),
    (jobs.court_catalog, schools.COURT_CATALOG_SQL),
    (jobs.roster_diff, schools.ROSTER_DIFF_SQL),
    (jobs.court_slice_totals, composition.COURT_SLICE_TOTALS_SQL),
    (jobs.composition_by_court_type, composition.COMPOSITION_BY_COURT_TYPE_SQL),
    (jobs.composition_top_court, composition.COMPOSITION_TOP_COURT_SQL),
    (jobs.headcount_with_margin, composition.HEADCOUNT_WITH_MARGIN_SQL),
    (jobs.series_extent, composition.SERIES_EXTENT_SQL),
    (jobs.failed_by_party, failed.FAILED_BY_PARTY_SQL),
    (jobs.failed_detail, failed.FAILED_DETAIL_SQL),
    (jobs.failed_share_by_period, failed.FAILED_SHARE_BY_PERIOD_SQL),
    (jobs.school_share_by_period, schools.SCHOOL_SHARE_BY_PERIOD_SQL),
    (jobs.latest_school_share, schools.LATEST_SCHOOL_SHARE_SQL),
    (jobs.export_conflicts, quality.EXPORT_CONFLICTS_SQL),
    (jobs.tenure_anomalies, quality.TENURE_ANOMALIES_SQL),
    (jobs.appointments_missing_confirmation, quality.APPOINTMENTS_MISSING_CONFIRMATION_SQL),
    (jobs.load_congress_sheet, congress.LOAD_CONGRESS_SHEET_SQL),
    (jobs.demographics_by_period, composition.DEMOGRAPHICS_SQL),
    (jobs.confirmation_votes_by_period, confirmations.CONFIRMATION_VOTES_SQL),
    (jobs.stage_waits_by_period, confirmations.STAGE_WAITS_SQL),
    (jobs.seat_vacancies, confirmations.SEAT_VACANCIES_SQL),
    (jobs.wait_margin_correlation, confirmations.MARGIN_CORRELATION_SQL),
    (jobs.failed_nominee_matches, matches.FAILED_NOMINEE_MATCHES_SQL),
    (jobs.export_change_log, changes.EXPORT_CHANGE_LOG_SQL),
    (jobs.peak_concurrent_service, service.PEAK_SERVICE_SQL),
    (jobs.tenure_survival, service.TENURE_SURVIVAL_SQL),
    (jobs.court_majority_flips, service.MAJORITY_FLIPS_SQL),
    (jobs.composition_cube, summaries.COMPOSITION_CUBE_SQL),
]


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if not isinstance(value, str) and pd.isna(value):
        return None
    if hasattr(value, "isoformat"):
        return str(value)[:10]
    return value


def _rows(pdf):
    return sorted((tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False)), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, duck, tables_dir, job, sql):
    want = duck.execute(sql).fetchdf()
    got = job(spark, tables_dir).toPandas()
    assert list(want.columns) == list(got.columns)
    assert _rows(got) == _rows(want)
