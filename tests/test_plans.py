"""Physical plans: one scan of the facts, no nested-loop joins, no Python on fact paths."""

import re

import pytest

from builders import export_frame, export_row
from tenureflow import jobs
from tenureflow.operators import versions
from tenureflow.operators.versions import conflicting_rows, newest_rows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


FACT_JOBS = [
    jobs.composition_by_period, jobs.composition_by_court, jobs.headcount_change, jobs.waits_by_president,
    jobs.wait_box_stats, jobs.schools_by_period, jobs.failed_by_party, jobs.load_people,
]


@pytest.mark.parametrize("job", FACT_JOBS, ids=[j.__name__ for j in FACT_JOBS])
def test_no_nested_loops_or_python_on_facts(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_flagship_scans_the_export_once(spark, data_root):
    plan = _plan(jobs.composition_by_period(spark, f"{data_root}/sf0.001"))
    assert plan.count("judge_export") == 1


def test_period_dimension_is_broadcast(spark, data_root):
    plan = _plan(jobs.wait_vs_margin(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_newest_rows_are_sorted_after_the_shuffle_only(spark):
    """A task sorts its share of the shuffle, never a whole input file, which may be of any size."""
    found = newest_rows(export_frame(spark, [export_row(1)]), "nid", "exported_at")
    after, before = _plan(found).split("Exchange hashpartitioning")
    assert "Sort" in after and "Sort" not in before


def test_newest_rows_are_never_gathered_before_the_shuffle(spark):
    """Beyond 200 partitions a task would hold all rows of its input file while it writes them."""
    rows = export_frame(spark, [export_row(1)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for wanted, dealt in (("8", 8), ("600", 200)):
            spark.conf.set("spark.sql.shuffle.partitions", wanted)
            assert f"Exchange hashpartitioning(_key#, {dealt})" in re.sub(r"#\d+L?", "#", _plan(newest_rows(rows, "nid", "exported_at")))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_newest_rows_of_a_larger_table_go_to_more_tasks(spark):
    """With a fixed number of partitions, what one task sorts would grow with the table."""
    for rows, dealt in ((400_000, 8), (1_000_000, 20), (100_000_000, 200)):
        table = spark.range(rows).selectExpr("id AS nid", "timestamp_seconds(0) AS exported_at", "'x' AS note")
        assert f"Exchange hashpartitioning(_key#, {dealt})" in re.sub(r"#\d+L?", "#", _plan(newest_rows(table, "nid", "exported_at")))


def test_conflicting_rows_are_found_without_sorting_the_export(spark, monkeypatch):
    """Few conflicts go to every task, whatever the planner thinks of their size; many are hashed."""
    rows = export_frame(spark, [export_row(1), export_row(2, last_name="Alder"), export_row(2, last_name="Birch"), export_row(2, last_name="Birch")])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        for join, small in (("BroadcastHashJoin", versions.broadcast_if_small), ("ShuffledHashJoin", lambda df: df)):
            monkeypatch.setattr(versions, "broadcast_if_small", small)
            found = conflicting_rows(rows, versions.latest_versions(rows, "nid", "exported_at").conflicts, "nid", "exported_at")
            assert join in _plan(found) and "SortMergeJoin" not in _plan(found)
            assert sorted(r.last_name for r in found.collect()) == ["Alder", "Birch"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
