"""Plan shape: filters reach the scan, no Python in the session path, no single-partition steps."""

from __future__ import annotations

import os

from clickstream import jobs


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_session_facts_plan(spark, root):
    plan = executed_plan(jobs.session_table(spark, os.path.join(root, "sf0.001")))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_sessionize_has_no_single_partition_exchange(spark, root):
    df = jobs.session_hit_counts(spark, os.path.join(root, "sf0.001"))
    plan = executed_plan(df)
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan


def test_null_filters_reach_the_scan(spark, root):
    df = jobs.sessionize(spark, os.path.join(root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(client), IsNotNull(ts), IsNotNull(uri)]" in plan


def test_ranking_does_not_gather_rows(spark, root):
    plan = executed_plan(jobs.engaged_clients_ranked(spark, os.path.join(root, "sf0.001")))
    final = plan.split("== Initial Plan ==")[0]
    # Only the per-partition counts pass through a single partition.
    assert final.count("SinglePartition") <= 1


def test_parse_is_not_copied_into_filters(spark, root):
    df = jobs.log_ingest(spark, os.path.join(root, "sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
