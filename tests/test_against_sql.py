"""Each job against its DuckDB reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest

from clickstream import jobs
from clickstream.operators.access import ACCESS_LOG_TABLE_SQL
from clickstream.operators.baskets import PAGES_VISITED_TOGETHER_SQL
from clickstream.operators.crawlers import CRAWLER_TRAFFIC_SHARE_SQL
from clickstream.reference_sql import BY_QUERY
from tests.conftest import assert_same_rows, duck

BY_QUERY = {
    **BY_QUERY,
    "access_log_table": ACCESS_LOG_TABLE_SQL,
    "pages_visited_together": PAGES_VISITED_TOGETHER_SQL,
    "crawler_traffic_share": CRAWLER_TRAFFIC_SHARE_SQL,
}
FUNCTIONS = {name: getattr(jobs, name) for name in BY_QUERY if hasattr(jobs, name)}
FUNCTIONS["parquet_sink"] = jobs.parquet_sink_job


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_matches_reference_sql(spark, root, name, folder):
    tables_dir = os.path.join(root, folder)
    got = FUNCTIONS[name](spark, tables_dir)
    expected = duck(tables_dir).execute(BY_QUERY[name]).fetchall()
    rows = got.collect()
    assert len(got.columns) == len(expected[0]) if expected else True
    assert_same_rows(rows, expected, f"{name} on {folder}")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_deduplicated_report_figures(spark, root, folder):
    from clickstream.reference_sql import DEDUPLICATED_TRAFFIC_FIGURES_SQL
    tables_dir = os.path.join(root, folder)
    got = jobs.deduplicated_traffic_report(spark, tables_dir).select(
        "sessions", "once_only_urls", "avg_unique_per_session", "multi_hit_sessions", "seconds_per_hit").collect()
    assert_same_rows(got, duck(tables_dir).execute(DEDUPLICATED_TRAFFIC_FIGURES_SQL).fetchall(), folder)
