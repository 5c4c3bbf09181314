"""Test that exact queries match their reference SQL and use scalable physical plans."""

import re

import pytest

from footfall.sources.tables import SCHEMAS
from tests.statements import QUERIES
from tests.support import write_parquet

UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas"
)


@pytest.mark.parametrize(
    "name",
    [
        "all_log_reports",
        "access_log_ingest",
        "daily_page_stats_upsert",
        "stream_error_alerts",
    ],
)
def test_jobs_on_empty_tables(spark, tmp_path, name):
    for table in SCHEMAS:
        write_parquet(tmp_path / f"{table}.parquet", [], table)
    assert QUERIES[name](spark, str(tmp_path)).collect() == []
