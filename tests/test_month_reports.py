"""Basin reports of past months."""

from __future__ import annotations

from wellspring.plans import changes, wells
from wellspring.streaming.feed import FEED_SCHEMA


def test_month_reports_do_not_deduplicate_again(spark):
    states = spark.createDataFrame([], FEED_SCHEMA).selectExpr("*", "date'2024-01-01' AS since", "date'2024-02-01' AS until")
    report = changes.basin_report_at(states, "2024-01-01")
    assert "Window" not in report._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in wells.stage(states)._jdf.queryExecution().optimizedPlan().toString()
