"""The report of wells delivered more than once."""

from __future__ import annotations

from wellspring.plans import quality
from wellspring.streaming.feed import FEED_SCHEMA


def test_repeated_wells_are_counted_without_copies_of_whole_rows(spark):
    line = lambda well, name, load, file, no: (well, None, name, *[None] * 10, load, file, no)
    loads = spark.sql("SELECT timestamp'2024-01-01' AS a, timestamp'2024-01-02' AS b").first()
    rows = [
        line("1", "x", loads.a, 1, 1), line("1", "x", loads.a, 1, 1), line("1", None, loads.b, 2, 1), line("1", "", loads.b, 2, 2),
        line("2", "x", loads.a, 1, 2), line("", "x", loads.a, 1, 3), line("", "x", loads.a, 3, 3), line(None, "x", loads.a, 1, 4), line(None, "x", loads.a, 1, 4),
    ]
    found = quality.duplicate_records(spark.createDataFrame(rows, FEED_SCHEMA))
    assert sorted(map(tuple, found.collect())) == [("", 2, 1, 2, 1, 0), ("1", 4, 2, 2, 3, 1)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [step for step in plan.splitlines() if "Expand" in step and "wellname" in step]
