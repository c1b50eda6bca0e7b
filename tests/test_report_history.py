"""Basin reports of past months: the last equals the current report, earlier ones a build of what had arrived."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir
from wellspring import jobs
from wellspring.plans import changes, wells


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_history(spark, folder):
    where = data_dir(folder)
    history = jobs.basin_report_backfill(spark, where)
    months = sorted(str(r[0]) for r in history.select("as_of").distinct().collect())
    assert months[0] == "2024-04-01" and months[-1] == "2025-01-01" and len(months) == 10
    report = history.columns[1:2] + history.columns[3:]
    last = history.where("as_of = '2025-01-01'").select(*report)
    assert_same_rows(last, jobs.sum_by_basin_report(spark, where).toPandas())
    manifest = spark.read.parquet(f"{where}/feed_files.parquet")
    staged = changes.staged_as_of(jobs.feed(spark, where), manifest, "2024-08-01 00:00:00").checkpoint()
    store = wells.metric_store(wells.store_base(staged), wells.fit_rules(wells.build_star(staged)))
    middle = history.where("as_of = '2024-08-01'")
    assert_same_rows(middle.select(*report), wells.sum_by_basin(wells.mart(store, "cleansed")).toPandas())
    assert middle.agg({"wells": "sum"}).first()[0] == staged.count()
