"""CSV exports of large tables: one file, written by many tasks."""

from __future__ import annotations

import os

from wellspring.sources.csv import export_csv, read_export


def test_many_tasks_write_the_one_file_of_an_export(spark, tmp_path):
    rows = spark.range(3000).selectExpr("lpad(id, 5, '0') AS `k,\n`", "if(id % 7 = 0, 'a,\n\"b', 'é') AS v").repartition(6)
    sc, setting = spark.sparkContext, "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    sc.setJobGroup("export", "export")
    try:
        path = export_csv(rows, str(tmp_path / "out"), order_by=["`k,\n`"])
    finally:
        spark.conf.unset(setting)
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    last = tracker.getJobInfo(max(tracker.getJobIdsForGroup("export")))
    assert tracker.getStageInfo(max(last.stageIds)).numTasks > 1
    assert sorted(f for f in os.listdir(tmp_path / "out") if not f.startswith(".")) == ["_SUCCESS", os.path.basename(path)]
    expected = sorted(tuple(r) for r in rows.collect())
    assert [tuple(r) for r in read_export(spark, path).collect()] == expected
