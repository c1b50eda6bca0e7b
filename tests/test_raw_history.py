"""The raw history takes files in by arrival, each once, also after a stop."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from wellspring.plans import changes, wells


def test_files_are_appended_once_by_arrival(spark, tmp_path):
    history = str(tmp_path / "history")
    # Made-up lines; file 1 arrived after file 2, file 3 only later.
    rows = [(f, line, f"2024-0{f}-01 00:00:00") for f in (1, 2, 3) for line in (1, 2, 2)]
    lines = spark.createDataFrame(rows, "file_id long, line_no long, t string").selectExpr(
        "*", "timestamp(t) AS load_ts_utc", *[f"'x' AS {c}" for c in wells.SOURCE_COLUMNS]
    )
    files = [(1, "2024-03-05 00:00:00"), (2, "2024-02-05 00:00:00"), (3, "2024-05-05 00:00:00")]
    manifest = spark.createDataFrame(files, "file_id long, t string").selectExpr("file_id", "timestamp(t) AS arrived_ts")
    early = manifest.where("file_id < 3")
    # A stopped run has written a part of file 2, without listing it.
    changes.append_files(wells.land(lines.where("file_id = 2 AND line_no = 1")), history)
    assert changes.append_arrivals(lines, early, history) == ["2024-02-01", "2024-03-01"]
    count = lambda: spark.read.parquet(history).groupBy("file_id").count().collect()
    assert sorted(map(tuple, count())) == [(1, 3), (2, 3)]
    # File 1 comes again with a new line: it is complete, so nothing is added to it.
    more = lines.union(lines.where("file_id = 1").limit(1).withColumn("line_no", lines.line_no + 90))
    assert changes.append_arrivals(more, manifest, history) == ["2024-05-01"]
    assert changes.append_arrivals(more, manifest, history) == []
    assert sorted(map(tuple, count())) == [(1, 3), (2, 3), (3, 3)]


def test_a_day_is_stored_in_few_files_by_arrival(spark, tmp_path):
    history = tmp_path / "history"
    # Made-up lines of 40 files of four load days; files arrive in the reverse order of their ids.
    lines = spark.range(4000, numPartitions=16).select(
        *[F.lit("x").alias(c) for c in wells.SOURCE_COLUMNS],
        F.expr("timestamp'2024-01-01 12:00:00' + make_dt_interval(int(id % 4))").alias("load_ts_utc"),
        F.expr("id % 40").alias("file_id"), F.expr("id div 40").alias("line_no"),
    )
    manifest = spark.range(40).selectExpr("id AS file_id", "timestamp'2024-06-30 00:00:00' - make_dt_interval(int(id * 3)) AS arrived_ts")
    changes.append_arrivals(lines, manifest, str(history))
    days = sorted(history.glob("load_date=*"))
    assert len(days) == 4
    for day in days:
        (stored,) = day.glob("*.parquet")
        table = pq.ParquetFile(stored).read(["file_id", "line_no"])
        places = list(zip([-f for f in table["file_id"].to_pylist()], table["line_no"].to_pylist()))
        assert len(places) == 1000 and places == sorted(places)
