"""Streaming jobs over feed files landing in two waves, with a restart in between.

All rows are made up for the test. The third file arrives late: its load time is older than
the second file's, so it must not replace the newer record of well W1.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from wellspring.plans import wells
from wellspring.sources import buckets
from wellspring.streaming import feed as streaming

UTC = dt.timezone.utc
D1 = dt.datetime(2024, 1, 1, tzinfo=UTC)
D2 = dt.datetime(2024, 1, 5, tzinfo=UTC)


def _row(api10, basin, oil, load, file_id, line_no, operator="Acme"):
    return (api10, "Horizontal", "NAME", "Oil", operator, basin, "Sub", "Texas", "Ash", "2023-01-01",
            oil, "10", "5", load, file_id, line_no)


FILES = [
    [_row("W1", "North", "100", D1, 1, 1), _row("W2", "South", "n/a", D1, 1, 2), _row(None, "North", "7", D1, 1, 3)],
    [_row("W1", "North", "150", D2, 2, 1), _row("W3", "R3d", "30", D2, 2, 2), _row("0000000000", "South", "1", D2, 2, 3)],
    [_row("W1", "South", "999", D1, 3, 1), _row("W4", "North", "40", D1, 3, 2), _row(None, "South", "8", D1, 3, 3)],
    [_row("0000000000", "South", "2", D2, 4, 1), _row("W2", "South", "20", D2, 4, 2), _row("W2", "South", "20", D2, 4, 2)],
]


@pytest.fixture()
def landing(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()

    def land(index: int) -> None:
        df = spark.createDataFrame(FILES[index], streaming.FEED_SCHEMA)
        target = folder / f"file-{index}"
        df.coalesce(1).write.parquet(str(target))
        stamp = time.time() - 1000 + index * 10
        for name in os.listdir(target):
            os.utime(target / name, (stamp, stamp))

    return str(folder), land


def _all_rows(spark, upto: int):
    return spark.createDataFrame([r for f in FILES[:upto] for r in f], streaming.FEED_SCHEMA)


def test_incremental_ingest_matches_batch_staging(spark, landing, tmp_path):
    folder, land = landing
    root, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(0)
    land(1)
    streaming.run_incremental_ingest(streaming.feed_stream(spark, folder + "/*", 1), root, ckpt)
    land(2)
    land(3)
    streaming.run_incremental_ingest(streaming.feed_stream(spark, folder + "/*", 1), root, ckpt)
    got = streaming.staged_result(spark, root)
    expected = wells.stage(_all_rows(spark, 4))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert got.where("api10 = 'W1'").first()["cum12moil"] == "150"
    history = spark.read.parquet(f"{root}/raw_history")
    assert history.count() == sum(len(f) for f in FILES)
    assert spark.read.parquet(f"{root}/dead_letters").count() == 2
    # A restart with nothing new changes nothing.
    streaming.run_incremental_ingest(streaming.feed_stream(spark, folder + "/*", 1), root, ckpt)
    assert spark.read.parquet(f"{root}/raw_history").count() == sum(len(f) for f in FILES)


def test_staged_wells_are_written_once_and_restored_after_a_stop(spark, landing, tmp_path, monkeypatch):
    folder, land = landing
    root = tmp_path / "out"

    def ingest():
        stream = streaming.feed_stream(spark, folder + "/*", 1)
        streaming.run_incremental_ingest(stream, str(root), str(tmp_path / "ckpt"))

    land(0)
    land(1)
    ingest()
    assert not (root / "staged_wells_merge").exists()
    stored = spark.read.parquet(str(root / "staged_wells"))
    assert not set(wells.staged_hashes()) & set(stored.columns)
    lost = root / "staged_wells" / f"bucket={stored.where('api10 = \'W3\'').first()['bucket']}"
    replace = buckets.replace_buckets

    def stop_halfway(rows, table):
        replace(rows, table)
        shutil.rmtree(lost)
        raise RuntimeError("stopped")

    land(2)
    land(3)
    with monkeypatch.context() as patched:
        patched.setattr(buckets, "replace_buckets", stop_halfway)
        with pytest.raises(StreamingQueryException, match="stopped"):
            ingest()
    assert streaming.staged_result(spark, str(root)).where("api10 = 'W3'").isEmpty()
    ingest()
    got, expected = streaming.staged_result(spark, str(root)), wells.stage(_all_rows(spark, 4))
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    assert spark.read.parquet(str(root / "raw_history")).count() == sum(len(f) for f in FILES)


def test_basin_totals_count_latest_records(spark, landing, tmp_path):
    folder, land = landing
    root, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i in range(2):
        land(i)
    streaming.run_basin_totals(streaming.feed_stream(spark, folder + "/*", 1), root, ckpt)
    for i in range(2, 4):
        land(i)
    streaming.run_basin_totals(streaming.feed_stream(spark, folder + "/*", 1), root, ckpt)
    got = {r["basin"]: (r["wells"], r["sum_cum12moil"]) for r in streaming.basin_totals_result(spark, root).collect()}
    # W1 North 150 (late South record ignored), W4 North 40; W2 South 20, placeholder South 2; W3 digit basin.
    assert got == {"North": (2, 190.0), "South": (2, 22.0), None: (1, 30.0)}


def test_dead_letters_exactly_once(spark, landing, tmp_path):
    folder, land = landing
    sink, ckpt = str(tmp_path / "dlq"), str(tmp_path / "ckpt")
    land(0)
    streaming.run_dead_letters(streaming.feed_stream(spark, folder + "/*", 1), sink, ckpt)
    for i in range(1, 4):
        land(i)
    streaming.run_dead_letters(streaming.feed_stream(spark, folder + "/*", 1), sink, ckpt)
    streaming.run_dead_letters(streaming.feed_stream(spark, folder + "/*", 1), sink, ckpt)
    rows = sorted((r["file_id"], r["line_no"]) for r in spark.read.parquet(sink).collect())
    assert rows == [(1, 3), (3, 3)]


def test_daily_volume_includes_late_rows(spark, landing, tmp_path):
    folder, land = landing
    root, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    manifest = spark.createDataFrame(
        [
            (1, "vendor", D1, D1 + dt.timedelta(hours=1)),
            (2, "vendor", D2, D2 + dt.timedelta(hours=2)),
            (3, "permits", D1, D2 + dt.timedelta(days=1)),
            (4, "vendor", D2, D2 + dt.timedelta(hours=3)),
        ],
        "file_id long, record_source string, batch_ts timestamp, arrived_ts timestamp",
    )
    for i in range(4):
        land(i)
    streaming.run_daily_volume(streaming.feed_stream(spark, folder + "/*", 1), manifest, root, ckpt)
    got = {(str(r["batch_day"]), r["record_source"]): tuple(r[2:]) for r in streaming.daily_volume_result(spark, root).collect()}
    assert got == {
        ("2024-01-01", "vendor"): (1, 3, 1, 0),
        ("2024-01-01", "permits"): (1, 3, 1, 3),
        ("2024-01-05", "vendor"): (2, 6, 0, 0),
    }


@pytest.mark.parametrize("files_per_trigger", [1, 10])
def test_late_file_alerts_do_not_depend_on_batches(spark, tmp_path, files_per_trigger):
    """Made-up deliveries; files 3 and 4 arrive at one time in two landed files, 5 and 7 come late."""
    hour = dt.timedelta(hours=1)
    deliveries = [
        [(1, D1, D1 + hour), (2, D1 + 2 * hour, D1 + 3 * hour), (8, None, D1 + 3 * hour)],
        [(3, D2, D2)],
        [(4, D1 + 2 * hour, D2), (9, D1, None)],
        [(5, D1, D2 + dt.timedelta(microseconds=1))],
        [(6, D2 + hour, D2 + 2 * hour), (7, D2, D2 + 3 * hour)],
    ]
    root, folder = str(tmp_path / "out"), tmp_path / "manifest"

    def run():
        stream = streaming.feed_stream(spark, f"{folder}/*", files_per_trigger, streaming.MANIFEST_SCHEMA)
        streaming.run_late_file_alerts(stream, root, str(tmp_path / "ckpt"))

    for n, rows in enumerate(deliveries):
        entries = spark.createDataFrame([(i, f"f{i}", "vendor", b, a) for i, b, a in rows], streaming.MANIFEST_SCHEMA)
        entries.coalesce(1).write.parquet(f"{folder}/{n}")
        for name in os.listdir(folder / str(n)):
            os.utime(folder / str(n) / name, (time.time() - 1000 + n * 10,) * 2)
        if n == 2:
            run()
    run()
    run()
    alerts = streaming.late_file_alerts_result(spark, root).select("file_id", F.unix_micros("newest_batch_ts")).collect()
    micros = lambda t: int(t.timestamp()) * 1_000_000
    assert sorted(map(tuple, alerts)) == [(5, micros(D2)), (7, micros(D2 + hour))]


def test_stream_schema_matches_the_feed():
    assert [f.name for f in streaming.FEED_SCHEMA.fields] == wells.RAW_COLUMNS
