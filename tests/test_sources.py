"""Taking in new CSV sources, and withdrawing one from all stored tables."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from wellspring.plans import build, wells
from wellspring.sources.feeds import take_in_sources
from wellspring.sources.tables import write_table


def test_types_detected_over_all_files(spark, tmp_path):
    # Made-up values: each column fits its type in all rows but, for some, the last file's.
    columns = {
        "id": ["0012", "-7", "", "9223372036854775807"],
        "big": ["1", "2", "3", "9223372036854775808"],
        "num": ["1", "2.5", "NaN", "-1E-3"],
        "day": ["2024-02-29", "", "2023-01-01", "1999-12-31"],
        "bad_day": ["2024-02-29", "2024-01-01", "", "2023-02-30"],
        "at": ["2024-02-29 10:00:00.000001", "", "", "2024-02-29 23:59:59.000000"],
        "us_day": ["01/31/2024", "", "", ""],
        "padded": ["1", " 2", "3", "4"],
        "none": ["", "", "", ""],
        "text": ["1", "2", "3", '"x, ""y""\nz"'],
    }
    folder = tmp_path / "input" / "wells"
    folder.mkdir(parents=True)
    for i in range(4):
        (folder / f"{i}.csv").write_text(",".join(columns) + "\n" + ",".join(v[i] for v in columns.values()) + "\n")
    out = take_in_sources(spark, f"{tmp_path}/input/{{name}}", ["wells"], str(tmp_path / "tables")).orderBy("position").collect()
    kinds = ["bigint", "double", "double", "date", "string", "timestamp", "string", "string", "string", "string"]
    assert [tuple(r) for r in out] == [("wells", c, i, kind, 4) for i, (c, kind) in enumerate(zip(columns, kinds), 1)]
    stored = spark.read.parquet(str(tmp_path / "tables" / "sources" / "wells"))
    assert [t for _, t in stored.dtypes] == kinds and stored.where("text = 'x, \"y\"\nz'").count() == 1


def test_withdrawn_source_leaves_no_trace(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    # Made-up lines of two sources: well 1 falls back to an older line, well 2 vanishes, and so does a keyless line.
    ts = "2024-0{}-01 00:00:00"
    lines = [("1", "kept name", ts.format(1), 1, 1), ("1", "gone name", ts.format(2), 2, 1), ("2", "gone name", ts.format(2), 2, 2), (None, "gone name", ts.format(2), 2, 3), ("3", "kept name", ts.format(1), 9, 1)]
    feed = spark.createDataFrame(lines, "api10 string, wellname string, t string, file_id long, line_no long")
    feed = feed.selectExpr("*", "timestamp(t) AS load_ts_utc", *[f"CAST(NULL AS STRING) AS {c}" for c in wells.SOURCE_COLUMNS if c not in ("api10", "wellname")])
    manifest = spark.createDataFrame([(1, "/a", "kept"), (2, "/b", "gone")], "file_id long, path string, record_source string")
    build.run(feed, root)
    result = build.withdraw_source(manifest, "gone", root)
    assert sorted(tuple(r) for r in result.store.select("api10", "wellname").collect()) == [("1", "kept name"), ("3", "kept name")]
    files = [os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.endswith((".parquet", ".csv"))]
    assert len(files) > 30 and not any(b"gone name" in open(f, "rb").read() for f in files)
    # Compression can hide a text in the bytes of a file, so the rows are searched too.
    assert not any("gone name" in str(pq.ParquetFile(f).read().to_pylist()) for f in files if f.endswith(".parquet"))
    assert build.withdraw_source(manifest, "gone", root) is None


def test_stored_tables_are_compressed_well(spark, tmp_path):
    stored = write_table(spark.range(5), str(tmp_path), "stage", "numbers")
    assert stored.count() == 5 and all(f.endswith(".zstd.parquet") for f in stored.inputFiles())
