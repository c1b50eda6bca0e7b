"""Merges into bucketed tables. All rows are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wellspring.plans.changes import add_new_keys
from wellspring.sources import buckets
from wellspring.sources.buckets import merge_latest_into, read_buckets

SCHEMA = "k string, t int, v string"


def _files(table: str) -> dict[str, set[str]]:
    return {d: set(os.listdir(f"{table}/{d}")) for d in os.listdir(table) if d.startswith("bucket=")}


def _merge(spark, table, rows, name):
    return merge_latest_into(table, spark.createDataFrame(rows, SCHEMA), "k", [F.col("t").desc_nulls_last()], name, buckets=8)


def _rows(spark, table):
    schema = spark.createDataFrame([], SCHEMA).schema
    return {r["k"]: (r["t"], r["v"]) for r in read_buckets(spark, table, schema).collect()}


def test_merge_rewrites_only_buckets_that_change(spark, tmp_path):
    table = str(tmp_path / "table")
    assert _rows(spark, table) == {}
    assert _merge(spark, table, [], "nothing").count() == 0
    first = [(f"k{i}", 5, "old") for i in range(40)]
    _merge(spark, table, first, "first")
    before = _files(table)
    assert len(before) == 8
    assert all(f.endswith(".zstd.parquet") for files in before.values() for f in files if not f.startswith("."))

    late_and_new = [("k1", 4, "late"), ("k2", 5, "equal"), ("k3", 6, "newer")]
    changed = _merge(spark, table, late_and_new, "second")
    after = _files(table)
    bucket = changed.where("k = 'k3'").first()["bucket"]
    assert {b for b in before if before[b] != after[b]} == {f"bucket={bucket}"}
    assert _rows(spark, table) == {k: (t, v) for k, t, v in first} | {"k3": (6, "newer")}

    assert _merge(spark, table, late_and_new, "second again").count() == 0
    assert _files(table) == after


def test_merge_without_a_name_rewrites_only_buckets_that_change(spark, tmp_path):
    table = str(tmp_path / "table")
    first = [(f"k{i}", 5, "old") for i in range(40)]
    assert _merge(spark, table, first, None).count() == 40
    before = _files(table)
    changed = _merge(spark, table, [("k1", 4, "late"), ("k2", 5, "equal"), ("k3", 6, "newer")], None)
    bucket = changed.where("k = 'k3'").first()["bucket"]
    assert {b for b, files in _files(table).items() if files != before[b]} == {f"bucket={bucket}"}
    assert _rows(spark, table) == {k: (t, v) for k, t, v in first} | {"k3": (6, "newer")}
    assert _merge(spark, table, [("k1", 4, "late")], None).count() == 0
    assert os.listdir(tmp_path) == ["table"]


def test_stopped_merge_is_finished_under_its_name(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "table")
    _merge(spark, table, [("a", 1, "old"), ("b", 1, "old")], "first")
    replace = buckets.replace_buckets

    def replace_one(rows, path):
        replace(rows.where("k = 'a'"), path)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(buckets, "replace_buckets", replace_one)
        with pytest.raises(RuntimeError, match="stopped"):
            _merge(spark, table, [("a", 2, "new"), ("b", 2, "new")], "second")
    assert _rows(spark, table) == {"a": (2, "new"), "b": (1, "old")}
    _merge(spark, table, [("a", 2, "new"), ("b", 2, "new")], "second")
    assert _rows(spark, table) == {"a": (2, "new"), "b": (2, "new")}


def test_insert_only_merge_leaves_stored_files_alone(spark, tmp_path):
    table = str(tmp_path / "table")
    add_new_keys(spark.createDataFrame([("x", 1, "kept"), (None, 2, "kept")], SCHEMA), table, "k")
    stored = {n: os.stat(f"{table}/{n}").st_mtime_ns for n in os.listdir(table) if n.endswith(".parquet")}
    found = spark.createDataFrame([("x", 9, "no"), (None, 9, "no"), ("y", 3, "added")], SCHEMA)
    for _ in range(2):
        rows = add_new_keys(found, table, "k")
        assert sorted(map(tuple, rows.collect()), key=str) == [("x", 1, "kept"), ("y", 3, "added"), (None, 2, "kept")]
    assert all(os.stat(f"{table}/{n}").st_mtime_ns == t for n, t in stored.items())
