"""Physical-plan checks: skew-safe deduplication, pushed filters, pruned scans, no Python UDFs."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from wellspring import jobs
from wellspring.plans import analysis, quality, wells


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def raw(spark):
    return wells.land(jobs.feed(spark, data_dir("sf0.01")))


def test_dedupe_limits_groups_before_the_shuffle(raw):
    text = plan_text(wells.stage(raw))
    assert "WindowGroupLimit" in text
    # The partial group limit sits below the exchange, so a hot key is cut map-side.
    partial = text.index("Partial")
    exchange = text.index("Exchange")
    assert partial > exchange  # printed top-down: the map side comes after the exchange line


def test_key_filter_reaches_the_scan(raw):
    text = plan_text(wells.stage(raw))
    assert "PushedFilters: [IsNotNull(api10)]" in text


def test_scan_reads_only_needed_columns(raw):
    text = plan_text(wells.record_hashes(raw))
    read_schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "load_ts_utc" not in read_schema


def test_no_python_in_the_core_pipeline(raw):
    staged = wells.stage(raw)
    star = wells.build_star(staged)
    plans = [
        wells.dim_wells(staged), wells.fact_production(staged), wells.denormalized(star),
        quality.feed_validation(raw), quality.duplicate_records(raw), analysis.approx_wells_by_operator(raw),
    ]
    for df in plans:
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_k_avoids_a_full_sort(spark):
    df = spark.range(1000).selectExpr("cast(id as string) as api10", "cast(id % 97 as double) as cum12moil_cleansed",
                                      "'x' as operator_name_cleansed", "'w' as wellname", "'s' as state_cleansed",
                                      "'c' as county_cleansed")
    assert "TakeOrderedAndProject" in plan_text(wells.top_wells(df))


def test_aggregates_combine_map_side(raw):
    text = plan_text(wells.dim_operators(wells.stage(raw)))
    assert "HashAggregate" in text and "partial_min" in text


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_store_base_equals_the_star_join(spark, folder):
    staged = wells.stage(wells.land(jobs.feed(spark, data_dir(folder))))
    direct = wells.store_base(staged)
    joined = wells.denormalized(wells.build_star(staged))
    assert direct.count() == joined.count()
    assert direct.exceptAll(joined).count() == 0 and joined.exceptAll(direct).count() == 0


def test_store_needs_no_join(spark, raw, tmp_path):
    path = str(tmp_path / "staged")
    wells.stage(raw).write.parquet(path)
    text = plan_text(wells.store_base(spark.read.parquet(path)))
    assert "Join" not in text and "Exchange" not in text


def test_late_files_are_not_paired(spark):
    text = plan_text(jobs.late_file_report(spark, data_dir("sf0.01")))
    assert "NestedLoop" not in text and "Cartesian" not in text


def test_integrity_joins_one_row_per_fact_key(raw):
    star = wells.build_star(wells.stage(raw))
    text = plan_text(quality.star_integrity(star))
    assert "NestedLoop" not in text
