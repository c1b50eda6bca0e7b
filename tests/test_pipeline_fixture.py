"""The well pipeline on a nine-row feed built here, with hand-computed expectations.

The rows are made up for the test. Two loads; the first well is corrected in the second.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wellspring.plans import build, quality, wells

HEADER = ["batch_no", *wells.SOURCE_COLUMNS]
ROWS = [
    (1, "0500000001", "Horizontal", "ALDER 1H", "Oil", "Acme", "North", "N-Upper", "Texas", "Ash", "2023-01-01", "90", "10", "5"),
    (2, "0500000001", "Horizontal", "ALDER 1H", "Oil", "Acme", "North", "N-Upper", "Texas", "Ash", "2023-01-01", "100", "10", "5"),
    (1, "0500000002", "Horizontal", 'BIRCH, "B" 2H', "Oil", "Acme", "North", "N-Upper", "Texas", "Ash", "2023-01-02", "200", "20", "0"),
    (1, "0500000003", "Horizontal", "CEDAR 3H", "Gas", "Acme", "North", "N-Upper", "Texas", "Ash", "2023-01-03", "300", None, "15"),
    (1, "0500000004", "Vertical", "DOGWOOD 4", "Oil", "Borealis", "South", "S-Lower", "Texas", "Beech", "2023-01-04", "400", "40", "20"),
    (1, "0500000005", None, "ELM 5", None, None, "South", "S-Lower", "Texas", "Cherry", "unknown", "n/a", "50", "25"),
    (1, "0500000006", "Vertical", None, "Oil", "Cobalt", "S0uth", "S-Lower", None, "Beech", "2023-02-30", "600", "60", None),
    (1, "0500000007", "Horizontal", "GUM 7H", "Oil", "Cobalt", "South", "S-L0wer", "Texas", None, "2023-01-09", "203", "70", "35"),
    (1, None, "Vertical", "ORPHAN 1", "Oil", "Acme", "North", "N-Upper", "Texas", "Ash", "2023-01-05", "999", "999", "999"),
]


@pytest.fixture(scope="module")
def feed(spark):
    schema = ", ".join(["batch_no int"] + [f"{c} string" for c in wells.SOURCE_COLUMNS])
    df = spark.createDataFrame(ROWS, schema)
    return df.select(
        *wells.SOURCE_COLUMNS,
        F.expr("timestamp_micros(unix_micros(timestamp'2024-01-01 00:00:00Z') + (batch_no - 1) * 86400000000)").alias("load_ts_utc"),
        F.col("batch_no").cast("long").alias("file_id"),
        F.monotonically_increasing_id().alias("line_no"),
    )


@pytest.fixture(scope="module")
def built(spark, feed, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    return build.run(feed, root)


def test_dead_letters_and_staging(built):
    assert built.tables["dead_letter_queue"].count() == 1
    staged = built.tables["staged_wells"]
    assert staged.count() == 7
    first = staged.where("api10 = '0500000001'").select("cum12moil").first()[0]
    assert first == "100"


def test_bad_values_are_unanchored(built):
    assert [r[0] for r in built.tables["basin_bad_values"].collect()] == ["S0uth"]
    assert [r[0] for r in built.tables["subbasin_bad_values"].collect()] == ["S-L0wer"]


def test_dimension_sizes(built):
    assert built.tables["dim_wells"].count() == 7
    assert built.tables["dim_operators"].count() == 4
    assert built.tables["dim_locations"].count() == 5


def test_fill_rules(built):
    values = {k: v.collect()[0][0] for k, v in built.tables.items() if k.startswith("rules_")}
    assert values["rules_basin_mostcommon"] == "South"
    assert values["rules_subbasin_mostcommon"] == "S-Lower"
    assert values["rules_state_mostcommon"] == "Texas"
    assert values["rules_county_mostcommon"] == "Beech"
    assert values["rules_operator_name_mostcommon"] == "Acme"
    assert values["rules_direction_mostcommon"] == "Horizontal"
    assert values["rules_welltype_mostcommon"] == "Oil"
    assert int(values["rules_cum12moil_avg"]) == 301
    assert int(values["rules_cum12mgas_avg"]) == 42
    assert int(values["rules_cum12mwater_avg"]) == 17
    assert values["rules_spuddate_avg"] == dt.date(2023, 1, 3)


def test_basin_report(built):
    rows = {r["basin"]: (r[1], r[2], r[3]) for r in built.tables["sum_by_basin"].collect()}
    assert rows == {"South": (1504.0, 220.0, 97.0), "North": (600.0, 72.0, 20.0)}


def test_top_wells_include_gas_and_filled(built):
    top = built.tables["top_wells"].orderBy(*wells.top_wells_order()).collect()
    assert [r["api10"][-1] for r in top] == ["6", "4", "5", "3", "7"]


def test_filled_values_leave_present_values(built):
    store = built.store
    changed = store.where(
        " OR ".join(f"({c} IS NOT NULL AND NOT ({c} <=> {c}_cleansed))" for c in wells.FILL_RULES)
    )
    assert changed.count() == 0


def test_rows_are_conserved(built, feed):
    raw = built.tables["raw_data"]
    recon = quality.feed_reconciliation(raw, built.tables["staged_wells"]).collect()
    assert sum(r["raw_rows"] for r in recon) == feed.count()
    assert sum(r["kept"] for r in recon) == built.tables["staged_wells"].count()
    assert all(r["dropped"] >= 0 for r in recon)


def test_exports_are_single_files(built, spark):
    from wellspring.sources.csv import csv_lines

    lines = [r[0] for r in csv_lines(spark, built.exports["sum_by_basin"]).collect()]
    assert lines == [
        "basin,sum_cum12moil,sum_cum12mgas,sum_cum12mwater",
        "South,1504.0,220.0,97.0",
        "North,600.0,72.0,20.0",
    ]
    store_lines = [r[0] for r in csv_lines(spark, built.exports["mart_all"]).collect()]
    ids = [line.split(",")[0] for line in store_lines[1:]]
    assert ids == sorted(ids) and len(ids) == 7


def test_rerun_gives_identical_tables(spark, feed, built, tmp_path_factory):
    again = build.run(feed, str(tmp_path_factory.mktemp("warehouse2")))
    assert again.store.exceptAll(built.store).count() == 0
    assert built.store.exceptAll(again.store).count() == 0


def test_empty_feed(spark, feed, tmp_path_factory):
    empty = build.run(feed.limit(0), str(tmp_path_factory.mktemp("empty")))
    assert empty.store.count() == 0
    assert empty.tables["sum_by_basin"].count() == 0
