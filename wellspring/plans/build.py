"""The whole batch job: land, quarantine, stage, star, rules, metric store, marts, reports.

Every intermediate is written as a Parquet table in its own layer under a warehouse root and
replaced in full on each run, so a rerun after a stop, or on the same input, gives identical
tables and files. Each stored table is read back before its consumers use it: a table read
by several later steps is computed once, and each step's plan starts from storage.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.operators.staging import with_audit
from wellspring.plans import wells
from wellspring.session import checkpoint_root
from wellspring.sources.csv import export_csv, read_csv
from wellspring.sources.feeds import source_files
from wellspring.sources.tables import read_layer, write_table, write_tables

LAYER_RAW = "raw"
LAYER_STAGE = "stage"
LAYER_PRE = "preprocessing_rules"
LAYER_STAR = "star"
LAYER_POST = "postprocessing_rules"
LAYER_MODELED = "modeled"
LAYER_MARTS = "datamarts"
LAYER_REPORTS = "reports"


class BuildResult(NamedTuple):
    store: DataFrame
    tables: dict[str, DataFrame]
    exports: dict[str, str]


def write_star(staged: DataFrame, root: str) -> wells.Star:
    """Write the three dimensions and the fact (concurrently) and return them read back."""
    star = wells.build_star(staged)
    stored = write_tables(
        {
            "dim_wells": (star.wells, LAYER_STAR),
            "dim_operators": (star.operators, LAYER_STAR),
            "dim_locations": (star.locations, LAYER_STAR),
            "fact_production": (star.fact, LAYER_STAR),
        },
        root,
    )
    return wells.Star(
        stored["dim_wells"], stored["dim_operators"], stored["dim_locations"], stored["fact_production"]
    )


def write_rules(star: wells.Star, root: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Fit the fill rules once, store the one-row table, and write each value as its own table.

    Returns the stored one-row rules and the eleven one-value tables (projections of it).
    """
    rules = write_table(wells.fit_rules(star), root, LAYER_POST, "fill_rules")
    written = write_tables(
        {f"rules_{name}": (rules.select(name), LAYER_POST) for name in wells.FILL_RULES.values()}, root
    )
    return rules, {name.removeprefix("rules_"): table for name, table in written.items()}


def run(feed: DataFrame, root: str, exports: str | None = None) -> BuildResult:
    """Run the whole job on a delivered well feed; return the metric store read back.

    ``root`` is the warehouse root; ``exports`` the folder for the four CSV exports
    (default ``root/exports``). Steps that do not depend on each other (the dead letters and
    the staged wells, the dimensions, the rules, the marts, the reports and exports) are
    submitted as concurrent Spark jobs.
    """
    exports = (exports or f"{root.rstrip('/')}/exports").rstrip("/")
    tables: dict[str, DataFrame] = {}
    files: dict[str, str] = {}

    raw = tables["raw_data"] = write_table(wells.land(feed), root, LAYER_RAW, "raw_data")

    def quarantine() -> DataFrame:
        dlq = write_table(wells.dead_letters(raw), root, LAYER_STAGE, "dead_letter_queue")
        files["dead_letter_queue"] = export_csv(dlq, f"{exports}/dead_letter_queue")
        return dlq

    with ThreadPoolExecutor(max_workers=3) as pool:
        dead = pool.submit(quarantine)
        staged = tables["staged_wells"] = write_table(wells.stage(raw), root, LAYER_STAGE, "staged_wells")
        bad = pool.submit(
            write_tables,
            {
                "basin_bad_values": (wells.basin_bad_values(staged), LAYER_PRE),
                "subbasin_bad_values": (wells.subbasin_bad_values(staged), LAYER_PRE),
            },
            root,
        )
        star = write_star(staged, root)
        rules, rule_tables = write_rules(star, root)
        tables["dead_letter_queue"] = dead.result()
        tables.update(bad.result())
    tables.update(dim_wells=star.wells, dim_operators=star.operators, dim_locations=star.locations)
    tables["fact_production"] = star.fact
    tables.update({f"rules_{k}": v for k, v in rule_tables.items()})

    store = write_table(
        wells.metric_store(wells.store_base(staged), rules), root, LAYER_MODELED, "metric_store"
    )
    tables["metric_store"] = store
    marts = write_tables(
        {f"mart_{kind}": (wells.mart(store, kind), LAYER_MARTS) for kind in ("all", "raw", "cleansed")},
        root,
    )
    mart_all = tables["mart_all"] = marts["mart_all"]
    tables["mart_raw"] = marts["mart_raw"]
    cleansed = tables["mart_cleansed"] = marts["mart_cleansed"]

    def report(name: str, rows: DataFrame, order: list) -> tuple[DataFrame, str]:
        stored = write_table(rows, root, LAYER_REPORTS, name)
        return stored, export_csv(stored, f"{exports}/{name}", order_by=order)

    with ThreadPoolExecutor(max_workers=3) as pool:
        all_export = pool.submit(export_csv, mart_all, f"{exports}/metric_store", ["api10"])
        basin = pool.submit(report, "sum_by_basin", wells.sum_by_basin(cleansed), wells.sum_by_basin_order())
        top = pool.submit(report, "top_wells", wells.top_wells(cleansed), wells.top_wells_order())
        files["mart_all"] = all_export.result()
        tables["sum_by_basin"], files["sum_by_basin"] = basin.result()
        tables["top_wells"], files["top_wells"] = top.result()
    return BuildResult(store, tables, files)


def withdraw_source(manifest: DataFrame, source: str, root: str) -> BuildResult | None:
    """Take the files of ``source`` out of everything that :func:`run` stored under ``root``.

    The raw lines that stay are kept aside as a checkpoint, and all tables and exports are built from them
    and replace the stored ones, so no withdrawn line is left in any. Returns None, and changes nothing,
    if no line of the source is stored.
    """
    spark = manifest.sparkSession
    checkpoint_root(spark)
    raw = read_layer(spark, root, LAYER_RAW, "raw_data")
    files = source_files(manifest, source).select(F.col("file_id").alias("__f"))
    withdrawn = F.col("file_id") == F.col("__f")
    if raw.join(files, withdrawn, "left_semi").isEmpty():
        return None
    return run(raw.join(files, withdrawn, "left_anti").checkpoint(), root)


def run_from_files(spark: SparkSession, files: str, root: str, started: str) -> BuildResult:
    """Run the whole job on delivered CSV files (a folder or glob) that carry no load time.

    The files hold the 13 source fields, ``file_id`` and ``line_no``. Every line is stamped with the
    run's start, ISO text (UTC without an offset), so the latest file decides on each well.
    """
    lines = read_csv(spark, files, columns=[*wells.SOURCE_COLUMNS, "file_id", "line_no"])
    numbered = lines.withColumns({c: lines[c].cast("long") for c in ("file_id", "line_no")})
    return run(with_audit(numbered, load_ts=started), root)
