"""One callable per published table or check, each taking ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet`` (``well_feed``, ``feed_files``,
``partner_feed``, ``context_wells``, ``hard_rules``, ``fill_overrides``). Jobs that store
tables write them under a fresh warehouse root inside the session's checkpoint folder (see
:mod:`wellspring.session`) and return the stored result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellspring.plans import analysis, build, changes, fills, integration, quality, wells
from wellspring.session import run_root
from wellspring.sources.csv import csv_lines, export_csv
from wellspring.sources.tables import read_layer, read_table, write_table


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered well feed, one row per landed line."""
    return read_table(spark, data_dir, "well_feed")


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return wells.stage(wells.land(feed(spark, data_dir)))


def _stored_staged(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The staged wells, written once: every later step reads them several times."""
    return write_table(_staged(spark, data_dir), root, build.LAYER_STAGE, "staged_wells")


def _star(spark: SparkSession, data_dir: str, root: str) -> wells.Star:
    """The star schema as plans over the stored staged wells (each dimension one aggregate)."""
    return wells.build_star(_stored_staged(spark, data_dir, root))


def _store(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The metric store as one projection of the staged wells, fill values fitted first and inlined."""
    staged = _stored_staged(spark, data_dir, root)
    return wells.metric_store(wells.store_base(staged), wells.fit_rules(wells.build_star(staged)))


def _stored_store(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    return write_table(_store(spark, data_dir, root), root, build.LAYER_MODELED, "metric_store")


def _cleansed(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    return wells.mart(_store(spark, data_dir, root), "cleansed")


# ---------------------------------------------------------------- landing and staging


def feed_raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every delivered line unchanged, all source fields as text, as the raw table."""
    root = run_root(spark, "feed_raw_landing")
    return write_table(wells.land(feed(spark, data_dir)), root, build.LAYER_RAW, "raw_data")


def dead_letter_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine delivered lines without a well id, unchanged, and export them as one CSV file."""
    root = run_root(spark, "dead_letter_queue")
    dlq = write_table(wells.dead_letters(wells.land(feed(spark, data_dir))), root, build.LAYER_STAGE, "dead_letter_queue")
    export_csv(dlq, f"{root}/exports/dead_letter_queue")
    return dlq


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dead-letter export's lines, header first."""
    root = run_root(spark, "csv_export")
    path = export_csv(wells.dead_letters(wells.land(feed(spark, data_dir))), f"{root}/exports/dead_letter_queue")
    return csv_lines(spark, path)


def staged_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivered record of each well id with its key hash and payload hash."""
    root = run_root(spark, "staged_wells")
    return write_table(_staged(spark, data_dir), root, build.LAYER_STAGE, "staged_wells")


def record_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-key hash and payload hash of every delivered line."""
    return wells.record_hashes(wells.land(feed(spark, data_dir)))


def basin_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged basin values that contain a digit (one row per staged well)."""
    root = run_root(spark, "basin_bad_values")
    return write_table(wells.basin_bad_values(_staged(spark, data_dir)), root, build.LAYER_PRE, "basin_bad_values")


def subbasin_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged subbasin values that contain a digit (one row per staged well)."""
    root = run_root(spark, "subbasin_bad_values")
    return write_table(wells.subbasin_bad_values(_staged(spark, data_dir)), root, build.LAYER_PRE, "subbasin_bad_values")


# ---------------------------------------------------------------- star schema


def dim_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The well dimension: hashed key, typed spud date, one row per staged well."""
    root = run_root(spark, "dim_wells")
    return write_table(wells.dim_wells(_staged(spark, data_dir)), root, build.LAYER_STAR, "dim_wells")


def dim_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operator dimension: one row per distinct delivered operator text, missing included."""
    root = run_root(spark, "dim_operators")
    return write_table(wells.dim_operators(_staged(spark, data_dir)), root, build.LAYER_STAR, "dim_operators")


def dim_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location dimension: one row per delivered location tuple, digit typos nulled."""
    root = run_root(spark, "dim_locations")
    return write_table(wells.dim_locations(_staged(spark, data_dir)), root, build.LAYER_STAR, "dim_locations")


def fact_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """The production fact: one row per staged well, three dimension keys, typed volumes."""
    root = run_root(spark, "fact_production")
    return write_table(
        wells.fact_production(_staged(spark, data_dir)), root, build.LAYER_STAR, "fact_production"
    )


# ---------------------------------------------------------------- rules, metric store, marts, reports


def fill_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven fill values, each also written as a one-value table."""
    root = run_root(spark, "fill_rules")
    rules, _ = build.write_rules(_star(spark, data_dir, root), root)
    return rules


def metric_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per well: each fillable column followed by its filled twin."""
    return _stored_store(spark, data_dir, run_root(spark, "metric_store"))


def mart_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric store's original values (typed and digit-nulled, not filled)."""
    root = run_root(spark, "mart_raw")
    store = _store(spark, data_dir, root)
    return write_table(wells.mart(store, "raw"), root, build.LAYER_MARTS, "mart_raw")


def mart_cleansed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric store's filled values, for analysts and the reports."""
    root = run_root(spark, "mart_cleansed")
    return write_table(_cleansed(spark, data_dir, root), root, build.LAYER_MARTS, "mart_cleansed")


def mart_all_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full metric store as the all mart, exported as one CSV file sorted by well id."""
    root = run_root(spark, "mart_all_export")
    store = _store(spark, data_dir, root)
    mart_all = write_table(wells.mart(store, "all"), root, build.LAYER_MARTS, "mart_all")
    export_csv(mart_all, f"{root}/exports/metric_store", order_by=["api10"])
    return mart_all


def sum_by_basin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cleansed volumes per cleansed basin, largest first, exported as CSV."""
    root = run_root(spark, "sum_by_basin_report")
    cleansed = _cleansed(spark, data_dir, root)
    report = write_table(wells.sum_by_basin(cleansed), root, build.LAYER_REPORTS, "sum_by_basin")
    export_csv(report, f"{root}/exports/sum_by_basin", order_by=wells.sum_by_basin_order())
    return report.orderBy(*wells.sum_by_basin_order())


def top_wells_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five wells with the most cleansed oil, exported as CSV."""
    root = run_root(spark, "top_wells_report")
    cleansed = _cleansed(spark, data_dir, root)
    report = write_table(wells.top_wells(cleansed), root, build.LAYER_REPORTS, "top_wells")
    export_csv(report, f"{root}/exports/top_wells", order_by=wells.top_wells_order())
    return report.orderBy(*wells.top_wells_order())


def well_production_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch job; returns the metric store (all layers and exports are written)."""
    return build.run(feed(spark, data_dir), run_root(spark, "well_production_build")).store


def layer_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged wells twice into layer `` stage `` and read the table back."""
    root = run_root(spark, "layer_table_write")
    staged = _staged(spark, data_dir)
    write_table(staged, root, " stage ", "staged_wells")
    return write_table(staged, root, " stage ", "staged_wells")


def named_source_scan(spark: SparkSession, data_dir: str, source: str = "vendor_daily") -> DataFrame:
    """Every delivered line of the files of the named source, with the file's path."""
    from wellspring.sources.feeds import scan_source

    return scan_source(feed(spark, data_dir), read_table(spark, data_dir, "feed_files"), source)


def typed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line with its spud date and volumes cast leniently."""
    return quality.typed_feed(wells.land(feed(spark, data_dir)))


# ---------------------------------------------------------------- quality checks


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered line, which of the feed's checks it fails; no line is dropped."""
    root = run_root(spark, "feed_validation")
    return write_table(quality.feed_validation(wells.land(feed(spark, data_dir))), root, "quality", "feed_validation")


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load: delivered rows, keyless rows, rows kept as staged records, rows dropped."""
    raw = wells.land(feed(spark, data_dir))
    return quality.feed_reconciliation(raw, wells.stage(raw))


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why values of the typed and cleaned columns are missing, per column and reason."""
    return quality.cast_failure_report(_staged(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source column of the staged wells: NULLs, blanks, distinct texts, text lengths."""
    return quality.column_profile(_staged(spark, data_dir))


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dimension: duplicated keys and fact rows without a dimension row."""
    root = run_root(spark, "star_integrity_check")
    return quality.star_integrity(_star(spark, data_dir, root))


def duplicate_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well ids delivered more than once: rows, loads, files, payloads, exact repeats."""
    return quality.duplicate_records(wells.land(feed(spark, data_dir)))


def conflicting_records_same_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wells delivered with different contents within one load."""
    return quality.conflicting_records(wells.land(feed(spark, data_dir)))


def file_manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: landed versus declared lines, lines landed twice, re-deliveries."""
    return quality.file_manifest_check(read_table(spark, data_dir, "feed_files"), feed(spark, data_dir))


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that arrived after a file of a newer batch had already arrived."""
    return quality.late_files(read_table(spark, data_dir, "feed_files"))


def future_spud_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged wells whose spud date is after the day their record was extracted."""
    return quality.future_spud_dates(_staged(spark, data_dir))


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fillable column: wells filled, wells still missing, and the fill value."""
    root = run_root(spark, "imputation_audit")
    staged = _stored_staged(spark, data_dir, root)
    rules = write_table(wells.fit_rules(wells.build_star(staged)), root, build.LAYER_POST, "fill_rules")
    store = write_table(
        wells.metric_store(wells.store_base(staged), rules), root, build.LAYER_MODELED, "metric_store"
    )
    return quality.imputation_audit(store, rules)


def apply_hard_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged wells with values matched by an active rule of the rules table nulled."""
    from wellspring.plans.rules import apply_rule_table

    return apply_rule_table(_staged(spark, data_dir), read_table(spark, data_dir, "hard_rules"))


# ---------------------------------------------------------------- history and incremental merges


def well_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each well's record per load classified new, changed or unchanged."""
    return changes.change_log(wells.land(feed(spark, data_dir)))


def well_payload_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each well's delivered contents as validity intervals across loads."""
    root = run_root(spark, "well_payload_history")
    return write_table(changes.payload_history(wells.land(feed(spark, data_dir))), root, "history", "well_payload_history")


def staged_wells_as_of(spark: SparkSession, data_dir: str, as_of: str = changes.CUTOFF) -> DataFrame:
    """The staged wells as they stood at a past moment, from the files arrived by then."""
    return changes.staged_as_of(feed(spark, data_dir), read_table(spark, data_dir, "feed_files"), as_of)


def staged_wells_upsert(spark: SparkSession, data_dir: str, cutoff: str = changes.CUTOFF) -> DataFrame:
    """Stage the older rows, then merge the newer ones in (twice, to show idempotence)."""
    root = run_root(spark, "staged_wells_upsert")
    return changes.upsert_after_cutoff(wells.land(feed(spark, data_dir)), f"{root}/stage/staged_wells", cutoff)


def dimension_merge_new_keys(spark: SparkSession, data_dir: str, cutoff: str = changes.CUTOFF) -> DataFrame:
    """Insert operators first seen in newer data into an existing operator dimension."""
    root = run_root(spark, "dimension_merge_new_keys")
    return changes.merge_operators_after_cutoff(wells.land(feed(spark, data_dir)), f"{root}/star/dim_operators", cutoff)


def raw_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every delivered file to a raw history partitioned by load day (re-run safe)."""
    root = run_root(spark, "raw_history_append")
    return changes.raw_history(feed(spark, data_dir), read_table(spark, data_dir, "feed_files"), f"{root}/raw/history")


# ---------------------------------------------------------------- integration and alternative fills


def partner_feed_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner reports mapped onto the feed's column names and types."""
    return integration.partner_conform(read_table(spark, data_dir, "partner_feed"))


def api10_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered well-id text with its canonical ten-digit id and spelling variants."""
    return integration.api10_canonical(feed(spark, data_dir))


def conformed_wells_two_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """One table of wells from both sources, the feed preferred, gaps filled from the partner."""
    root = run_root(spark, "conformed_wells_two_sources")
    conformed = integration.conformed_wells(wells.land(feed(spark, data_dir)), read_table(spark, data_dir, "partner_feed"))
    return write_table(conformed, root, "integrated", "conformed_wells")


def context_fill_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven fill values fitted on the cleansed context snapshot."""
    root = run_root(spark, "context_fill_rules")
    return write_table(wells.context_rules(read_table(spark, data_dir, "context_wells")), root, build.LAYER_POST, "context_fill_rules")


def metric_store_context_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric store filled with values fitted on the context snapshot."""
    root = run_root(spark, "metric_store_context_filled")
    staged = _stored_staged(spark, data_dir, root)
    rules = wells.context_rules(read_table(spark, data_dir, "context_wells"))
    return wells.metric_store(wells.store_base(staged), rules)


def impute_with_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric store with hand-approved fill values replacing fitted ones."""
    from wellspring.plans.rules import override_fills

    root = run_root(spark, "impute_with_overrides")
    staged = _stored_staged(spark, data_dir, root)
    rules = wells.fit_rules(wells.build_star(staged))
    overrides = override_fills(read_table(spark, data_dir, "fill_overrides"))
    return wells.metric_store(wells.store_base(staged), rules, overrides=overrides)


def modes_skip_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven most-common fill values, missing values not counted."""
    root = run_root(spark, "modes_skip_null")
    return wells.mode_rules(_star(spark, data_dir, root), count_nulls=False)


def well_weighted_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven most-common values counted over wells instead of dimension rows."""
    from wellspring.operators.imputation import most_common_values

    root = run_root(spark, "well_weighted_modes")
    base = wells.store_base(_stored_staged(spark, data_dir, root))
    return most_common_values([(base, {f"{c}_mostcommon": c for c in wells.MODE_COLUMNS})])


# ---------------------------------------------------------------- analyst reports on the cleansed mart


def production_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed volumes and well counts per operator."""
    return analysis.production_by_operator(_cleansed(spark, data_dir, run_root(spark, "production_by_operator")))


def production_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed volumes and well counts per state and county."""
    return analysis.production_by_county(_cleansed(spark, data_dir, run_root(spark, "production_by_county")))


def top_wells_per_basin(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three wells with the most cleansed oil in each basin."""
    return analysis.top_wells_per_basin(_cleansed(spark, data_dir, run_root(spark, "top_wells_per_basin")))


def operator_production_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operators ranked by total cleansed oil (dense rank) with their share."""
    return analysis.operator_ranking(_cleansed(spark, data_dir, run_root(spark, "operator_production_ranking")))


def production_by_spud_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed volumes and well counts per spud year and basin."""
    return analysis.production_by_spud_year(_cleansed(spark, data_dir, run_root(spark, "production_by_spud_year")))


# ---------------------------------------------------------------- approximate aggregates and entity resolution


def approx_distinct_wells_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct wells per operator text (HyperLogLog++)."""
    return analysis.approx_wells_by_operator(feed(spark, data_dir))


def approx_quantiles_oil_by_basin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of oil per basin."""
    return analysis.approx_oil_quantiles(_staged(spark, data_dir))


def approx_heavy_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operators with at least 1% of the feed's rows, with approximate counts."""
    return analysis.heavy_operators(feed(spark, data_dir))


def operator_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operator spellings grouped into entities through the wells they share."""
    from wellspring.session import checkpoint_root

    checkpoint_root(spark)
    return analysis.operator_entities(feed(spark, data_dir))


def welltype_classifier_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing well types predicted by a classifier trained on staged wells."""
    from wellspring.plans import learned

    root = run_root(spark, "welltype_classifier_fill")
    staged = write_table(_staged(spark, data_dir), root, build.LAYER_STAGE, "staged_wells")
    return write_table(learned.welltype_fill(staged), root, "learned", "welltype_fill")


def learned_production_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing volumes predicted by regressors trained on staged and context wells."""
    from wellspring.plans import learned

    root = run_root(spark, "learned_production_fill")
    staged = write_table(_staged(spark, data_dir), root, build.LAYER_STAGE, "staged_wells")
    context = read_table(spark, data_dir, "context_wells")
    return write_table(learned.production_fill(staged, context), root, "learned", "production_fill")


# ---------------------------------------------------------------- releases, merged stars, recovery


def dim_locations_listed_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location dimension, its bad basins and subbasins taken from a stored list."""
    root = run_root(spark, "dim_locations_listed_bad_values")
    staged = _stored_staged(spark, data_dir, root)
    found = wells.listed_bad_values(staged, read_table(spark, data_dir, "hard_rules"))
    listed = write_table(found, root, build.LAYER_PRE, "location_bad_values")
    return write_table(wells.dim_locations_from_list(staged, listed), root, build.LAYER_STAR, "dim_locations")


def star_incremental_load(spark: SparkSession, data_dir: str, cutoff: str = changes.CUTOFF) -> DataFrame:
    """The metric store joined from a stored star that newer feed data was loaded into."""
    root = run_root(spark, "star_incremental_load")
    store = changes.store_from_merged_star(wells.land(feed(spark, data_dir)), f"{root}/star", cutoff)
    return write_table(store, root, build.LAYER_MODELED, "metric_store")


def mart_release_changes(spark: SparkSession, data_dir: str, as_of: str = changes.CUTOFF) -> DataFrame:
    """What changed in the cleansed mart since a past moment, and why."""
    root = run_root(spark, "mart_release_changes")
    manifest = read_table(spark, data_dir, "feed_files")
    releases = {"old": changes.staged_as_of(feed(spark, data_dir), manifest, as_of), "new": _staged(spark, data_dir)}
    stores = {}
    for name, rows in releases.items():
        staged = write_table(rows, root, build.LAYER_STAGE, f"staged_wells_{name}")
        stores[name] = wells.metric_store(wells.store_base(staged), wells.fit_rules(wells.build_star(staged)))
    return changes.release_changes(stores["old"], stores["new"])


def well_last_known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each well with the latest value ever delivered of every field."""
    return changes.last_known_wells(wells.land(feed(spark, data_dir)))


def unidentified_record_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines without a usable well id and the well found for them; recovered ones are staged."""
    root = run_root(spark, "unidentified_record_recovery")
    raw = wells.land(feed(spark, data_dir))
    found = write_table(integration.recover_ids(raw), root, build.LAYER_STAGE, "unidentified_lines")
    write_table(integration.stage_with_recovered(raw, found), root, build.LAYER_STAGE, "staged_wells")
    still = found.where("recovered_api10 IS NULL").select(*wells.RAW_COLUMNS)
    write_table(still, root, build.LAYER_STAGE, "dead_letter_queue")
    return found.select("file_id", "line_no", "api10", "candidates", "recovered_api10")


def two_source_production_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleansed mart of the wells of both sources, and its basin report as table and CSV."""
    root = run_root(spark, "two_source_production_build")
    rules = wells.context_rules(read_table(spark, data_dir, "context_wells"))
    partner = read_table(spark, data_dir, "partner_feed")
    mart = integration.two_source_mart(wells.land(feed(spark, data_dir)), partner, rules)
    mart = write_table(mart, root, build.LAYER_MARTS, "wells_of_two_sources")
    report = write_table(wells.sum_by_basin(mart), root, build.LAYER_REPORTS, "sum_by_basin")
    export_csv(report, f"{root}/exports/sum_by_basin", order_by=wells.sum_by_basin_order())
    return mart


def operator_basin_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each operator's share of the cleansed oil of a basin."""
    return analysis.operator_basin_share(_cleansed(spark, data_dir, run_root(spark, "operator_basin_share")))


def well_vintage_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median delivered oil per basin and spud year."""
    return analysis.vintage_decline(wells.store_base(_staged(spark, data_dir)))


def entity_production_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed volumes and well counts per operator entity; bad operator texts link nothing."""
    from wellspring.plans.rules import load_rules

    bad = load_rules(read_table(spark, data_dir, "hard_rules"), ["operator"])
    entities = analysis.operator_entities(feed(spark, data_dir), bad)
    return analysis.production_by_entity(_cleansed(spark, data_dir, run_root(spark, "entity_production_by_operator")), entities)


# ---------------------------------------------------------------- trust in sources and fillings


def fill_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill values fitted on the feed and on the context snapshot, judged by the wells' known values."""
    staged = _stored_staged(spark, data_dir, run_root(spark, "fill_rule_comparison"))
    rules = {"feed": wells.fit_rules(wells.build_star(staged)), "context": wells.context_rules(read_table(spark, data_dir, "context_wells"))}
    return fills.compare_fills(wells.store_base(staged), rules)


def source_agreement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed and partner source compared field by field on the wells that both know."""
    return integration.source_agreement(wells.land(feed(spark, data_dir)), read_table(spark, data_dir, "partner_feed"))


def consistent_location_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleansed mart with missing location fields filled together from an existing location."""
    root = run_root(spark, "consistent_location_mart")
    mart = fills.fill_locations_together(_store(spark, data_dir, root), read_table(spark, data_dir, "context_wells"))
    return write_table(mart, root, build.LAYER_MARTS, "consistent_locations")


def well_value_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered line behind every value of the cleansed mart, or why it was filled."""
    root = run_root(spark, "well_value_lineage")
    staged = write_table(wells.stage_with_position(wells.land(feed(spark, data_dir))), root, build.LAYER_STAGE, "staged_wells")
    return fills.value_lineage(staged, read_table(spark, data_dir, "feed_files"), wells.fit_rules(wells.build_star(staged)))


def basin_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basin report as it stood at every past month start."""
    root = run_root(spark, "basin_report_backfill")
    manifest = read_table(spark, data_dir, "feed_files")
    states = write_table(changes.staged_at_months(wells.land(feed(spark, data_dir)), manifest), root, build.LAYER_STAGE, "staged_at_months")
    return write_table(changes.basin_report_history(states, changes.month_starts(manifest)), root, build.LAYER_REPORTS, "sum_by_basin_history")


def source_withdrawal(spark: SparkSession, data_dir: str, source: str = "vendor_daily") -> DataFrame:
    """The metric store after a source's files were withdrawn from all stored tables and exports."""
    root = run_root(spark, "source_withdrawal")
    manifest = read_table(spark, data_dir, "feed_files")
    build.run(feed(spark, data_dir), root)
    build.withdraw_source(manifest, source, root)
    return read_layer(spark, root, build.LAYER_MODELED, "metric_store")
