"""Every job with a SQL statement of its result gives the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, run_duckdb
from wellspring import jobs
from wellspring.plans import analysis_sql, changes_sql, fills_sql, integration_sql, quality_sql, wells_sql

CASES = {
    "feed_raw_landing": (jobs.feed_raw_landing, wells_sql.RAW_LANDING_SQL),
    "dead_letter_queue": (jobs.dead_letter_queue, wells_sql.DEAD_LETTERS_SQL),
    "csv_export": (jobs.csv_export, wells_sql.CSV_EXPORT_SQL),
    "staged_wells": (jobs.staged_wells, wells_sql.STAGED_WELLS_SQL),
    "record_hashes": (jobs.record_hashes, wells_sql.RECORD_HASHES_SQL),
    "typed_feed": (jobs.typed_feed, wells_sql.TYPED_FEED_SQL),
    "named_source_scan": (jobs.named_source_scan, wells_sql.VENDOR_DAILY_SCAN_SQL),
    "layer_table_write": (jobs.layer_table_write, wells_sql.STAGED_WELLS_SQL),
    "basin_bad_values": (jobs.basin_bad_values, wells_sql.BASIN_BAD_VALUES_SQL),
    "subbasin_bad_values": (jobs.subbasin_bad_values, wells_sql.SUBBASIN_BAD_VALUES_SQL),
    "dim_wells": (jobs.dim_wells, wells_sql.DIM_WELLS_SQL),
    "dim_operators": (jobs.dim_operators, wells_sql.DIM_OPERATORS_SQL),
    "dim_locations": (jobs.dim_locations, wells_sql.DIM_LOCATIONS_SQL),
    "fact_production": (jobs.fact_production, wells_sql.FACT_PRODUCTION_SQL),
    "fill_rules": (jobs.fill_rules, wells_sql.FILL_RULES_SQL),
    "modes_skip_null": (jobs.modes_skip_null, wells_sql.MODES_SKIP_NULL_SQL),
    "well_weighted_modes": (jobs.well_weighted_modes, wells_sql.WELL_WEIGHTED_MODES_SQL),
    "context_fill_rules": (jobs.context_fill_rules, wells_sql.CONTEXT_FILL_RULES_SQL),
    "metric_store": (jobs.metric_store, wells_sql.METRIC_STORE_SQL),
    "metric_store_context_filled": (jobs.metric_store_context_filled, wells_sql.METRIC_STORE_CONTEXT_FILLED_SQL),
    "impute_with_overrides": (jobs.impute_with_overrides, wells_sql.METRIC_STORE_WITH_OVERRIDES_SQL),
    "mart_all_export": (jobs.mart_all_export, wells_sql.METRIC_STORE_SQL),
    "well_production_build": (jobs.well_production_build, wells_sql.METRIC_STORE_SQL),
    "mart_raw": (jobs.mart_raw, wells_sql.MART_RAW_SQL),
    "mart_cleansed": (jobs.mart_cleansed, wells_sql.MART_CLEANSED_SQL),
    "sum_by_basin_report": (jobs.sum_by_basin_report, wells_sql.SUM_BY_BASIN_SQL),
    "top_wells_report": (jobs.top_wells_report, wells_sql.TOP_WELLS_SQL),
    "production_by_operator": (jobs.production_by_operator, analysis_sql.PRODUCTION_BY_OPERATOR_SQL),
    "production_by_county": (jobs.production_by_county, analysis_sql.PRODUCTION_BY_COUNTY_SQL),
    "production_by_spud_year": (jobs.production_by_spud_year, analysis_sql.PRODUCTION_BY_SPUD_YEAR_SQL),
    "top_wells_per_basin": (jobs.top_wells_per_basin, analysis_sql.TOP_WELLS_PER_BASIN_SQL),
    "operator_production_ranking": (jobs.operator_production_ranking, analysis_sql.OPERATOR_RANKING_SQL),
    "feed_validation": (jobs.feed_validation, quality_sql.FEED_VALIDATION_SQL),
    "feed_reconciliation": (jobs.feed_reconciliation, quality_sql.FEED_RECONCILIATION_SQL),
    "cast_failure_report": (jobs.cast_failure_report, quality_sql.CAST_FAILURE_SQL),
    "column_profile": (jobs.column_profile, quality_sql.COLUMN_PROFILE_SQL),
    "star_integrity_check": (jobs.star_integrity_check, quality_sql.STAR_INTEGRITY_SQL),
    "duplicate_record_report": (jobs.duplicate_record_report, quality_sql.DUPLICATE_RECORDS_SQL),
    "conflicting_records_same_load": (jobs.conflicting_records_same_load, quality_sql.CONFLICTING_RECORDS_SQL),
    "file_manifest_check": (jobs.file_manifest_check, quality_sql.FILE_MANIFEST_SQL),
    "late_file_report": (jobs.late_file_report, quality_sql.LATE_FILES_SQL),
    "future_spud_dates": (jobs.future_spud_dates, quality_sql.FUTURE_SPUD_DATES_SQL),
    "imputation_audit": (jobs.imputation_audit, quality_sql.IMPUTATION_AUDIT_SQL),
    "apply_hard_rules": (jobs.apply_hard_rules, quality_sql.APPLY_HARD_RULES_SQL),
    "well_change_log": (jobs.well_change_log, changes_sql.CHANGE_LOG_SQL),
    "well_payload_history": (jobs.well_payload_history, changes_sql.PAYLOAD_HISTORY_SQL),
    "staged_wells_as_of": (jobs.staged_wells_as_of, changes_sql.STAGED_AS_OF_SQL),
    "staged_wells_upsert": (jobs.staged_wells_upsert, wells_sql.STAGED_WELLS_SQL),
    "dimension_merge_new_keys": (jobs.dimension_merge_new_keys, changes_sql.OPERATORS_MERGED_SQL),
    "raw_history_append": (jobs.raw_history_append, changes_sql.RAW_HISTORY_SQL),
    "partner_feed_conform": (jobs.partner_feed_conform, integration_sql.PARTNER_CONFORM_SQL),
    "api10_canonical": (jobs.api10_canonical, integration_sql.API10_CANONICAL_SQL),
    "conformed_wells_two_sources": (jobs.conformed_wells_two_sources, integration_sql.CONFORMED_WELLS_SQL),
    "dim_locations_listed_bad_values": (jobs.dim_locations_listed_bad_values, wells_sql.LISTED_LOCATIONS_SQL),
    "star_incremental_load": (jobs.star_incremental_load, changes_sql.MERGED_STAR_STORE_SQL),
    "mart_release_changes": (jobs.mart_release_changes, changes_sql.RELEASE_CHANGES_SQL),
    "well_last_known_values": (jobs.well_last_known_values, changes_sql.LAST_KNOWN_SQL),
    "unidentified_record_recovery": (jobs.unidentified_record_recovery, integration_sql.RECOVERED_IDS_SQL),
    "two_source_production_build": (jobs.two_source_production_build, integration_sql.TWO_SOURCE_MART_SQL),
    "operator_basin_share": (jobs.operator_basin_share, analysis_sql.OPERATOR_BASIN_SHARE_SQL),
    "well_vintage_decline": (jobs.well_vintage_decline, analysis_sql.VINTAGE_DECLINE_SQL),
    "fill_rule_comparison": (jobs.fill_rule_comparison, fills_sql.FILL_COMPARISON_SQL),
    "source_agreement_report": (jobs.source_agreement_report, fills_sql.SOURCE_AGREEMENT_SQL),
    "consistent_location_mart": (jobs.consistent_location_mart, fills_sql.CONSISTENT_LOCATIONS_SQL),
    "well_value_lineage": (jobs.well_value_lineage, fills_sql.VALUE_LINEAGE_SQL),
    "source_withdrawal": (jobs.source_withdrawal, fills_sql.WITHDRAWN_SOURCE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    where = data_dir(folder)
    assert_same_rows(job(spark, where), run_duckdb(sql, where))
