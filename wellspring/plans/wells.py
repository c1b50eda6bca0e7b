"""The oil and gas well production pipeline: staged records, star schema, fill rules,
metric store, marts and reports.

Only this module (and the well-specific checks built on it) knows the well feed's column
names; every step is a generic operator applied to them. All functions are lazy: they take
and return DataFrames, and writing is left to the caller (see :mod:`wellspring.plans.build`).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.functions import safe_date, safe_double, surrogate_key
from wellspring.operators.cleansing import active_rules, bad_values, null_listed, null_matching
from wellspring.operators.imputation import (
    combine_rules,
    impute,
    mean_date,
    most_common_values,
    rounded_means,
    rule_values,
)
from wellspring.operators.reports import sum_by, top_k
from wellspring.operators.staging import conform, keep_first, split_required
from wellspring.operators.star import build_dimension, build_fact, denormalize

# The 13 source fields of the well feed, in delivered order.
SOURCE_COLUMNS = [
    "api10", "direction", "wellname", "welltype", "operator", "basin", "subbasin",
    "state", "county", "spuddate", "cum12moil", "cum12mgas", "cum12mwater",
]
# The 12 fields that form a well record's payload: every source field but the id.
PAYLOAD_COLUMNS = SOURCE_COLUMNS[1:]
# Columns the landing adds to each delivered line.
LANDING_COLUMNS = ["load_ts_utc", "file_id", "line_no"]
RAW_COLUMNS = SOURCE_COLUMNS + LANDING_COLUMNS
MEASURES = ["cum12moil", "cum12mgas", "cum12mwater"]
LOCATION_COLUMNS = ["basin", "subbasin", "state", "county"]
WELL_COLUMNS = ["api10", "direction", "wellname", "welltype", "spuddate"]

# Order that decides which delivered record of a well is the latest.
LATEST_ORDER = ["load_ts_utc", "file_id", "line_no"]

# Hard rule of the location columns: a basin or subbasin containing a digit is a typo.
DIGIT_RULE = "[0-9]"

# Source label stamped on every star-schema row built from the well feed.
FEED_RECORD_SOURCE = "well_feed"

# Fill rules: the metric-store column each one fills, in rule-table order.
FILL_RULES = {
    "basin": "basin_mostcommon",
    "subbasin": "subbasin_mostcommon",
    "state": "state_mostcommon",
    "county": "county_mostcommon",
    "operator_name": "operator_name_mostcommon",
    "direction": "direction_mostcommon",
    "welltype": "welltype_mostcommon",
    "cum12moil": "cum12moil_avg",
    "cum12mgas": "cum12mgas_avg",
    "cum12mwater": "cum12mwater_avg",
    "spuddate": "spuddate_avg",
}
MODE_COLUMNS = list(FILL_RULES)[:7]

# Metric-store columns before imputation, in published order.
STORE_BASE_COLUMNS = [
    "api10", "direction", "wellname", "welltype", "spuddate", "operator_name",
    "basin", "subbasin", "state", "county", "cum12moil", "cum12mgas", "cum12mwater",
]


# The all mart / metric store column order.
STORE_COLUMNS = [
    "api10", "direction", "direction_cleansed", "wellname", "welltype", "welltype_cleansed",
    "spuddate", "spuddate_cleansed", "operator_name", "operator_name_cleansed",
    "basin", "basin_cleansed", "subbasin", "subbasin_cleansed", "state", "state_cleansed",
    "county", "county_cleansed", "cum12moil", "cum12moil_cleansed", "cum12mgas", "cum12mgas_cleansed",
    "cum12mwater", "cum12mwater_cleansed", "production_load_ts",
]
RAW_MART_COLUMNS = [
    "api10", "direction", "wellname", "welltype", "spuddate", "operator_name", "basin", "subbasin",
    "state", "county", "cum12moil", "cum12mgas", "cum12mwater", "production_load_ts",
]
CLEANSED_MART_COLUMNS = [
    "api10", "direction_cleansed", "wellname", "welltype_cleansed", "spuddate_cleansed",
    "operator_name_cleansed", "basin_cleansed", "subbasin_cleansed", "state_cleansed",
    "county_cleansed", "cum12moil_cleansed", "cum12mgas_cleansed", "cum12mwater_cleansed",
    "production_load_ts",
]


class Star(NamedTuple):
    wells: DataFrame
    operators: DataFrame
    locations: DataFrame
    fact: DataFrame


# ---------------------------------------------------------------- landing and staging


def land(feed: DataFrame) -> DataFrame:
    """The raw table: every delivered line with its source fields as text, unchanged."""
    return conform(feed, RAW_COLUMNS)


def dead_letters(raw: DataFrame) -> DataFrame:
    """Rows without a well id, unchanged and not deduplicated, 13 source columns."""
    return conform(split_required(raw, ["api10"]).rejected, SOURCE_COLUMNS)


def record_hashes(raw: DataFrame) -> DataFrame:
    """Business-key hash and payload hash of every delivered line."""
    return raw.select(
        "file_id",
        "line_no",
        surrogate_key("api10").alias("api10_hkey"),
        surrogate_key(*PAYLOAD_COLUMNS).alias("hash_diff"),
    )


def latest_order() -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in LATEST_ORDER]


def staged_hashes() -> dict[str, Column]:
    """The key hash and the payload hash of a staged record, computed from its source fields."""
    return {"api10_hkey": surrogate_key("api10"), "hash_diff": surrogate_key(*PAYLOAD_COLUMNS)}


def stage_with_position(raw: DataFrame, assume_unique: bool = False) -> DataFrame:
    """The staged records plus the ``file_id`` and ``line_no`` of the delivered line kept."""
    keyed = split_required(raw, ["api10"]).accepted
    latest = keyed if assume_unique else keep_first(keyed, ["api10"], latest_order())
    return latest.select(
        *[value.alias(name) for name, value in staged_hashes().items()],
        *SOURCE_COLUMNS,
        "load_ts_utc",
        "file_id",
        "line_no",
    )


def stage(raw: DataFrame, assume_unique: bool = False) -> DataFrame:
    """The latest delivered record of each well id, with key hash and payload hash.

    Ids are compared as exact text. Latest means the greatest load time, then file, then
    line; identical copies of a line are interchangeable. With ``assume_unique`` the caller
    vouches that no well id repeats, and it is a projection.
    """
    return stage_with_position(raw, assume_unique).drop("file_id", "line_no")


STAGED_COLUMNS = ["api10_hkey", "hash_diff", *SOURCE_COLUMNS, "load_ts_utc"]


# ---------------------------------------------------------------- pre-processing rules


def basin_bad_values(staged: DataFrame) -> DataFrame:
    return bad_values(staged, "basin", DIGIT_RULE, "basin_bad_values")


def subbasin_bad_values(staged: DataFrame) -> DataFrame:
    return bad_values(staged, "subbasin", DIGIT_RULE, "subbasin_bad_values")


# ---------------------------------------------------------------- star schema


def dim_wells(staged: DataFrame) -> DataFrame:
    attributes = {
        "api10": F.col("api10"),
        "direction": F.col("direction"),
        "wellname": F.col("wellname"),
        "welltype": F.col("welltype"),
        "spuddate": safe_date("spuddate"),
    }
    # Staged wells are unique by api10, which is part of the well key: no aggregation needed.
    return build_dimension(staged, "well_keyhash", WELL_COLUMNS, attributes, FEED_RECORD_SOURCE, assume_unique=True)


def dim_operators(staged: DataFrame) -> DataFrame:
    return build_dimension(
        staged, "operator_keyhash", ["operator"], {"operator_name": F.col("operator")}, FEED_RECORD_SOURCE
    )


def dim_locations(staged: DataFrame) -> DataFrame:
    attributes = {
        "basin": null_matching("basin", DIGIT_RULE),
        "subbasin": null_matching("subbasin", DIGIT_RULE),
        "state": F.col("state"),
        "county": F.col("county"),
    }
    return build_dimension(staged, "location_keyhash", LOCATION_COLUMNS, attributes, FEED_RECORD_SOURCE)


def listed_bad_values(staged: DataFrame, rules: DataFrame) -> DataFrame:
    """The list of bad basins and subbasins: ``column_name`` and ``bad_value``, each pair once.

    It starts with the values that contain a digit and the exact values of active rules; more can be
    added to the stored list by hand.
    """
    places = ["basin", "subbasin"]
    found = [bad_values(staged, c, DIGIT_RULE, "bad_value").select(F.lit(c).alias("column_name"), "bad_value") for c in places]
    exact = active_rules(rules, places).where(F.col("kind") == "value")
    named = exact.select(F.col("column").alias("column_name"), F.col("rule_text").alias("bad_value"))
    return found[0].unionByName(found[1]).unionByName(named).distinct()


def dim_locations_from_list(staged: DataFrame, listed: DataFrame) -> DataFrame:
    """The location dimension with the basins and subbasins of a bad-value list nulled."""
    out = build_dimension(staged, "location_keyhash", LOCATION_COLUMNS, record_source=FEED_RECORD_SOURCE)
    for column in ("basin", "subbasin"):
        out = null_listed(out, column, listed.where(F.col("column_name") == column).select("bad_value"))
    return out


def fact_production(staged: DataFrame) -> DataFrame:
    return build_fact(
        staged,
        {"well_keyhash": WELL_COLUMNS, "operator_keyhash": ["operator"], "location_keyhash": LOCATION_COLUMNS},
        {m: safe_double(m) for m in MEASURES},
        FEED_RECORD_SOURCE,
    )


def build_star(staged: DataFrame) -> Star:
    return Star(dim_wells(staged), dim_operators(staged), dim_locations(staged), fact_production(staged))


# ---------------------------------------------------------------- fill rules


def mode_rules(star: Star, count_nulls: bool = True) -> DataFrame:
    """The seven most-common values in one row, each counted over its dimension's rows."""
    return most_common_values(
        [
            (star.locations, {f"{c}_mostcommon": c for c in LOCATION_COLUMNS}),
            (star.operators, {"operator_name_mostcommon": "operator_name"}),
            (star.wells, {"direction_mostcommon": "direction", "welltype_mostcommon": "welltype"}),
        ],
        count_nulls=count_nulls,
    )


def mean_rules(fact: DataFrame, wells: DataFrame) -> list[DataFrame]:
    return [
        rounded_means(fact, {f"{m}_avg": m for m in MEASURES}),
        mean_date(wells, "spuddate", "spuddate_avg"),
    ]


def fit_rules(star: Star) -> DataFrame:
    """The eleven fill values in one row: seven modes, three rounded means, one mean date."""
    return combine_rules([mode_rules(star), *mean_rules(star.fact, star.wells)])


def context_rules(context: DataFrame) -> DataFrame:
    """The eleven fill values fitted on a cleansed snapshot with one row per well."""
    modes = most_common_values([(context, {f"{c}_mostcommon": c for c in MODE_COLUMNS})])
    return combine_rules([modes, *mean_rules(context, context)])


# ---------------------------------------------------------------- metric store and marts


def store_base(staged: DataFrame, *more: str) -> DataFrame:
    """The metric store's base columns as one projection of the staged wells, and ``more`` of their columns.

    Equal to :func:`denormalized` over the star built from the same staged table: every
    dimension row is derived from staged rows and keyed by the hash of their delivered
    values, so each fact row's dimension rows carry exactly the values of its own staged row.
    Computing them in place avoids aggregating the dimensions and joining them back (two
    shuffles of the largest tables) without changing a value.
    """
    return staged.select(
        "api10", "direction", "wellname", "welltype",
        safe_date("spuddate").alias("spuddate"),
        F.col("operator").alias("operator_name"),
        null_matching("basin", DIGIT_RULE).alias("basin"),
        null_matching("subbasin", DIGIT_RULE).alias("subbasin"),
        "state", "county",
        *[safe_double(m).alias(m) for m in MEASURES],
        F.col("load_ts_utc").alias("production_load_ts"),
        *more,
    )


def denormalized(star: Star) -> DataFrame:
    """The star joined into one row per fact row, with the metric store's base columns.

    Use this when the dimensions come from elsewhere than the fact's own staged table (for
    example merged, long-lived dimensions); for a star built from one staged table,
    :func:`store_base` gives the same rows without the joins.
    """
    wells = star.wells.select("well_keyhash", "api10", "direction", "wellname", "welltype", "spuddate")
    ops = star.operators.select("operator_keyhash", "operator_name")
    locs = star.locations.select("location_keyhash", *LOCATION_COLUMNS)
    fact = star.fact.select(
        "well_keyhash", "operator_keyhash", "location_keyhash", *MEASURES,
        F.col("load_ts_utc").alias("production_load_ts"),
    )
    # The wells come last: by then the keys of the smaller dimensions need not move any more.
    joined = denormalize(fact, [(ops, "operator_keyhash"), (locs, "location_keyhash"), (wells, "well_keyhash")])
    return joined.select(*STORE_BASE_COLUMNS, "production_load_ts")


def fills_from(rules: DataFrame, overrides: dict[str, Column] | None = None) -> dict[str, Column]:
    """The fill expression of each fillable column: its rule's value, or an override."""
    values = rule_values(rules)
    fills = {column: values[rule] for column, rule in FILL_RULES.items()}
    fills.update(overrides or {})
    return fills


def metric_store(base: DataFrame, rules: DataFrame, overrides: dict[str, Column] | None = None) -> DataFrame:
    """Each fillable column followed by its filled twin, in published column order.

    ``rules`` is the one-row fill-rules table; ``overrides`` maps columns to fill values
    that replace the fitted ones.
    """
    filled = impute(base, fills_from(rules, overrides))
    return filled.select(*STORE_COLUMNS)


def mart(store: DataFrame, kind: str) -> DataFrame:
    """Projections of the metric store: ``all``, ``raw`` (originals) or ``cleansed``."""
    columns = {"all": STORE_COLUMNS, "raw": RAW_MART_COLUMNS, "cleansed": CLEANSED_MART_COLUMNS}[kind]
    return store.select(*columns)


# ---------------------------------------------------------------- reports


def sum_by_basin(cleansed: DataFrame) -> DataFrame:
    """Total cleansed volumes per cleansed basin (see :func:`sum_by_basin_order` for the report order)."""
    return sum_by(
        cleansed.withColumnRenamed("basin_cleansed", "basin"),
        ["basin"],
        {f"sum_{m}": f"{m}_cleansed" for m in MEASURES},
    )


def sum_by_basin_order() -> list[Column]:
    """Report order: oil, gas, water descending, then basin."""
    return [
        F.col("sum_cum12moil").desc_nulls_last(),
        F.col("sum_cum12mgas").desc_nulls_last(),
        F.col("sum_cum12mwater").desc_nulls_last(),
        F.col("basin").asc_nulls_last(),
    ]


def top_wells(cleansed: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` wells with the most cleansed oil, ties by id; no well-type filter."""
    ranked = top_k(cleansed, top_wells_order(), k)
    return ranked.select(
        "api10",
        F.col("operator_name_cleansed").alias("operator_name"),
        "wellname",
        F.col("state_cleansed").alias("state"),
        F.col("county_cleansed").alias("county"),
        "cum12moil_cleansed",
    )


def top_wells_order() -> list[Column]:
    """Ranking order: cleansed oil descending (NULL last), then well id."""
    return [F.col("cum12moil_cleansed").desc_nulls_last(), F.col("api10").asc_nulls_last()]
