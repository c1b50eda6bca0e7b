"""Analyst reports over the cleansed mart, approximate summaries of the raw feed, and operator
entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.functions import has_digit, safe_double
from wellspring.operators.cleansing import apply_rules
from wellspring.operators.graph import connected_components
from wellspring.operators.reports import dense_rank_desc, exact_median, exact_sum, sum_by, top_k_per_group
from wellspring.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from wellspring.plans import wells
from wellspring.session import checkpoint_root

CLEANSED_SUMS = {f"sum_{m}": f"{m}_cleansed" for m in wells.MEASURES}

# Heavy hitters: report values holding at least this share of the rows ...
HEAVY_SHARE = 0.01
# ... with counts under-estimated by at most N / (counters + 1), i.e. below 0.1% of N.
HEAVY_COUNTERS = 1000


def production_by_operator(cleansed: DataFrame) -> DataFrame:
    grouped = sum_by(
        cleansed.withColumnRenamed("operator_name_cleansed", "operator_name"), ["operator_name"], CLEANSED_SUMS, "wells"
    )
    return grouped.select("operator_name", "wells", *CLEANSED_SUMS)


def production_by_county(cleansed: DataFrame) -> DataFrame:
    renamed = cleansed.withColumnRenamed("state_cleansed", "state").withColumnRenamed("county_cleansed", "county")
    return sum_by(renamed, ["state", "county"], CLEANSED_SUMS, "wells").select("state", "county", "wells", *CLEANSED_SUMS)


def production_by_spud_year(cleansed: DataFrame) -> DataFrame:
    framed = cleansed.select(
        F.year("spuddate_cleansed").cast("int").alias("spud_year"),
        F.col("basin_cleansed").alias("basin"),
        *CLEANSED_SUMS.values(),
    )
    return sum_by(framed, ["spud_year", "basin"], CLEANSED_SUMS, "wells").select(
        "spud_year", "basin", "wells", *CLEANSED_SUMS
    )


def top_wells_per_basin(cleansed: DataFrame, k: int = 3) -> DataFrame:
    ranked = top_k_per_group(
        cleansed.withColumnRenamed("basin_cleansed", "basin"),
        ["basin"],
        [F.col("cum12moil_cleansed").desc_nulls_last(), F.col("api10").asc_nulls_last()],
        k,
        "basin_rank",
    )
    return ranked.select(
        "basin",
        F.col("basin_rank").cast("int"),
        "api10",
        F.col("operator_name_cleansed").alias("operator_name"),
        "wellname",
        "cum12moil_cleansed",
    )


def operator_ranking(cleansed: DataFrame) -> DataFrame:
    """Operators by total cleansed oil: dense rank (largest first) and share of all oil."""
    checkpoint_root(cleansed.sparkSession)
    # One row per operator, read three times below: materialised once in the checkpoint folder.
    totals = cleansed.groupBy(F.col("operator_name_cleansed").alias("operator_name")).agg(
        exact_sum(F.col("cum12moil_cleansed")).alias("total_oil")
    ).checkpoint()
    ranked = dense_rank_desc(totals, "total_oil", "oil_rank")
    grand = totals.agg(exact_sum(F.col("total_oil"))).scalar()
    return ranked.select(
        "operator_name", "total_oil", F.col("oil_rank").cast("int"), F.try_divide("total_oil", grand).alias("share")
    )


def operator_basin_share(cleansed: DataFrame) -> DataFrame:
    """Each operator's wells, oil and share of the oil of a basin (NULL operators and basins count)."""
    checkpoint_root(cleansed.sparkSession)
    # One row per basin and operator, read twice below.
    renamed = cleansed.withColumnRenamed("basin_cleansed", "basin").withColumnRenamed("operator_name_cleansed", "operator_name")
    oil = sum_by(renamed, ["basin", "operator_name"], {"total_oil": "cum12moil_cleansed"}, "wells").checkpoint()
    basins = oil.groupBy(F.col("basin").alias("__basin")).agg(exact_sum(F.col("total_oil")).alias("__oil"))
    joined = oil.join(basins, F.col("basin").eqNullSafe(F.col("__basin")))
    return joined.select("basin", "operator_name", "wells", "total_oil", F.try_divide("total_oil", "__oil").alias("basin_share"))


def vintage_decline(raw_mart: DataFrame) -> DataFrame:
    """Wells and median oil per basin and spud year, from delivered dates and volumes only."""
    known = raw_mart.where(F.col("spuddate").isNotNull() & F.col("cum12moil").isNotNull())
    dated = known.select("basin", F.year("spuddate").alias("spud_year"), "cum12moil")
    return exact_median(dated, ["basin", "spud_year"], "cum12moil", "median_oil", "wells")


def approx_wells_by_operator(raw: DataFrame) -> DataFrame:
    """Estimated distinct well ids per delivered operator text (HyperLogLog++, 1% deviation)."""
    keyed = raw.where(F.col("api10").isNotNull())
    return approx_distinct(keyed, ["operator"], "api10", "approx_wells", rsd=0.01)


def approx_oil_quantiles(staged: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of typed oil per digit-nulled basin."""
    typed = staged.select(
        F.when(~F.coalesce(has_digit("basin"), F.lit(False)), F.col("basin")).alias("basin"),
        safe_double("cum12moil").alias("oil"),
    ).where(F.col("oil").isNotNull())
    return approx_quantiles(typed, ["basin"], "oil", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, count_as="wells")


def heavy_operators(raw: DataFrame, share: float = HEAVY_SHARE, counters: int = HEAVY_COUNTERS) -> DataFrame:
    """Operators holding at least ``share`` of all feed rows, with approximate row counts.

    Estimates are at most ``N / (counters + 1)`` low, so every operator at or above the
    share is reported by keeping estimates at or above ``share * N - N / (counters + 1)``;
    none reported is below that line by more than the same error.
    """
    hitters = heavy_hitters(raw, "operator", counters)
    slack = F.col("rows") / F.lit(counters + 1)
    keep = F.col("estimate") >= F.col("rows") * F.lit(share) - slack
    return hitters.where(keep).select(
        F.col("value").alias("operator"),
        F.col("estimate").cast("double").alias("approx_rows"),
        (F.col("estimate") / F.col("rows")).alias("share"),
    )


def is_placeholder_id(col: str) -> F.Column:
    """Ids made only of the character 0 stand for "unknown well" and link nothing."""
    # \z, not $: a trailing line feed must not pass for the end of the text.
    return F.col(col).rlike(r"^0+\z")


def operator_entities(raw: DataFrame, bad: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Operator spelling variants grouped into entities through the wells they share.

    Two operator texts are linked when they occur on rows with the same well id. Instead of
    pairing every text of a well with every other, each text is linked to the smallest text
    of the well (a star per well, same components, edges linear in the texts), and the
    components are found by iterated star contraction. Texts that one of the rules ``bad`` marks
    (see :func:`wellspring.plans.rules.load_rules`) link nothing.
    """
    linking = apply_rules(raw.select("api10", "operator"), bad, ["operator"]) if bad else raw
    pairs = (
        linking.where(F.col("operator").isNotNull() & F.col("api10").isNotNull() & ~is_placeholder_id("api10"))
        .select("api10", "operator")
        .distinct()
    )
    hub = pairs.groupBy("api10").agg(F.min("operator").alias("hub"))
    edges = pairs.join(hub, "api10").select(F.col("operator").alias("src"), F.col("hub").alias("dst"))
    nodes = raw.where(F.col("operator").isNotNull()).select(F.col("operator").alias("node")).distinct()
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("operator"), F.col("component").alias("entity"), "component_size"
    )


def production_by_entity(cleansed: DataFrame, entities: DataFrame) -> DataFrame:
    """Cleansed volumes and well counts per operator entity, so that variants of a name count together."""
    per_name = production_by_operator(cleansed)
    joined = per_name.join(entities.select("operator", "entity"), F.col("operator_name") == F.col("operator"), "left")
    return joined.groupBy(F.coalesce("entity", "operator_name").alias("entity")).agg(
        F.count("operator_name").alias("operator_names"),
        F.sum("wells").alias("wells"),
        *[exact_sum(F.col(c)).alias(c) for c in CLEANSED_SUMS],
    )
