"""Star schema operators: hashed dimensions, facts keyed by the same hashes, denormalisation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.functions import surrogate_key


def build_dimension(
    df: DataFrame,
    key_name: str,
    natural_key: Sequence[str],
    attributes: Mapping[str, Column] | None = None,
    record_source: str = "",
    load_col: str = "load_ts_utc",
    assume_unique: bool = False,
) -> DataFrame:
    """One row per distinct ``natural_key`` tuple, NULL counting as a value.

    ``key_name`` is the hash of the delivered texts of the tuple, taken before any cleansing
    so that a fact hashing the same texts always meets its row. ``attributes`` maps output
    names to expressions over the natural-key columns (casts, nulling); by default the
    key columns are kept as they are. ``load_col`` becomes the earliest load among the rows
    of the tuple. Planned as one hash aggregate with map-side partial aggregation, so a
    tuple shared by a large share of the rows is combined before the shuffle. With
    ``assume_unique`` the caller vouches that no tuple repeats, and it is a projection.
    """
    if assume_unique:
        grouped = df.select(*natural_key, load_col)
    else:
        grouped = df.groupBy(*[F.col(c) for c in natural_key]).agg(F.min(load_col).alias(load_col))
    attributes = attributes or {c: F.col(c) for c in natural_key}
    return grouped.select(
        surrogate_key(*natural_key).alias(key_name),
        *[expr.alias(name) for name, expr in attributes.items()],
        F.lit(record_source).alias("record_source"),
        F.col(load_col),
    )


def build_fact(
    df: DataFrame,
    foreign_keys: Mapping[str, Sequence[str]],
    measures: Mapping[str, Column],
    record_source: str = "",
    load_col: str = "load_ts_utc",
) -> DataFrame:
    """One row per input row (the input already has one row per grain), keys recomputed.

    Each foreign key hashes the same delivered texts as its dimension, so no lookup join
    is needed to find it: the fact is a single projection over the input.
    """
    return df.select(
        *[surrogate_key(*parts).alias(name) for name, parts in foreign_keys.items()],
        *[expr.alias(name) for name, expr in measures.items()],
        F.lit(record_source).alias("record_source"),
        F.col(load_col),
    )


def denormalize(fact: DataFrame, dimensions: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Left-join ``fact`` to each dimension on its key column; no fact row is lost.

    The join strategy is left to adaptive execution: a small dimension is broadcast at
    run time from its measured size, a large one is joined by shuffle.
    """
    out = fact
    for dim, key in dimensions:
        out = out.join(dim, on=key, how="left")
    return out


def key_integrity(fact: DataFrame, dim: DataFrame, key: str, name: str) -> DataFrame:
    """One row: dimension rows, duplicated keys, fact rows and fact rows without a dimension row.

    Fact rows are counted per key before they meet the dimension, so a key that holds a large
    share of them is one row of the join.
    """
    dim_counts = dim.groupBy(key).count()
    dim_stats = dim_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("dimension_rows"),
        F.count(F.when(F.col("count") > 1, True)).cast("long").alias("duplicate_keys"),
    )
    keys = dim_counts.select(F.col(key).alias("__k"), F.lit(True).alias("__hit"))
    fact_stats = (
        fact.groupBy(key)
        .agg(F.count(F.lit(1)).alias("__n"))
        .join(keys, F.col(key) == F.col("__k"), "left")
        .agg(
            F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("fact_rows"),
            F.coalesce(F.sum(F.when(F.col("__hit").isNull(), F.col("__n"))), F.lit(0)).cast("long").alias("orphan_fact_rows"),
        )
    )
    return dim_stats.select(
        F.lit(name).alias("dimension"),
        "dimension_rows",
        "duplicate_keys",
        fact_stats.select("fact_rows").scalar().alias("fact_rows"),
        fact_stats.select("orphan_fact_rows").scalar().alias("orphan_fact_rows"),
    )
