"""Approximate aggregates with stated error bounds: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys: Sequence[str], column: str, alias: str, rsd: float = 0.01) -> DataFrame:
    """Per group, a HyperLogLog++ estimate of the distinct values of ``column``.

    ``rsd`` is the relative standard deviation; at 0.01 an estimate is off by more than 5%
    only at five standard deviations, and small counts are nearly exact (linear counting).
    Each group keeps a fixed-size register array, merged across partitions, so no distinct
    values are shuffled.
    """
    return df.groupBy(*[F.col(k) for k in keys]).agg(
        F.approx_count_distinct(F.col(column), rsd=rsd).cast("double").alias(alias)
    )


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: dict[str, float], accuracy: int = 10_000,
    count_as: str | None = None,
) -> DataFrame:
    """Per group, approximate quantiles of ``column`` (Greenwald-Khanna summaries).

    Each returned value's rank is within ``n / accuracy`` of the exact rank. NULLs are
    skipped.
    """
    probs = list(quantiles.values())
    aggs = []
    if count_as:
        aggs.append(F.count(F.col(column)).cast("long").alias(count_as))
    aggs.append(F.percentile_approx(F.col(column), probs, accuracy).alias("__q"))
    out = df.groupBy(*[F.col(k) for k in keys]).agg(*aggs)
    return out.select(
        *keys, *([count_as] if count_as else []),
        *[F.col("__q")[i].cast("double").alias(name) for i, name in enumerate(quantiles)],
    )


def heavy_hitters(df: DataFrame, column: str, counters: int = 1000, tracked: int = 10_000) -> DataFrame:
    """The up to ``counters`` most frequent values of ``column`` with estimated counts.

    One aggregate over the rows keeps a frequent-items sketch of ``tracked`` values per task.
    With ``N`` rows, an estimate is off by at most ``3.5 * N / tracked``, and exact while there
    are no more than three quarters as many values. Returns ``value``, ``estimate`` and ``rows``
    (``N``, NULLs included, for computing shares); NULL is never a candidate.
    """
    both = df.agg(F.call_function("approx_top_k", F.col(column), F.lit(counters), F.lit(tracked)).alias("top"), F.count(F.lit(1)).alias("rows"))
    found = both.select(F.inline("top").alias("value", "estimate"), "rows")
    return found.where(F.col("value").isNotNull()).select("value", "estimate", "rows")
