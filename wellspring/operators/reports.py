"""Report operators: grouped sums, top-k overall and per group, dense ranking."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspring.session import checkpoint_root


def sum_by(df: DataFrame, keys: Sequence[str], measures: Mapping[str, str], count_as: str | None = None) -> DataFrame:
    """Per distinct key tuple (NULL a value), sums of ``measures`` (output name to column).

    NULLs are skipped; a group with no values sums to NULL. With ``count_as``, the group's
    row count is added under that name. One hash aggregate with map-side partial sums.
    Doubles are summed as decimals, so a total does not depend on how rows are partitioned.
    """
    aggs: list[Column] = []
    if count_as:
        aggs.append(F.count(F.lit(1)).cast("long").alias(count_as))
    aggs += [exact_sum(F.col(src)).alias(name) for name, src in measures.items()]
    return df.groupBy(*[F.col(k) for k in keys]).agg(*aggs)


def exact_sum(c: Column) -> Column:
    """Sum of a double column over the whole range of doubles.

    The part of each value down to nine decimals is summed exactly, so a total doesn't depend on
    row order. What is finer, and values from 1e18 on, are added as doubles.
    """
    main, rest = exact_parts(c)
    return F.sum(main).cast("double") + F.sum(rest)


def exact_parts(c: Column) -> tuple[Column, Column]:
    """A double as a decimal that sums exactly and the double that is left of it."""
    main = F.when(F.abs(c) < 1e18, c).otherwise(F.when(c.isNotNull(), 0.0)).cast("decimal(28,9)")
    return main, c - main.cast("double")


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a per-partition top-k plus one merge."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k without shared ranks.

    ``row_number() <= k`` lets Spark cut every group to ``k`` rows on the map side before the
    shuffle, so a group holding a large share of the rows costs no more than any other.
    """
    w = Window.partitionBy(*[F.col(c) for c in keys]).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def dense_rank_desc(df: DataFrame, value: str, rank_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: dense rank of ``value`` descending (1 = largest), NULL values last.

    A dense rank needs a global order, but sorting all rows in one task does not scale.
    The distinct values are range-partitioned in descending order, numbered within each
    partition, and shifted by the number of values in earlier partitions (one small row per
    partition); the ranks are then joined back to the rows.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    values = df.select(F.col(value).alias("__v")).where(F.col("__v").isNotNull()).distinct()
    ordered = values.repartitionByRange(n, F.col("__v").desc()).withColumn("__p", F.spark_partition_id())
    # Materialised once: the numbering and the partition sizes must come from the same
    # partitioning even if a lost executor forces a stage to be recomputed.
    local = ordered.withColumn(
        "__i", F.row_number().over(Window.partitionBy("__p").orderBy(F.col("__v").desc()))
    ).checkpoint()
    sizes = local.groupBy("__p").agg(F.max("__i").alias("__n"))
    before = Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded table, safe to broadcast.
    offsets = sizes.select("__p", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    ranked = local.join(F.broadcast(offsets), "__p").select(
        "__v", (F.col("__off") + F.col("__i")).cast("int").alias(rank_col)
    )
    out = df.join(ranked, F.col(value) == F.col("__v"), "left").drop("__v")
    last = values.agg(F.count(F.lit(1))).scalar() + F.lit(1)
    return out.withColumn(
        rank_col, F.when(F.col(value).isNull(), last.cast("int")).otherwise(F.col(rank_col))
    )


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str, count_as: str, margin: float = 0.005) -> DataFrame:
    """Per distinct key tuple (NULL a value) the row count and the exact median of ``value``.

    ``value`` must not be NULL. An approximate quantile sketch with a guaranteed rank error far
    below ``margin`` first brackets each group's middle; only values inside the bracket, about a
    hundredth of a group, are then put in order. For an even count the median is the mean of the two
    middle values.
    """
    around = F.percentile_approx(value, [0.5 - margin, 0.5 + margin], 10_000)
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"), around.alias("__around"))
    groups = groups.select(*[F.col(k).alias(f"__{k}") for k in keys], "__n", "__around")
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    v, low, high = F.col(value), F.col("__around")[0], F.col("__around")[1]
    # All values below the bracket count as one, so that ranks inside it are known.
    near = (
        df.join(groups, same)
        .where(v <= high)
        .groupBy(*keys, "__n", F.when(v >= low, v).alias("__v"))
        .agg(F.count(F.lit(1)).alias("__rows"))
    )
    up_to = F.sum("__rows").over(Window.partitionBy(*keys).orderBy(F.col("__v").asc_nulls_first()))
    ranked = near.withColumn("__last", up_to)
    first, n = F.col("__last") - F.col("__rows") + 1, F.col("__n")

    def at(rank: Column) -> Column:
        return F.max(F.when((first <= rank) & (rank <= F.col("__last")), F.col("__v")))

    middle = (at(F.floor((n + 1) / 2)) + at(F.floor(n / 2) + 1)) / 2
    return ranked.groupBy(*keys, "__n").agg(middle.alias(name)).select(*keys, F.col("__n").cast("long").alias(count_as), name)
