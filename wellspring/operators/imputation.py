"""Post-processing (business) rules: fit fill values from statistics, fill side by side.

A fitted rule set is a one-row DataFrame, one column per fill value. It is computed once
and its single row is read back (:func:`rule_values`); ``impute`` then inlines the values as
typed literals, so filling is one projection over the table, with no join, no subquery per
row batch and nothing of the table itself passing through the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.operators.reports import exact_parts
from wellspring.operators.staging import keep_first


def most_common(df: DataFrame, column: str, alias: str | None = None, count_nulls: bool = True) -> DataFrame:
    """One row, one column: the value of ``column`` held by the most rows of ``df``.

    NULL is a candidate (it may win, giving NULL) unless ``count_nulls`` is false. Ties go to
    the highest count, then the smallest value in code point order, NULL last. The counts are
    a hash aggregate with map-side combining; the winner is a top-1 taken per partition
    before one final merge, so no step needs the whole table in one task.
    """
    src = df.select(F.col(column).alias("__v"))
    if not count_nulls:
        src = src.where(F.col("__v").isNotNull())
    counts = src.groupBy("__v").agg(F.count(F.lit(1)).alias("__n"))
    top = counts.orderBy(F.col("__n").desc(), F.col("__v").asc_nulls_last()).limit(1)
    return top.select(F.col("__v").alias(alias or f"{column}_mostcommon"))


def most_common_values(
    sources: Sequence[tuple[DataFrame, Mapping[str, str]]], count_nulls: bool = True
) -> DataFrame:
    """One row with several most-common values, all counted in one plan.

    ``sources`` pairs a table with a mapping of output names to its text columns; each output
    is the value held by the most rows of its table, with :func:`most_common`'s rules (NULL a
    candidate unless ``count_nulls`` is false; ties to the smallest value, NULL last). Every
    table is unpivoted into (name, value) rows, counted with map-side combining, and the top
    value per name is taken with a group limit before and after the shuffle; a pivot then
    turns the winners into one row, outputs in the given order.
    """
    names: list[str] = []
    long = None
    for df, columns in sources:
        names += list(columns)
        part = df.select(*[F.col(c).cast("string").alias(n) for n, c in columns.items()]).unpivot(
            [], list(columns), "__name", "__v"
        )
        long = part if long is None else long.unionByName(part)
    if not count_nulls:
        long = long.where(F.col("__v").isNotNull())
    counts = long.groupBy("__name", "__v").agg(F.count(F.lit(1)).alias("__n"))
    top = keep_first(counts, ["__name"], [F.col("__n").desc(), F.col("__v").asc_nulls_last()])
    wide = top.groupBy().pivot("__name", names).agg(F.first("__v"))
    return wide.select(*names)


def rounded_means(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """One row: the mean of each non-NULL column value as a whole number, halves away from zero.

    ``columns`` maps output names to input columns. Zeros and negatives count; a column
    without values, or with a mean beyond 38 digits, gives NULL. All means come from one pass over
    ``df``. Sum and division are exact, so a mean at a half doesn't depend on the order of rows.
    """
    sums = df.agg(*[c for name, src in columns.items() for c in _mean_parts(F.col(f"`{src}`").cast("double"), name)])
    return sums.select(*[_rounded_mean(name).alias(name) for name in columns])


def _mean_parts(c: Column, name: str) -> list[Column]:
    """Count, exact sum of digits down to the ninth decimal, exact sum of the finer ones, sum of huge values."""
    main, rest = exact_parts(c)
    fine = F.when(F.abs(c) < 1e18, rest).cast("decimal(38,27)")
    huge = F.when(F.abs(c) >= 1e18, c)
    parts = {"count": F.count(c), "main": F.sum(main), "fine": F.sum(fine), "huge": F.sum(huge)}
    return [value.alias(f"{name} {part}") for part, value in parts.items()]


def _rounded_mean(name: str) -> Column:
    """Whole quotient plus one away from zero if the remainder is half the count or more."""
    return F.expr(
        """CASE WHEN `{0} huge` IS NOT NULL
                THEN try_cast((`{0} huge` + `{0} main` + coalesce(`{0} fine`, 0)) / `{0} count` AS decimal(38,0))
                WHEN `{0} count` > 0 THEN cast(`{0} main` div `{0} count` AS decimal(38,0)) + CASE
                    WHEN 2 * (`{0} main` % `{0} count`) + 2 * `{0} fine` >= `{0} count` THEN 1
                    WHEN 2 * (`{0} main` % `{0} count`) + 2 * `{0} fine` <= -`{0} count` THEN -1
                    ELSE 0 END END""".format(name)
    ).cast("decimal(38,0)")


def mean_date(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """One row: the mean of the non-NULL dates as day numbers since 1970-01-01, rounded down."""
    day = F.floor(F.avg(F.unix_date(F.col(column)))).cast("int")
    return df.agg(F.date_from_unix_date(day).alias(alias or f"{column}_avg"))


def combine_rules(rules: Sequence[DataFrame]) -> DataFrame:
    """Gather one-row rule tables into a single one-row table, columns in the given order.

    Each rule becomes a scalar subquery of a one-row relation; an empty rule gives NULL.
    """
    spark = rules[0].sparkSession
    cols: list[Column] = []
    for rule in rules:
        for name in rule.columns:
            cols.append(rule.select(F.col(f"`{name}`")).scalar().alias(name))
    return spark.range(1).select(*cols)


def rule_values(rules: DataFrame) -> dict[str, Column]:
    """The fill values of a one-row rules table as typed literal columns, keyed by rule name.

    Reads exactly one row (the table is one row by construction), so the driver receives a
    handful of values, never table data. An empty rules table gives NULL fills.
    """
    row = rules.limit(1).collect()
    values = row[0].asDict() if row else {}
    return {
        field.name: F.lit(values.get(field.name)).cast(field.dataType) for field in rules.schema.fields
    }


def impute(
    df: DataFrame,
    fills: Mapping[str, Column],
    suffix: str = "_cleansed",
) -> DataFrame:
    """Add ``<col><suffix>`` right after each column of ``fills``: the value, or its fill.

    ``fills`` maps a column to the expression of its fill value (usually a literal from
    :func:`rule_values`). Present values are never changed, and columns are filled
    independently.
    """
    out: list[Column] = []
    for name in df.columns:
        c = F.col(f"`{name}`")
        out.append(c)
        if name in fills:
            dtype = df.schema[name].dataType
            out.append(F.coalesce(c, fills[name].cast(dtype)).alias(f"{name}{suffix}"))
    return df.select(*out)
