"""Pre-processing (hard) rules: list bad values and null them while keeping every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.functions._util import as_col


def bad_values(df: DataFrame, column: str, pattern: str, alias: str | None = None) -> DataFrame:
    """One row per input row whose ``column`` matches ``pattern`` anywhere (unanchored).

    The value is listed as delivered, so a shared value appears once per row; NULL never
    matches.
    """
    return df.where(F.col(column).rlike(pattern)).select(F.col(column).alias(alias or f"{column}_bad_values"))


def null_matching(col: str | Column, pattern: str) -> Column:
    """The value, or NULL when it matches ``pattern`` anywhere."""
    c = as_col(col)
    return F.when(c.rlike(pattern), F.lit(None).cast("string")).otherwise(c)


def null_listed(df: DataFrame, column: str, listed: DataFrame) -> DataFrame:
    """Replace ``column`` by NULL where its value occurs in the one-column table ``listed``.

    The list is reduced to distinct values before a left join, so no row is added or dropped;
    adaptive execution broadcasts the list when it is small.
    """
    values = listed.select(F.col(listed.columns[0]).alias("__v")).where(F.col("__v").isNotNull())
    marked = df.join(values.distinct(), F.col(column) == F.col("__v"), "left")
    return marked.withColumn(column, F.when(F.col("__v").isNull(), F.col(column))).drop("__v")


def active_rules(rules: DataFrame, columns: list[str]) -> DataFrame:
    """Active rules whose ``column_name`` names one of ``columns`` (trimmed, case ignored).

    Columns: ``rule_id``, ``column`` (the matching source column), ``kind``, ``rule_text``.
    """
    lookup = {c.lower(): c for c in columns}
    target = F.lower(F.trim(F.col("column_name")))
    mapping = F.create_map(*[x for k, v in lookup.items() for x in (F.lit(k), F.lit(v))])
    return (
        rules.where(F.col("active") == F.lit(True))
        .select("rule_id", mapping[target].alias("column"), F.trim(F.lower(F.col("kind"))).alias("kind"), "rule_text")
        .where(F.col("column").isNotNull())
    )


def apply_rules(df: DataFrame, rules: list[tuple[str, str, str]], columns: list[str], hits: str = "rules_hit") -> DataFrame:
    """Null every value of ``columns`` matched by a rule and count the matches per row.

    ``rules`` holds ``(column, kind, text)`` triples: kind ``pattern`` matches a value that
    contains a match of ``text`` as a regular expression, kind ``value`` a value equal to
    ``text`` exactly. NULL never matches. The rules table is small and fixed, so the rules
    become plain column expressions evaluated in one projection.
    """
    matched: dict[str, list[Column]] = {c: [] for c in columns}
    for column, kind, text in rules:
        if column not in matched:
            continue
        c = F.col(f"`{column}`")
        if kind == "pattern":
            matched[column].append(F.coalesce(c.rlike(text), F.lit(False)))
        elif kind == "value":
            matched[column].append(F.coalesce(c == F.lit(text), F.lit(False)))
    out = []
    count = F.lit(0)
    for column in df.columns:
        c = F.col(f"`{column}`")
        conds = matched.get(column, [])
        if conds:
            any_hit = conds[0]
            for cond in conds[1:]:
                any_hit = any_hit | cond
            out.append(F.when(any_hit, F.lit(None).cast(df.schema[column].dataType)).otherwise(c).alias(column))
            for cond in conds:
                count = count + cond.cast("int")
        else:
            out.append(c)
    return df.select(*out, count.cast("int").alias(hits))
