"""Rules kept as tables: pre-processing rules that mark bad values, and hand-approved fills."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspring.functions import safe_date, safe_double
from wellspring.operators.cleansing import active_rules, apply_rules
from wellspring.plans import wells

FILL_TYPES = {c: ("date" if c == "spuddate" else "double" if c in wells.MEASURES else "string") for c in wells.FILL_RULES}


def load_rules(rules: DataFrame, columns: list[str]) -> list[tuple[str, str, str]]:
    """The active rules naming one of ``columns`` as ``(column, kind, text)``, in rule-id order.

    Rules are written by hand, so their table doesn't grow with the data.
    """
    table = active_rules(rules, columns).orderBy("rule_id").collect()
    return [(r["column"], r["kind"], r["rule_text"]) for r in table]


def apply_rule_table(staged: DataFrame, rules: DataFrame) -> DataFrame:
    """Staged wells with every value matched by an active rule nulled, and ``rules_hit``."""
    found = load_rules(rules, wells.SOURCE_COLUMNS)
    return apply_rules(staged.select(*wells.SOURCE_COLUMNS), found, wells.SOURCE_COLUMNS)


def override_fills(overrides: DataFrame) -> dict[str, Column]:
    """Fill values of the columns named by hand-approved overrides, as typed literals.

    A row names the fillable column equal to its trimmed, case-folded ``column_name``; per
    column the row with the latest ``approved_ts`` is in force (equal times: the greatest
    ``fill_value``). Its text is read as the column's type; text that does not parse leaves
    the fitted value in place.
    """
    named = overrides.select(F.lower(F.trim("column_name")).alias("__c"), "fill_value", "approved_ts")
    named = named.where(F.col("__c").isin(list(FILL_TYPES)))
    latest = Window.partitionBy("__c").orderBy(F.col("approved_ts").desc(), F.col("fill_value").desc())
    in_force = named.withColumn("__rn", F.row_number().over(latest)).where(F.col("__rn") == 1)
    typed = in_force.select(
        "__c",
        safe_date("fill_value").alias("__date"),
        safe_double("fill_value").alias("__double"),
        F.col("fill_value").alias("__text"),
    )
    fills: dict[str, Column] = {}
    # At most one row per fillable column: eleven rows at most reach the driver.
    for row in typed.collect():
        column = row["__c"]
        kind = FILL_TYPES[column]
        value = {"date": row["__date"], "double": row["__double"], "string": row["__text"]}[kind]
        if value is not None:
            fills[column] = F.lit(value).cast(kind)
    return fills
