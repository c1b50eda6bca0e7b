"""Fill values compared with known values, missing locations filled as a whole, and where values come from."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.functions.casts import trimmed_sql
from wellspring.operators.reports import exact_sum
from wellspring.plans import wells
from wellspring.plans.quality import CAST_COLUMNS, DIGIT_COLUMNS


def _plain(column: str) -> Column:
    return F.lower(F.expr(trimmed_sql(column)))


def compare_fills(base: DataFrame, rule_sets: dict[str, DataFrame]) -> DataFrame:
    """How close the fill values of each rule set come to the values that are known.

    One row per rule set and filled column: the wells whose value is known, those where it equals the
    fill value (texts without case and outer white space), and for volumes and dates the mean absolute
    difference, in days for dates. All of it comes from one pass over ``base``, the unfilled store.
    """
    texts = [c for c in wells.FILL_RULES if c in wells.MODE_COLUMNS]
    values = base.withColumns({f"__{c}": _plain(c) for c in texts})
    aggregates, rows = [F.count(c).alias(f"known {c}") for c in wells.FILL_RULES], []
    for name, rules in rule_sets.items():
        for c, fill in wells.fills_from(rules).items():
            value = F.col(c)
            if c in texts:
                plain = F.lower(F.regexp_replace(fill, r"^\s+|\s+$", ""))
                hit, error = F.col(f"__{c}") == plain, None
            else:
                fill = fill.cast(base.schema[c].dataType)
                away = F.datediff(value, fill).cast("double") if c == "spuddate" else value - fill
                hit, error = value == fill, exact_sum(F.abs(away)) / F.count(away)
            aggregates.append(F.count_if(hit).alias(f"hits {name} {c}"))
            if error is not None:
                aggregates.append(error.alias(f"error {name} {c}"))
            rows.append(
                F.struct(
                    F.lit(name).alias("rule_set"),
                    F.lit(c).alias("column_name"),
                    F.col(f"known {c}").alias("known_wells"),
                    F.col(f"hits {name} {c}").alias("hits"),
                    (F.lit(None).cast("double") if error is None else F.col(f"error {name} {c}")).alias("mean_abs_error"),
                )
            )
    return values.agg(*aggregates).select(F.inline(F.array(*rows)))


def fill_locations_together(store: DataFrame, context: DataFrame) -> DataFrame:
    """The cleansed mart with missing location fields taken from one location that exists.

    Candidates are the complete locations of ``context`` that agree with the well in each field it has
    (without case and outer white space). The one with the most rows wins, then the smallest in
    code-point order. A well without a candidate keeps its gaps.

    For each choice of known fields the winners of all their values are found beforehand, so wells need one
    join by equal values and no candidate is ever paired with a well.
    """
    places = wells.LOCATION_COLUMNS
    known_places = context.dropna(subset=places).groupBy(*places).agg(F.count(F.lit(1)).alias("n"))
    subsets = [set(s) for k in range(len(places)) for s in combinations(places, k)]
    key = lambda column, known: (_plain(column) if known else F.lit(None).cast("string")).alias(f"__{column}")
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("__known"), *[key(c, c in s) for c in places]) for i, s in enumerate(subsets)]))
    group = ["__known", *[f"__{c}" for c in places]]
    winner = F.min(F.struct((-F.col("n")).alias("n"), *places)).alias("__winner")
    winners = known_places.select("*", keys.alias("key")).select("n", *places, "key.*").groupBy(*group).agg(winner)

    same = lambda s: F.forall(F.array(*[F.col(c).isNotNull() == F.lit(c in s) for c in places]), lambda x: x)
    known = F.coalesce(*[F.when(same(s), F.lit(i)) for i, s in enumerate(subsets)])
    gaps = store.withColumn("__gaps", known)
    joined = gaps.join(
        winners, (F.col("__gaps") == F.col("__known")) & _all([F.coalesce(_plain(c), F.lit("")) == F.coalesce(f"__{c}", F.lit("")) for c in places]), "left"
    )
    filled = {f"{c}_cleansed": F.coalesce(F.col(c), F.col("__winner")[c]) for c in places}
    return joined.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in wells.CLEANSED_MART_COLUMNS])


def _all(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out


def value_lineage(staged: DataFrame, manifest: DataFrame, rules: DataFrame) -> DataFrame:
    """For each value of the cleansed mart, the delivered line it comes from, or why it was filled.

    ``staged`` has the file and line of each well's record. ``origin`` is ``delivered``, ``filled``, or
    ``none`` if the value is missing and has no fill either; ``cause`` says why no value was delivered.
    """
    fills = wells.fills_from(rules)
    line = F.struct("file_id", "line_no", *wells.SOURCE_COLUMNS)
    base = wells.store_base(staged.withColumn("__line", line), "__line")
    rows = []
    for c in wells.STORE_BASE_COLUMNS[1:]:
        text = F.col("__line")["operator" if c == "operator_name" else c]
        reason = "cast_failed" if c in CAST_COLUMNS else "digit_rule" if c in DIGIT_COLUMNS else "missing"
        filled = fills[c].isNotNull() if c in fills else F.lit(False)
        missing = F.col(c).isNull()
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.when(~missing, "delivered").when(filled, "filled").otherwise("none").alias("origin"),
                F.when(missing, F.when(text.isNull(), "missing").otherwise(reason)).alias("cause"),
                text.alias("delivered_value"),
            )
        )
    files = manifest.select(F.col("file_id").alias("__file"), "path", "record_source")
    placed = base.join(files, F.col("__line.file_id") == F.col("__file"), "left")
    values = placed.select("api10", "__line.file_id", "__line.line_no", "path", "record_source", F.explode(F.array(*rows)).alias("value"))
    return values.select("api10", "value.*", "file_id", "line_no", "path", "record_source")
