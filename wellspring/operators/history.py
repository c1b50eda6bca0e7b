"""Change tracking: per-load change classification, validity intervals, latest known values
and the new keys of insert-only merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspring.operators.staging import payload_equal


def change_log(
    per_version: DataFrame, key: str, version: str, payload: Sequence[str], change_col: str = "change",
    previous_col: str = "previous_version",
) -> DataFrame:
    """Classify each (key, version) row as ``new``, ``changed`` or ``unchanged``.

    ``per_version`` holds one row per key and version. A row is ``changed`` when its payload
    differs from the previous version's (NULL equal to NULL). The window holds one row per
    version of a key, so its size is bounded by the number of versions, not by the rows
    delivered for the key.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).asc())
    prev = [F.lag(F.col(c)).over(w) for c in payload]
    prev_version = F.lag(F.col(version)).over(w)
    same = payload_equal([F.col(c) for c in payload], prev)
    change = F.when(prev_version.isNull(), F.lit("new")).when(same, F.lit("unchanged")).otherwise(F.lit("changed"))
    return per_version.select("*", change.alias(change_col), prev_version.alias(previous_col))


def validity_intervals(
    per_version: DataFrame, key: str, version: str, payload: Sequence[str],
    valid_from: str = "valid_from", valid_to: str = "valid_to", current: str = "is_current",
) -> DataFrame:
    """Collapse consecutive versions with the same payload into validity intervals.

    One row per key and maximal run of equal payloads: the payload, the run's first version
    as ``valid_from``, the next run's first version as ``valid_to`` (NULL for the latest run)
    and ``is_current``. A payload that returns after a change starts a new run.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).asc())
    prev = [F.lag(F.col(c)).over(w) for c in payload]
    starts = per_version.select(
        key, version, *payload,
        F.when(F.lag(F.col(version)).over(w).isNull(), True)
        .otherwise(~payload_equal([F.col(c) for c in payload], prev))
        .alias("__start"),
    ).where(F.col("__start"))
    nxt = F.lead(F.col(version)).over(w)
    return starts.select(
        key, *payload,
        F.col(version).alias(valid_from),
        nxt.alias(valid_to),
        nxt.isNull().alias(current),
    )


def new_keys(existing: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """The ``candidates`` whose key ``existing`` lacks, for an insert-only merge. NULL is one key."""
    known = existing.select(F.col(key).alias("__k"))
    return candidates.join(known, F.col(key).eqNullSafe(F.col("__k")), "left_anti").select(*existing.columns)


def last_known_values(df: DataFrame, key: str, columns: Sequence[str], order: Sequence[str], regained: str) -> DataFrame:
    """Per key, each column's value in the latest row (greatest ``order``) where it is not NULL.

    Columns are decided independently. ``regained`` counts those that are NULL in the key's latest
    row but were delivered earlier. One aggregate with map-side partial results, so a key that holds
    a large share of the rows doesn't gather in one task.
    """
    position = F.struct(*order)
    latest = F.max_by(F.struct(*columns), position).alias("__latest")
    known = [F.max_by(c, F.when(F.col(c).isNotNull(), position)).alias(f"__{c}") for c in columns]
    grouped = df.groupBy(key).agg(latest, *known)
    back = [(F.col(f"__latest.{c}").isNull() & F.col(f"__{c}").isNotNull()).cast("int") for c in columns]
    values = [F.coalesce(F.col(f"__latest.{c}"), F.col(f"__{c}")).alias(c) for c in columns]
    return grouped.select(key, *values, sum(back, F.lit(0)).alias(regained))
