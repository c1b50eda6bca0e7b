"""Staging operators: conform columns, split on a required key, stamp audit columns, dedupe."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspring.functions._util import as_col


class Split(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame


def conform(df: DataFrame, columns: list[str], rename: dict[str, str] | None = None) -> DataFrame:
    """Select ``columns`` in that order, renaming some; extra columns are dropped.

    A missing column raises an error at analysis time.
    """
    rename = rename or {}
    return df.select(*[F.col(f"`{c}`").alias(rename.get(c, c)) for c in columns])


def split_required(df: DataFrame, keys: list[str]) -> Split:
    """Rows whose required keys are all present, and the rows lacking any of them.

    Only NULL rejects a row: empty or blank text is a present value. Rejected rows are kept
    unchanged and not deduplicated.
    """
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return Split(df.where(present), df.where(~present))


def with_audit(df: DataFrame, load_ts: str | None = None, record_source: str | None = None) -> DataFrame:
    """Add a constant ``load_ts_utc`` (the run's start) and/or ``record_source``.

    ``load_ts`` is ISO text; without an offset it is read as UTC, whatever the session's time zone.
    """
    out = df
    if load_ts is not None:
        moment = datetime.fromisoformat(load_ts)
        moment = moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)
        micros = (moment - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)
        out = out.withColumn("load_ts_utc", F.timestamp_micros(F.lit(micros)))
    if record_source is not None:
        out = out.withColumn("record_source", F.lit(record_source))
    return out


def keep_first(df: DataFrame, keys: list[str], order_by: list[Column], flag: str | None = None) -> DataFrame:
    """Keep the first row per ``keys`` in ``order_by`` order (a total order wins ties).

    Planned as ``row_number() = 1`` over a window, which Spark turns into a group limit both
    before and after the shuffle: each map task sends at most one row per key, so a key that
    holds a large share of the rows never lands whole in one task. With ``flag``, no row is
    dropped and the column ``flag`` marks the kept rows instead.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order_by)
    ranked = df.withColumn("__rn", F.row_number().over(w))
    if flag is not None:
        return ranked.withColumn(flag, F.col("__rn") == 1).drop("__rn")
    return ranked.where(F.col("__rn") == 1).drop("__rn")


def dedupe_latest(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """Keep the latest row per key: greatest ``order_cols``, compared left to right."""
    return keep_first(df, keys, [F.col(c).desc_nulls_last() for c in order_cols])


def dedupe_earliest(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """Keep the earliest row per key: smallest ``order_cols``, compared left to right."""
    return keep_first(df, keys, [F.col(c).asc_nulls_last() for c in order_cols])


def payload_equal(left: list[Column], right: list[Column]) -> Column:
    """True when two lists of values are equal position by position, NULL equal to NULL."""
    eq = F.lit(True)
    for a, b in zip(left, right):
        eq = eq & a.eqNullSafe(b)
    return eq


def cols(names: list[str]) -> list[Column]:
    return [as_col(n) for n in names]
