"""Reading input tables and writing result tables into warehouse layers."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

DEFAULT_LAYER = "main"
#: Codec of stored tables: files are smaller than with Spark's default, at about the same speed.
COMPRESSION = "zstd"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``data_dir/name.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def layer_path(root: str, layer: str | None, name: str) -> str:
    """Location of table ``name`` in ``layer`` under the warehouse ``root``.

    The layer name is used as given with surrounding spaces trimmed and is never prefixed
    with the default layer; a missing or blank layer means the default layer.
    """
    layer_name = (layer or "").strip() or DEFAULT_LAYER
    table = name.strip()
    if not table:
        raise ValueError("a table needs a name")
    return f"{root.rstrip('/')}/{layer_name}/{table}"


def read_layer(spark: SparkSession, root: str, layer: str | None, name: str) -> DataFrame:
    """Read table ``name`` of ``layer`` as it is stored now."""
    return spark.read.parquet(layer_path(root, layer, name))


def write_table(
    df: DataFrame,
    root: str,
    layer: str | None,
    name: str,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Replace table ``name`` of ``layer`` in full with ``df`` and return it read back.

    Reading back cuts the lineage, so later steps start from the stored table instead of
    recomputing its plan.
    """
    path = layer_path(root, layer, name)
    writer = df.write.mode("overwrite").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_tables(
    tables: Mapping[str, tuple[DataFrame, str | None]], root: str, parallelism: int = 4
) -> dict[str, DataFrame]:
    """Write independent tables (name to ``(rows, layer)``) as concurrent Spark jobs.

    Spark's scheduler runs the jobs side by side, so small tables fill cores that one job
    alone would leave idle. Returns each table read back, keyed by name.
    """
    if not tables:
        return {}
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables)))) as pool:
        futures = {
            name: pool.submit(write_table, df, root, layer, name) for name, (df, layer) in tables.items()
        }
        return {name: future.result() for name, future in futures.items()}
