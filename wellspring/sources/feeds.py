"""Named feed sources: resolving a source name to its delivered files through the manifest or a path template."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.sources.csv import as_types, detect_types, read_csv
from wellspring.sources.tables import write_table


def source_files(manifest: DataFrame, source: str) -> DataFrame:
    """The manifest rows (``file_id``, ``path``) of every delivery of ``source``, re-deliveries included."""
    return manifest.where(F.col("record_source") == F.lit(source)).select("file_id", "path")


def scan_source(lines: DataFrame, manifest: DataFrame, source: str) -> DataFrame:
    """The delivered lines of the files of ``source``, each with its file's ``path``.

    The manifest has one row per delivered file, so the join adds no rows; adaptive
    execution broadcasts the selected manifest rows when they are small.
    """
    files = source_files(manifest, source).withColumnRenamed("file_id", "__f")
    return lines.join(files, F.col("file_id") == F.col("__f"), "inner").drop("__f")


def take_in_sources(spark: SparkSession, template: str, names: list[str], root: str, layer: str = "sources") -> DataFrame:
    """Read new CSV sources by name, store each as a typed table, and report their columns.

    ``template`` is a path with ``{name}`` in the place of the source's name, such as
    ``s3a://bucket/input/{name}``; all files there are read as one table and need a header. Types are
    detected over all values. One row per source and column: its ``position`` from 1, its ``data_type``
    and the source's ``row_count``.
    """
    rows = []
    for name in names:
        lines = read_csv(spark, template.format(name=name))
        types = detect_types(lines)
        count = write_table(as_types(lines, types), root, layer, name).count()
        rows += [(name, column, i, kind, count) for i, (column, kind) in enumerate(types.items(), 1)]
    return spark.createDataFrame(rows, "source string, column_name string, position int, data_type string, row_count long")
