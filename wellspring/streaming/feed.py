"""Structured Streaming jobs over landing folders of delivered feed files and of their manifest.

Files are picked up in the order they land (file modification time), a bounded number per
micro-batch, and the query runs until everything that has landed is processed
(``availableNow``); calling the job again resumes from the saved progress in its checkpoint
folder. Every micro-batch's writes can be repeated - appends are partitions named by the batch id,
merges bear its name or start from the whole history - so a batch replayed after a stop gives the same result and progress is
exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellspring.functions import has_digit, safe_double, utc_date
from wellspring.operators.reports import exact_parts
from wellspring.operators.staging import keep_first
from wellspring.plans import changes, wells
from wellspring.sources.buckets import merge_latest_into, read_buckets, replace_buckets
from wellspring.sources.history import path_exists

FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in wells.SOURCE_COLUMNS]
    + [
        T.StructField("load_ts_utc", T.TimestampType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("record_source", T.StringType()),
        T.StructField("batch_ts", T.TimestampType()),
        T.StructField("arrived_ts", T.TimestampType()),
    ]
)


def feed_stream(spark: SparkSession, landing: str, files_per_trigger: int = 8, schema: T.StructType = FEED_SCHEMA) -> DataFrame:
    """A stream of the delivered lines of the Parquet files landing in ``landing``.

    Oldest files first, at most ``files_per_trigger`` per micro-batch. Only the columns of
    ``schema`` are read, so extra columns of the landing layout (such as a partition folder)
    are ignored. ``MANIFEST_SCHEMA`` reads a stream of manifest entries instead.
    """
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", "36500d")
        .option("latestFirst", "false")
        .parquet(landing)
    )
    return stream.select(*schema.names)


def _run(
    stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None], name: str, cached: bool = True
) -> None:
    """Process all that has landed.

    A ``cached`` micro-batch is read once, however many tables it feeds. Where most steps need few of its
    columns, reading those from the landed files again takes less time than caching whole rows.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not cached:
            return handler(batch, batch_id)
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    query = (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_dead_letters(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append the keyless rows of each micro-batch to the Parquet folder ``sink``.

    Uses the file sink, whose commit log makes every landed row appear exactly once in the
    sink across restarts (readers of ``sink`` see committed batches only).
    """
    keyless = stream.where(F.col("api10").isNull()).select(*wells.SOURCE_COLUMNS, "file_id", "line_no")
    query = (
        keyless.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_log_batch(rows: DataFrame, log: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows as partition ``batch=<id>`` of the append-only ``log``.

    Only this batch's partition is written, so the cost follows the batch, and a replayed
    batch replaces exactly the partition it wrote before.
    """
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{log.rstrip('/')}/batch={batch_id}")


def read_log(spark: SparkSession, log: str) -> DataFrame:
    """The rows of ``log`` with their ``batch``."""
    if not path_exists(spark, log):
        raise RuntimeError("no micro-batch has been processed yet")
    return spark.read.parquet(log)


def run_incremental_ingest(stream: DataFrame, root: str, checkpoint: str) -> None:
    """Per micro-batch: append raw history, quarantine keyless rows, upsert the staged wells.

    ``root`` holds ``raw_history`` (by micro-batch and load day), ``dead_letters`` (by micro-batch)
    and ``staged_wells``. The parts of one delivered file may arrive in several micro-batches. The
    staged wells are stored in hash buckets of their id, with file and line, so a late file never
    replaces a newer record; a batch rewrites only buckets in which a record got newer.

    A stop while buckets are replaced can lose one of them. A micro-batch that comes again therefore
    merges the whole raw history, which restores what is missing and leaves complete buckets alone.
    """
    history, letters = f"{root}/raw_history", f"{root}/dead_letters"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # While one of the two is written again, the other still shows that the batch came before.
        repeated = any(path_exists(spark, f"{log}/batch={batch_id}") for log in (history, letters))
        write_log_batch(batch.withColumn("load_date", utc_date("load_ts_utc")), history, batch_id, ["load_date"])
        write_log_batch(batch.where(F.col("api10").isNull()), letters, batch_id)
        lines = spark.read.schema(FEED_SCHEMA).parquet(history) if repeated else batch
        changes.merge_batch(lines, f"{root}/staged_wells")

    _run(stream, checkpoint, handle, "incremental_feed_ingest", cached=False)


def staged_result(spark: SparkSession, root: str) -> DataFrame:
    """The current staged wells of an incremental ingest, in the staged table's columns."""
    return changes.staged_table(spark, f"{root}/staged_wells", FEED_SCHEMA)


def _basin_sums(rows: DataFrame) -> DataFrame:
    """Well counts and volume totals by bucket and basin, in parts that add up exactly."""
    basin = F.when(~F.coalesce(has_digit("basin"), F.lit(False)), F.col("basin"))
    parts = {m: exact_parts(safe_double(m)) for m in wells.MEASURES}
    return rows.groupBy("bucket", basin.alias("basin")).agg(
        F.count(F.lit(1)).alias("wells"),
        *[F.sum(main).alias(f"sum_{m}") for m, (main, _) in parts.items()],
        *[F.sum(rest).alias(f"rest_{m}") for m, (_, rest) in parts.items()],
    )


def run_basin_totals(stream: DataFrame, root: str, checkpoint: str) -> None:
    """Keep per-basin well counts and volume totals, each well counted with its latest record.

    The latest record of each well is stored in hash buckets of its id, and the totals by bucket and
    basin. A micro-batch adds up again only the buckets in which a record got newer.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = keep_first(batch.where(F.col("api10").isNotNull()), ["api10"], wells.latest_order())
        latest = latest.select("api10", "basin", *wells.MEASURES, *wells.LATEST_ORDER)
        changed = merge_latest_into(f"{root}/latest_records", latest, "api10", wells.latest_order(), f"batch {batch_id}")
        replace_buckets(_basin_sums(changed), f"{root}/basin_totals")

    _run(stream, checkpoint, handle, "streaming_basin_totals")


def basin_totals_result(spark: SparkSession, root: str) -> DataFrame:
    """The current totals, one row per basin."""
    schema = _basin_sums(spark.createDataFrame([], FEED_SCHEMA).withColumn("bucket", F.lit(0))).schema
    totals = [(F.sum(f"sum_{m}").cast("double") + F.sum(f"rest_{m}")).alias(f"sum_{m}") for m in wells.MEASURES]
    stored = read_buckets(spark, f"{root}/basin_totals", schema)
    return stored.groupBy("basin").agg(F.sum("wells").alias("wells"), *totals)


VOLUME_SUMS = ["row_count", "keyless_rows", "late_rows"]
LATE_AFTER_MICROS = 24 * 3600 * 1_000_000


def run_daily_volume(stream: DataFrame, files: DataFrame, root: str, checkpoint: str) -> None:
    """Per micro-batch, store its rows, keyless rows, files and late rows per batch day and source.

    The result adds up the micro-batches; no row is ever dropped as late.

    ``files`` is the file manifest (``file_id``, ``record_source``, ``batch_ts``,
    ``arrived_ts``), joined to the stream to find each row's source and lateness. The file ids
    seen are logged per micro-batch and counted when the result is read, so a file that comes in
    several batches counts once.
    """
    manifest = files.select(
        F.col("file_id").alias("__f"),
        "record_source",
        ((F.unix_micros("arrived_ts") - F.unix_micros("batch_ts")) > F.lit(LATE_AFTER_MICROS)).alias("__late"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.join(manifest, F.col("file_id") == F.col("__f"), "left")
        delta = rows.groupBy(utc_date("load_ts_utc").alias("batch_day"), "record_source").agg(
            F.count(F.lit(1)).cast("long").alias("row_count"),
            F.count(F.when(F.col("api10").isNull(), True)).cast("long").alias("keyless_rows"),
            F.count(F.when(F.col("__late"), True)).cast("long").alias("late_rows"),
        )
        seen = rows.select(utc_date("load_ts_utc").alias("batch_day"), "record_source", "file_id").distinct()
        write_log_batch(seen, f"{root}/seen_files", batch_id)
        write_log_batch(delta, f"{root}/daily_feed_volume", batch_id)

    _run(stream, checkpoint, handle, "daily_feed_volume")


def daily_volume_result(spark: SparkSession, root: str) -> DataFrame:
    volume = read_log(spark, f"{root}/daily_feed_volume")
    current = volume.groupBy("batch_day", "record_source").agg(*[F.sum(c).alias(c) for c in VOLUME_SUMS])
    seen = read_log(spark, f"{root}/seen_files").select("batch_day", "record_source", "file_id").distinct()
    files = seen.groupBy(F.col("batch_day").alias("__d"), F.col("record_source").alias("__s")).agg(F.count("file_id").alias("files"))
    same = F.col("batch_day").eqNullSafe(F.col("__d")) & F.col("record_source").eqNullSafe(F.col("__s"))
    return current.join(files, same, "left").select(
        "batch_day", "record_source", F.col("files").cast("long"), *[F.col(c).cast("long") for c in VOLUME_SUMS]
    )


def _newest_before(arrivals: DataFrame) -> DataFrame:
    """For each ``arrived_ts`` the greatest ``batch_ts`` of strictly earlier arrivals.

    The running maximum is taken within each minute and over the minutes' own maxima, so only one
    row per minute of arrivals meets in one task.
    """
    rows = arrivals.withColumn("minute", F.date_trunc("minute", "arrived_ts"))
    minutes = rows.groupBy("minute").agg(F.max("batch_ts").alias("newest"))
    over_minutes = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.select("minute", F.max("newest").over(over_minutes).alias("earlier_minutes"))
    in_minute = Window.partitionBy("minute").orderBy("arrived_ts").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("same_minute", F.max("batch_ts").over(in_minute))
        .join(minutes, "minute")
        .select("arrived_ts", F.greatest("same_minute", "earlier_minutes").alias("newest_batch_ts"))
    )


def run_late_file_alerts(stream: DataFrame, root: str, checkpoint: str) -> None:
    """Per micro-batch of manifest entries, append an alert for each file that a newer batch overtook.

    A file is late if a file of a newer batch arrived strictly before it. Entries must stream in the
    order of ``arrived_ts``; files with equal times may come in different micro-batches. Kept between
    batches are two rows: the newest batch at the last arrival time and the newest before it. Entries
    without an arrival or batch time are never late and make no other file late.
    """
    alerts, newest = f"{root}/late_file_alerts", f"{root}/newest_arrivals"

    def handle(batch: DataFrame, batch_id: int) -> None:
        timed = batch.where("arrived_ts IS NOT NULL AND batch_ts IS NOT NULL")
        seen = timed.select("arrived_ts", "batch_ts")
        if batch_id > 0:
            seen = seen.unionByName(batch.sparkSession.read.schema(seen.schema).parquet(f"{newest}/batch={batch_id - 1}"))
        arrivals = seen.groupBy("arrived_ts").agg(F.max("batch_ts").alias("batch_ts"))
        late = timed.join(_newest_before(arrivals), "arrived_ts").where(F.col("newest_batch_ts") > F.col("batch_ts"))
        write_log_batch(late.select(*MANIFEST_SCHEMA.names, "newest_batch_ts"), alerts, batch_id)
        last = arrivals.agg(F.max(F.unix_micros("arrived_ts"))).first()[0]
        kept = arrivals.groupBy(F.unix_micros("arrived_ts") == F.lit(last)).agg(F.max(F.struct("batch_ts", "arrived_ts")).alias("kept"))
        write_log_batch(kept.select("kept.arrived_ts", "kept.batch_ts"), newest, batch_id)

    _run(stream, checkpoint, handle, "late_file_alerts")


def late_file_alerts_result(spark: SparkSession, root: str) -> DataFrame:
    """All alerts raised so far, one per late file."""
    return read_log(spark, f"{root}/late_file_alerts").select(*MANIFEST_SCHEMA.names, "newest_batch_ts")
