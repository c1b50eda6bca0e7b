"""How the well data changes over time: per-load change classification, payload history,
point-in-time rebuilds, incremental merges and the append-only raw history."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wellspring.functions import utc_date
from wellspring.operators.history import change_log as classify_changes
from wellspring.operators.history import last_known_values, new_keys, validity_intervals
from wellspring.operators.reports import sum_by
from wellspring.operators.staging import keep_first
from wellspring.plans import wells
from wellspring.sources.buckets import merge_latest_into, read_buckets
from wellspring.sources.history import append_files, path_exists, read_history
from wellspring.sources.tables import COMPRESSION, write_table

# Default moment for point-in-time rebuilds and for splitting the feed into a stored part
# and a new batch: 2024-07-01 00:00:00 UTC.
CUTOFF = "2024-07-01 00:00:00"


def cutoff_ts(text: str) -> F.Column:
    """The UTC timestamp of a ``yyyy-MM-dd HH:mm:ss`` text, whatever the session time zone."""
    return F.to_timestamp(F.lit(f"{text}Z"), "yyyy-MM-dd HH:mm:ssX")


def per_load(raw: DataFrame) -> DataFrame:
    """One keyed row per (well id, load): the one with the greatest file, then line."""
    keyed = raw.where(F.col("api10").isNotNull())
    return keep_first(
        keyed, ["api10", "load_ts_utc"], [F.col("file_id").desc_nulls_last(), F.col("line_no").desc_nulls_last()]
    )


def change_log(raw: DataFrame) -> DataFrame:
    """Each well's record in each load classified ``new``, ``changed`` or ``unchanged``."""
    logged = classify_changes(
        per_load(raw).select("api10", "load_ts_utc", *wells.PAYLOAD_COLUMNS),
        "api10", "load_ts_utc", wells.PAYLOAD_COLUMNS, "change", "previous_load_ts",
    )
    return logged.select("api10", "load_ts_utc", "change", "previous_load_ts")


def payload_history(raw: DataFrame) -> DataFrame:
    """Each well's delivered payloads as validity intervals over its loads."""
    return validity_intervals(
        per_load(raw).select("api10", "load_ts_utc", *wells.PAYLOAD_COLUMNS),
        "api10", "load_ts_utc", wells.PAYLOAD_COLUMNS,
    )


def arrived_before(lines: DataFrame, manifest: DataFrame, as_of: str) -> DataFrame:
    """The delivered lines of files that had arrived before ``as_of`` (UTC)."""
    arrived = manifest.where(F.col("arrived_ts") < cutoff_ts(as_of)).select(F.col("file_id").alias("__f"))
    return lines.join(arrived, F.col("file_id") == F.col("__f"), "left_semi")


def staged_as_of(lines: DataFrame, manifest: DataFrame, as_of: str = CUTOFF) -> DataFrame:
    """The staged wells as they stood at ``as_of``, from the files that had arrived by then."""
    return wells.stage(wells.land(arrived_before(lines, manifest, as_of)))


def upsert_after_cutoff(raw: DataFrame, table: str, cutoff: str = CUTOFF) -> DataFrame:
    """Build the staged table from the rows loaded before ``cutoff``, then merge the rest in, twice to
    show that the second merge changes nothing."""
    before = F.col("load_ts_utc") < cutoff_ts(cutoff)
    merge_batch(raw.where(before), table, "stored")
    for name in ("batch", "batch again"):
        merge_batch(raw.where(~before), table, name)
    return staged_table(raw.sparkSession, table, raw.schema)


def merge_batch(batch: DataFrame, table: str, name: str | None = None) -> DataFrame:
    """Merge a batch of delivered lines into the stored staged table; returns the changed buckets.

    The stored table keeps the file and line of each record, so that a record only replaces a stored
    one that comes earlier in the staging order. The hashes follow from the other columns and are computed
    when the table is read. ``name`` names the merge, should it have to be repeated; without a name, a merge
    that was stopped is repaired by merging all delivered lines again.
    """
    updates = wells.stage_with_position(batch).drop(*wells.staged_hashes())
    return merge_latest_into(table, updates, "api10", wells.latest_order(), name)


def staged_table(spark: SparkSession, table: str, feed_schema: StructType) -> DataFrame:
    """The staged wells stored by :func:`merge_batch`, in the columns of the staged table."""
    schema = wells.stage_with_position(spark.createDataFrame([], feed_schema)).drop(*wells.staged_hashes()).schema
    return read_buckets(spark, table, schema).withColumns(wells.staged_hashes()).select(*wells.STAGED_COLUMNS)


def add_new_keys(found: DataFrame, table: str, key: str) -> DataFrame:
    """Append the rows of ``found`` whose key (NULL is one) the stored ``table`` lacks, and return the table.

    Stored rows are never written again. An append that was stopped is completed by the next one.
    """
    spark = found.sparkSession
    if path_exists(spark, table):
        new_keys(spark.read.parquet(table), found, key).write.mode("append").option("compression", COMPRESSION).parquet(table)
    else:
        found.write.mode("overwrite").option("compression", COMPRESSION).parquet(table)
    return spark.read.parquet(table)


def merge_operators_after_cutoff(raw: DataFrame, table: str, cutoff: str = CUTOFF) -> DataFrame:
    """Build the operator dimension from the rows loaded before ``cutoff``, then insert the
    operators first seen in the full staged table; run twice to show the second adds nothing."""
    before = raw.where(F.col("load_ts_utc") < cutoff_ts(cutoff))
    for rows in (before, raw, raw):
        operators = add_new_keys(wells.dim_operators(wells.stage(rows)), table, "operator_name")
    return operators


def append_arrivals(lines: DataFrame, manifest: DataFrame, history: str) -> list[str]:
    """Append the files of the manifest that the history lacks, in order of arrival.

    One job appends all of them, the lines of each load day sorted by the arrival of their files, so no
    file can be read before one that arrived earlier. The files are then listed as complete beside the
    history. A listed file is never appended to again. One that a stopped run left half written isn't
    listed yet: the next run adds the lines it lacks. Returns the months in which the appended files arrived.
    """
    spark, complete = lines.sparkSession, f"{history.rstrip('/')}_files"
    files = manifest.groupBy("file_id").agg(F.min("arrived_ts").alias("arrived_ts"))
    if path_exists(spark, complete):
        files = files.join(spark.read.parquet(complete), "file_id", "left_anti")
    months = [row[0] for row in files.select(F.trunc(utc_date("arrived_ts"), "month")).distinct().collect()]
    if not months:
        return []
    begun = path_exists(spark, history) and not files.join(read_history(spark, history), "file_id", "left_semi").isEmpty()
    listed = files.withColumnRenamed("file_id", "__f")
    arriving = lines.join(listed, F.col("file_id") == F.col("__f")).select(*wells.RAW_COLUMNS, "arrived_ts")
    append_files(arriving, history, all_new=not begun, order=("arrived_ts",))
    files.select("file_id").write.mode("append").parquet(complete)
    return sorted(month.isoformat() for month in months if month)


def raw_history(lines: DataFrame, manifest: DataFrame, history: str) -> DataFrame:
    """Append every file listed in the manifest to the history, then run the append again to show
    that a re-run adds nothing."""
    for _ in range(2):
        append_arrivals(lines, manifest, history)
    return read_history(lines.sparkSession, history).select(*wells.RAW_COLUMNS, "load_date")


def last_known_wells(raw: DataFrame) -> DataFrame:
    """Each well completed from its own deliveries: per field the latest value ever delivered."""
    keyed = raw.where(F.col("api10").isNotNull())
    return last_known_values(keyed, "api10", wells.PAYLOAD_COLUMNS, wells.LATEST_ORDER, "regained")


def release_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every value of the cleansed mart that differs between two releases of the metric store.

    One row per well and column, with the reason: ``delivered`` if the unfilled values differ,
    ``fill`` if only the fill value changed. A well that the old release lacks has one row,
    ``new well``. Volumes are returned as numbers, all other values as text.
    """
    none, text = F.lit(None).cast("double"), F.lit(None).cast("string")
    # Renamed as a whole: joining two plans over one feed would leave their columns ambiguous.
    before = old.select(*[F.col(c).alias(f"old_{c}") for c in old.columns])
    rows = []
    for column in wells.STORE_BASE_COLUMNS[1:]:
        shown = f"{column}_cleansed" if column in wells.FILL_RULES else column
        a, b = F.col(f"old_{shown}"), F.col(shown)
        number = column in wells.MEASURES
        delivered = ~F.col(column).eqNullSafe(F.col(f"old_{column}"))
        change = F.struct(
            F.lit(column).alias("column_name"),
            F.when(delivered, "delivered").otherwise("fill").alias("reason"),
            (text if number else a.cast("string")).alias("old_value"),
            (text if number else b.cast("string")).alias("new_value"),
            (a if number else none).alias("old_volume"),
            (b if number else none).alias("new_volume"),
        )
        rows.append(F.when(~a.eqNullSafe(b), change))
    added = F.struct(
        F.lit("api10").alias("column_name"), F.lit("new well").alias("reason"), text.alias("old_value"),
        F.col("api10").alias("new_value"), none.alias("old_volume"), none.alias("new_volume"),
    )
    differing = F.when(F.col("old_api10").isNull(), F.array(added)).otherwise(F.array_compact(F.array(*rows)))
    joined = new.join(before, F.col("api10") == F.col("old_api10"), "left")
    return joined.select("api10", F.explode(differing).alias("change")).select("api10", "change.*")


def load_star(staged: DataFrame, tables: str) -> wells.Star:
    """Load staged wells into the star stored under ``tables`` and return the stored star.

    Dimensions gain the keys they lack and keep their existing rows; the fact is replaced.
    """
    star = wells.build_star(staged)
    keys = {"wells": "well_keyhash", "operators": "operator_keyhash", "locations": "location_keyhash"}
    stored = {name: add_new_keys(getattr(star, name), f"{tables}/dim_{name}", key) for name, key in keys.items()}
    return wells.Star(**stored, fact=write_table(star.fact, tables, "star", "fact_production"))


def store_from_merged_star(raw: DataFrame, tables: str, cutoff: str = CUTOFF) -> DataFrame:
    """Store a star of the rows loaded before ``cutoff``, load the whole feed into it, twice to show
    that a repeated load changes nothing, and join the stored tables into the metric store."""
    for rows, loads in ((raw.where(F.col("load_ts_utc") < cutoff_ts(cutoff)), 1), (raw, 2)):
        # The star has hashes of its own: those of the staged records aren't stored for it.
        staged = write_table(wells.stage(rows).drop(*wells.staged_hashes()), tables, "stage", "staged_wells")
        for _ in range(loads):
            star = load_star(staged, tables)
    return wells.metric_store(wells.denormalized(star), wells.fit_rules(star))


def month_starts(manifest: DataFrame) -> list[str]:
    """Every first of a month (UTC) from the one after the earliest arrival to the one after the latest."""
    day = utc_date("arrived_ts")
    first, last = (F.add_months(F.trunc(f(day), "month"), 1) for f in (F.min, F.max))
    months = manifest.agg(F.sequence(first, last, F.expr("interval 1 month")).alias("months")).first()["months"]
    return [month.isoformat() for month in months or []]


def staged_at_months(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each record that was a well's staged one at some month start, with the first (``since``) and the
    first it no longer held (``until``, NULL if it still does)."""
    arrived = manifest.select(F.col("file_id").alias("__f"), F.add_months(F.trunc(utc_date("arrived_ts"), "month"), 1).alias("since"))
    keyed = lines.where(F.col("api10").isNotNull()).join(arrived, F.col("file_id") == F.col("__f")).drop("__f")
    # At most one line of a well and month can be staged.
    best = keep_first(keyed, ["api10", "since"], wells.latest_order())
    months = Window.partitionBy("api10").orderBy("since")
    place = F.struct(*wells.LATEST_ORDER)
    newest = F.max(place).over(months.rowsBetween(Window.unboundedPreceding, 0))
    taken = best.withColumn("__newest", newest == place).where("__newest").drop("__newest")
    return taken.withColumn("until", F.lead("since").over(months))


def basin_report_at(states: DataFrame, month: str) -> DataFrame:
    """The basin report as it stood at a month start, with fill values fitted on what was known then."""
    at = F.lit(month).cast("date")
    # The states of a well follow each other, so each well has at most one at any month start.
    then = states.where((F.col("since") <= at) & (F.col("until").isNull() | (F.col("until") > at)))
    staged = wells.stage(then, assume_unique=True)
    cleansed = wells.mart(wells.metric_store(wells.store_base(staged), wells.fit_rules(wells.build_star(staged))), "cleansed")
    sums = {f"sum_{m}": f"{m}_cleansed" for m in wells.MEASURES}
    report = sum_by(cleansed.withColumnRenamed("basin_cleansed", "basin"), ["basin"], sums, "wells")
    return report.select(at.alias("as_of"), "basin", "wells", *sums)


def basin_report_history(states: DataFrame, months: list[str]) -> DataFrame:
    """The basin reports of several month starts; their fill values are fitted by concurrent jobs."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        reports = list(pool.map(lambda month: basin_report_at(states, month), months))
    empty = states.limit(0).selectExpr("since AS as_of", "basin", "0L AS wells", *[f"0D AS sum_{m}" for m in wells.MEASURES])
    return reduce(DataFrame.unionByName, reports, empty)
