"""Data-quality checks of the well feed: per-row validation, reconciliation, profiling,
duplicates, manifest checks, late files, cast failures, star integrity and fill audits.

Every check is a DataFrame computed with aggregates and joins over the whole input; none of
them drops or samples rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspring.functions import has_digit, is_blank, safe_date, safe_double, utc_date
from wellspring.operators.star import key_integrity
from wellspring.plans import wells

CAST_COLUMNS = ["spuddate", "cum12moil", "cum12mgas", "cum12mwater"]
DIGIT_COLUMNS = ["basin", "subbasin"]


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def typed_feed(raw: DataFrame) -> DataFrame:
    """Every delivered line with its spud date and volumes cast leniently (NULL on failure)."""
    return raw.select(
        "file_id",
        "line_no",
        "api10",
        safe_date("spuddate").alias("spuddate"),
        *[safe_double(m).alias(m) for m in wells.MEASURES],
    )


def feed_validation(raw: DataFrame) -> DataFrame:
    """One row per delivered line with a flag per failed check and an overall ``valid``."""
    missing_key = F.col("api10").isNull()
    bad_key = F.col("api10").isNotNull() & ~F.col("api10").rlike(r"^[0-9]{10}\z")
    bad_spuddate = F.col("spuddate").isNotNull() & safe_date("spuddate").isNull()
    bad_measure = _any([F.col(m).isNotNull() & safe_double(m).isNull() for m in wells.MEASURES])
    negative = _any([F.coalesce(safe_double(m) < 0, F.lit(False)) for m in wells.MEASURES])
    digit = _any([F.coalesce(has_digit(c), F.lit(False)) for c in DIGIT_COLUMNS])
    checks = raw.select(
        "file_id",
        "line_no",
        missing_key.alias("missing_key"),
        bad_key.alias("bad_key"),
        bad_spuddate.alias("bad_spuddate"),
        bad_measure.alias("bad_measure"),
        negative.alias("negative_measure"),
        digit.alias("digit_in_location"),
    )
    flags = ["missing_key", "bad_key", "bad_spuddate", "bad_measure", "negative_measure", "digit_in_location"]
    return checks.withColumn("valid", ~_any([F.col(f) for f in flags]))


def feed_reconciliation(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Per load: delivered rows, rows without a key, rows kept as staged records, the rest dropped.

    Each staged record is one physical delivered row, so the kept rows of a load are the
    staged records carrying its load time.
    """
    per_load = raw.groupBy("load_ts_utc").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(F.col("api10").isNull(), True)).alias("dead_letters"),
    )
    kept = staged.groupBy(F.col("load_ts_utc").alias("__load")).agg(F.count(F.lit(1)).alias("kept"))
    joined = per_load.join(kept, F.col("load_ts_utc") == F.col("__load"), "left")
    return joined.select(
        "load_ts_utc",
        F.col("raw_rows").cast("long"),
        F.col("dead_letters").cast("long"),
        F.coalesce(F.col("kept"), F.lit(0)).cast("long").alias("kept"),
        (F.col("raw_rows") - F.col("dead_letters") - F.coalesce(F.col("kept"), F.lit(0))).cast("long").alias("dropped"),
    )


def cast_failure_report(staged: DataFrame) -> DataFrame:
    """Why values of the typed and cleaned columns are missing, counted per column and reason."""
    reasons = {}
    for c in CAST_COLUMNS:
        typed = safe_date(c) if c == "spuddate" else safe_double(c)
        reasons[c] = F.when(F.col(c).isNull(), F.lit("missing")).when(typed.isNull(), F.lit("cast_failed"))
    for c in DIGIT_COLUMNS:
        reasons[c] = F.when(F.col(c).isNull(), F.lit("missing")).when(has_digit(c), F.lit("digit_rule"))
    per_row = staged.select(*[r.alias(c) for c, r in reasons.items()])
    long = per_row.unpivot([], list(reasons), "column_name", "reason").where(F.col("reason").isNotNull())
    return long.groupBy("column_name", "reason").agg(F.count(F.lit(1)).cast("long").alias("wells"))


def column_profile(staged: DataFrame) -> DataFrame:
    """Per source column: rows, NULLs, blanks, distinct texts and text lengths in code points."""
    long = staged.select(*wells.SOURCE_COLUMNS).unpivot([], wells.SOURCE_COLUMNS, "column_name", "value")
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.count(F.when(F.col("value").isNull(), True)).cast("long").alias("nulls"),
        F.count(F.when(is_blank("value"), True)).cast("long").alias("blanks"),
        F.countDistinct("value").cast("long").alias("distinct_values"),
        F.min(F.length("value")).cast("int").alias("min_length"),
        F.max(F.length("value")).cast("int").alias("max_length"),
    )


def star_integrity(star: wells.Star) -> DataFrame:
    """Per dimension: rows, duplicated keys, fact rows and fact rows without a dimension row."""
    return (
        key_integrity(star.fact, star.wells, "well_keyhash", "dim_wells")
        .unionByName(key_integrity(star.fact, star.operators, "operator_keyhash", "dim_operators"))
        .unionByName(key_integrity(star.fact, star.locations, "location_keyhash", "dim_locations"))
    )


def _payload() -> Column:
    return F.struct(*[F.col(c) for c in wells.PAYLOAD_COLUMNS])


def duplicate_records(raw: DataFrame) -> DataFrame:
    """Well ids delivered more than once, with their rows, loads, files, payloads and exact repeats."""
    keyed = raw.where(F.col("api10").isNotNull())
    # Whole rows are shuffled once, to where all rows of their well and payload are: both are counted
    # there. From then on only ids, numbers and times move.
    lines = keyed.repartition(*wells.SOURCE_COLUMNS).groupBy(*wells.RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    payloads = lines.groupBy(*wells.SOURCE_COLUMNS).agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("lines"))
    contents = payloads.groupBy("api10").agg(
        F.sum("copies").alias("row_count"),
        F.count(F.lit(1)).alias("payloads"),
        F.sum(F.col("copies") - F.col("lines")).alias("exact_repeats"),
    )
    origins = keyed.groupBy(F.col("api10").alias("__id")).agg(
        F.countDistinct("load_ts_utc").alias("loads"), F.countDistinct("file_id").alias("files")
    )
    repeated = contents.where(F.col("row_count") > 1).join(origins, F.col("api10") == F.col("__id"))
    return repeated.select("api10", "row_count", "loads", "files", "payloads", "exact_repeats")


def conflicting_records(raw: DataFrame) -> DataFrame:
    """(well id, load) pairs delivered with two or more different payloads."""
    keyed = raw.where(F.col("api10").isNotNull())
    stats = keyed.groupBy("api10", "load_ts_utc").agg(
        F.countDistinct(_payload()).cast("long").alias("payloads"),
        F.count(F.lit(1)).cast("long").alias("row_count"),
    )
    return stats.where(F.col("payloads") >= 2)


def file_manifest_check(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Per manifest row: landed lines, declared lines, lines landed twice, repeated delivery."""
    landed = raw.groupBy(F.col("file_id").alias("__f")).agg(
        F.countDistinct("line_no").alias("__landed"), F.count(F.lit(1)).alias("__rows")
    )
    earlier = Window.partitionBy("path").orderBy(F.col("arrived_ts").asc(), F.col("file_id").asc())
    manifest = files.select(
        "file_id", "path", "declared_rows", (F.row_number().over(earlier) > 1).alias("redelivery")
    )
    joined = manifest.join(landed, F.col("file_id") == F.col("__f"), "left")
    landed_rows = F.coalesce(F.col("__landed"), F.lit(0)).cast("long")
    return joined.select(
        "file_id",
        "path",
        landed_rows.alias("landed_rows"),
        F.col("declared_rows").cast("long"),
        F.when(F.col("declared_rows").isNotNull(), F.col("declared_rows") == landed_rows).alias("count_ok"),
        (F.coalesce(F.col("__rows"), F.lit(0)) - landed_rows).cast("long").alias("duplicate_lines"),
        "redelivery",
    )


def late_files(files: DataFrame) -> DataFrame:
    """Files that arrived after a file of a newer batch had already arrived.

    ``newer_arrived_before`` counts the files with a greater batch time and a smaller arrival time,
    without pairing files: arrival times are the leaves of a binary tree. Where the paths of two
    files part, the earlier one went left, so a file sums, over the nodes where it went right, the
    newer batches that went left. These are counted per node by batch day, and within a day by a
    running count, so no task holds more of a node than one day's files.
    """
    known = files.where(F.col("batch_ts").isNotNull() & F.col("arrived_ts").isNotNull())
    arrived = F.unix_micros("arrived_ts")
    first, last = known.agg(F.min(arrived), F.max(arrived)).first()
    levels = max(1, ((last or 0) - (first or 0)).bit_length())
    placed = known.select(
        "file_id", "batch_ts", "arrived_ts",
        F.unix_micros("batch_ts").alias("batch"),
        utc_date("batch_ts").alias("day"),
        (arrived - F.lit(first or 0)).alias("at"),
        F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level"),
    ).withColumns({"node": F.expr("shiftright(at, level + 1)"), "left": F.expr("(shiftright(at, level) & 1) = 0")})
    went_left = F.count(F.when(F.col("left"), True))
    days = placed.groupBy("level", "node", "day").agg(went_left.alias("n"))
    newer_days = Window.partitionBy("level", "node").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("level", "node", "day", F.coalesce(F.sum("n").over(newer_days), F.lit(0)).alias("on_newer_days"))
    newer = Window.partitionBy("level", "node", "day").orderBy(F.col("batch").desc()).rangeBetween(Window.unboundedPreceding, -1)
    met = placed.withColumn("same_day", went_left.over(newer)).where(~F.col("left")).join(days, ["level", "node", "day"])
    counts = met.groupBy("file_id", "batch_ts", "arrived_ts").agg(F.sum(F.col("same_day") + F.col("on_newer_days")).alias("n"))
    lag = F.floor((F.unix_micros("arrived_ts") - F.unix_micros("batch_ts")) / F.lit(1_000_000)).cast("long")
    return counts.where(F.col("n") > 0).select(
        "file_id", "batch_ts", "arrived_ts", F.col("n").alias("newer_arrived_before"), lag.alias("lag_seconds")
    )


def future_spud_dates(staged: DataFrame) -> DataFrame:
    """Staged wells whose typed spud date is after the UTC day their record was extracted."""
    typed = staged.select("api10", safe_date("spuddate").alias("spuddate"), "load_ts_utc")
    load_day = utc_date("load_ts_utc")
    return typed.where(F.col("spuddate") > load_day).select(
        "api10", "spuddate", "load_ts_utc", F.datediff("spuddate", load_day).cast("int").alias("days_ahead")
    )


def imputation_audit(store: DataFrame, rules: DataFrame) -> DataFrame:
    """Per fillable column: wells, wells filled, wells still NULL, and the fill value as text."""
    columns = list(wells.FILL_RULES)
    flags = store.select(
        *[
            F.struct(
                F.col(c).isNull().alias("orig_null"), F.col(f"{c}_cleansed").isNull().alias("clean_null")
            ).alias(c)
            for c in columns
        ]
    )
    long = flags.unpivot([], columns, "column_name", "s")
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("long").alias("wells"),
        F.count(F.when(F.col("s.orig_null") & ~F.col("s.clean_null"), True)).cast("long").alias("filled"),
        F.count(F.when(F.col("s.orig_null") & F.col("s.clean_null"), True)).cast("long").alias("still_null"),
    )
    value_text = {}
    for c, rule in wells.FILL_RULES.items():
        v = F.col(rule)
        value_text[c] = F.date_format(v, "yyyy-MM-dd") if rule == "spuddate_avg" else v.cast("string")
    values = rules.select(*[t.alias(c) for c, t in value_text.items()]).unpivot(
        [], columns, "__c", "fill_value"
    )
    # Eleven rows, one per rule: a table of fixed size.
    return stats.join(F.broadcast(values), F.col("column_name") == F.col("__c"), "left").select(
        "column_name", "wells", "filled", "still_null", "fill_value"
    )
