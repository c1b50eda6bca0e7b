"""CSV scans and single-file CSV exports.

The export format: a header line, fields joined by ``,``, NULL as an empty field, an empty
string as ``""``, values with a comma, double quote, CR or LF wrapped in double quotes with
inner quotes doubled, every other value verbatim (surrounding spaces kept), UTF-8, LF line ends.
Dates are written ``yyyy-MM-dd``, timestamps in UTC as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` and
doubles in plain decimal notation (``28339088.0``, never exponent form).
"""

from __future__ import annotations

import os
import shutil
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def read_csv(
    spark: SparkSession, uri: str | list[str], columns: list[str] | None = None, infer: bool = False, line_breaks: bool = True
) -> DataFrame:
    """Read every CSV file matched by ``uri`` (files, folders or globs) as one table.

    Fields are read as text, exactly as delivered, unless ``infer`` is set: type inference
    would turn an id such as ``0500012345`` into a number and lose its leading zero. When
    ``columns`` is given, the header must name exactly those columns.

    Quoted fields may hold line breaks, so one task reads each file from start to end. Where no
    field does, pass ``line_breaks=False``: large files are then split and read by many tasks.
    """
    reader = spark.read.options(**READ_OPTIONS).option("nullValue", "\u0000").option("emptyValue", "")
    reader = reader.option("multiLine", line_breaks)
    if columns is not None:
        schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
        reader = reader.schema(schema).option("enforceSchema", "false")
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(uri)


# Types that a delivered text column can have, first fit first, and the texts that fit each.
DETECTED_TYPES = {
    "bigint": r"^[+-]?[0-9]+\z",
    "double": r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[Ii]nf(inity)?|[Nn]a[Nn])\z",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}\z",
}


def detect_types(df: DataFrame) -> dict[str, str]:
    """For each text column the first of bigint, double, date and timestamp that fits all its values, else string.

    NULL and empty values fit any type; a column without others is a string. Values aren't trimmed.
    One pass over all rows decides, so a type holds for every file and any number of rows.
    """
    def fits(c: str, kind: str, pattern: str) -> Column:
        value = F.col(f"`{c}`")
        readable = value.rlike(pattern) & (F.lit(True) if kind == "double" else value.try_cast(kind).isNotNull())
        return F.bool_and(F.when(value != "", readable)).alias(f"{kind} {c}")

    found = df.agg(*[fits(c, kind, p) for c in df.columns for kind, p in DETECTED_TYPES.items()]).first()
    return {c: next((kind for kind in DETECTED_TYPES if found[f"{kind} {c}"]), "string") for c in df.columns}


def as_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Text columns cast to detected types; empty values of all but string columns are NULL."""
    typed = lambda c, kind: F.col(f"`{c}`") if kind == "string" else F.nullif(F.col(f"`{c}`"), F.lit("")).cast(kind)
    return df.select(*[typed(c, kind).alias(c) for c, kind in types.items()])


def plain_number(c: Column) -> Column:
    """Text of a double in plain decimal notation: ``123456789.0``, ``258388.6``, ``0.00000003``.

    The digits are those of the number's shortest text; an exponent only moves the point.
    """
    text = c.cast("string")
    sign, whole, rest, power = (F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i) for i in (1, 2, 3, 4))
    digits = F.concat(whole, F.regexp_replace(rest, "0+$", ""))
    shift = power.try_cast("int")
    point = shift + 1
    after = F.when(F.length(digits) > point, F.substr(digits, point + 1)).otherwise("0")
    large = F.concat(sign, F.rpad(F.left(digits, point), point, F.lit("0")), F.lit("."), after)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -shift - 1), digits)
    return F.when(shift.isNull(), text).when(shift >= 0, large).otherwise(small)


def _utc_text(c: Column) -> Column:
    """Text of a timestamp in UTC, whatever the session's time zone and its clock changes."""
    micros = F.unix_micros(c)
    seconds = F.floor(micros / F.lit(1_000_000).cast("decimal(7,0)")).cast("long")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int"))
    clock = F.pmod(seconds, F.lit(86400))
    parts = [F.floor(clock / 3600), F.floor(clock / 60) % 60, clock % 60]
    time = F.concat_ws(":", *[F.lpad(p.cast("string"), 2, "0") for p in parts])
    fraction = F.lpad(F.pmod(micros, F.lit(1_000_000)).cast("string"), 6, "0")
    return F.when(c.isNotNull(), F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "), time, F.lit("."), fraction))


def as_text(df: DataFrame) -> DataFrame:
    """Every column rendered as export text, names and order kept."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        dt = field.dataType
        if isinstance(dt, T.StringType):
            out = c
        elif isinstance(dt, T.DateType):
            out = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(dt, T.TimestampType):
            out = _utc_text(c)
        elif isinstance(dt, T.TimestampNTZType):
            out = F.date_format(c, TIMESTAMP_FORMAT)
        elif isinstance(dt, (T.DoubleType, T.FloatType)):
            out = plain_number(c.cast("double"))
        else:
            out = c.cast("string")
        cols.append(out.alias(field.name))
    return df.select(*cols)


def export_csv(df: DataFrame, folder: str, order_by: list[str | Column] | None = None) -> str:
    """Write ``df`` as exactly one CSV file into ``folder``; return the file's path.

    The folder is replaced in full on each export (Spark's overwrite mode) and then holds the
    one CSV file and the job's success marker. No row passes through the driver. An empty
    result still gets its header line.

    In a folder that all machines reach by its path, tasks write parts in order and then copy each
    to its place in the one file. Other storage can't write a file at several places: there, rows are
    sorted and formatted in parallel, and one task puts the lines into the file by their number.
    """
    spark, out = df.sparkSession, as_text(df.orderBy(*order_by) if order_by else df)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    uri = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    if uri.getScheme() == "file":
        out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(folder)
        _join_parts(spark, uri.getPath(), out.columns)
        return spark.read.text(folder).inputFiles()[0]
    place = "__place"
    numbered = out.select(F.monotonically_increasing_id().alias(place), *[F.col(f"`{c}`") for c in out.columns])
    one = numbered.repartition(1).sortWithinPartitions(place).drop(place)
    one.write.mode("overwrite").options(**WRITE_OPTIONS).csv(folder)
    return spark.read.text(folder).inputFiles()[0]


def _join_parts(spark: SparkSession, folder: str, columns: list[str]) -> None:
    """Make one file of the CSV parts just written to ``folder``, each copied to its place by a task."""
    parts = sorted((p for p in os.listdir(folder) if p.startswith("part-")), key=lambda p: int(p.split("-")[1]))
    if len(parts) == 1:
        return
    whole = f"{folder}/_joined"  # readers skip names that start so
    with open(f"{folder}/{parts[0]}", "rb") as first, open(whole, "wb") as file:
        header = file.write(b"".join(islice(first, 1 + "".join(columns).count("\n"))))
    places, end = [], header
    for part in parts:
        places.append((f"{folder}/{part}", end))
        end += os.path.getsize(f"{folder}/{part}") - header

    def copy(place: tuple[str, int]) -> None:
        with open(place[0], "rb") as part, open(whole, "r+b") as file:
            part.seek(header)
            file.seek(place[1])
            shutil.copyfileobj(part, file, 1 << 20)

    spark.sparkContext.parallelize(places, len(places)).foreach(copy)
    for part in parts:
        os.remove(f"{folder}/{part}")
        if os.path.exists(f"{folder}/.{part}.crc"):
            os.remove(f"{folder}/.{part}.crc")
    os.rename(whole, f"{folder}/{parts[0]}")


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text file, one row per line, as column ``line``."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def read_export(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read an exported CSV file back with the export's own quoting rules.

    An unquoted empty field is NULL and a quoted one (``""``) the empty string. The CSV
    reader only tells them apart when the text standing for NULL is not the empty string, so
    a control character that exports never contain stands in for it while parsing.
    """
    reader = spark.read.options(**READ_OPTIONS).option("nullValue", "\u0000").option("emptyValue", "")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
