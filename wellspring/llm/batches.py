"""Shared helpers: whole texts through Arrow in bounded slices, words as integer codes, stored tables.

Texts reach Python as Arrow batches and are handled in slices of a few megabytes, so a worker's
memory depends on the slice and on the longest single text, not on the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wellspring.session import run_root

SLICE_BYTES = 6 << 20


def _table(keep: Callable[[int], bool]) -> bytes:
    """Byte translation: A-Z to lower case, bytes that ``keep`` refuses to a space."""
    lower = [b + 32 if 65 <= b <= 90 else b for b in range(256)]
    return bytes(b if keep(b) else 32 for b in lower)


#: Words of letters and digits: everything else below 128 separates them.
WORDS = _table(lambda b: 48 <= b <= 57 or 97 <= b <= 122 or b >= 128)
#: Words between white space, lower-cased.
SPACED = _table(lambda b: True)
#: Words between white space as they are.
EXACT = bytes(range(256))


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one slice hold about ``most`` bytes (a longer text stands alone)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        if not len(sizes):
            continue
        part = (np.cumsum(sizes, dtype=np.int64) - sizes) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(a, b - a)


def tokens(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts into words: (codes of all words, where each text's words start, the distinct words).

    ``table`` is one of the byte translations above. A NULL text has no words. The second array
    has one entry more than there are texts.
    """
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    plain = b"" if data is None else data[int(at[0]) : int(at[-1])].to_pybytes().translate(table)
    own = pa.py_buffer((at - at[0]).astype(np.int32))
    split = pc.ascii_split_whitespace(pa.Array.from_buffers(pa.string(), len(texts), [None, own, pa.py_buffer(plain)]))
    coded = split.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    starts = split.offsets.to_numpy().astype(np.int64)
    empty = pc.index(coded.dictionary, pa.scalar("", pa.string())).as_py()
    if empty >= 0:  # white space at the start or end of a text leaves an empty word
        kept = codes != empty
        starts = np.concatenate(([0], np.cumsum(kept)))[starts]
        codes = codes[kept]
    return codes, starts, coded.dictionary


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: pa.Array) -> np.ndarray:
    """A stable 64-bit hash of each distinct word."""
    if not len(words):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(np.asarray(words.to_numpy(zero_copy_only=False), dtype=object), categorize=False)


def owners(starts: np.ndarray) -> np.ndarray:
    """For each word the index of its text."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))


def ngram_hashes(hashes: np.ndarray, starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of the texts, and where each text's n-grams start.

    A text of fewer than ``n`` words, but not none, has one n-gram of all its words.
    """
    count = np.diff(starts)
    out = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    at = np.concatenate(([0], np.cumsum(out)))
    first = np.arange(at[-1]) - np.repeat(at[:-1] - starts[:-1], out)
    last = np.repeat(starts[1:], out)
    value = np.full(len(first), 0x9E3779B97F4A7C15, np.uint64)
    padded = np.concatenate((hashes, np.zeros(n, np.uint64)))
    for k in range(n):
        inside = first + k < last
        value = np.where(inside, (value ^ padded[first + k]) * np.uint64(0x100000001B3) + np.uint64(k + 1), value)
    return mix(value), at


def with_result(
    docs: DataFrame,
    name: str,
    kind: StructType,
    work: Callable[[pa.Array], list[pa.Array]],
    text: str = "text",
    keep: list[str] | None = None,
    most: int = SLICE_BYTES,
) -> DataFrame:
    """Append a struct column computed from whole texts.

    ``work`` maps a slice of texts to one Arrow array per field of ``kind``. ``keep`` names the
    input columns to return (all by default). An input column called ``name`` is replaced.
    """
    columns = [c for c in (docs.columns if keep is None else keep) if c.lower() != name.lower()]
    docs = docs.select(*dict.fromkeys([*columns, text]))
    schema = StructType([docs.schema[c] for c in columns] + [StructField(name, kind, False)])
    fields = [f.name for f in kind.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, most):
            made = pa.StructArray.from_arrays(work(part.column(text)), names=fields)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), made], names=[*columns, name])

    return docs.mapInArrow(run, schema)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back: later steps start from there."""
    spark: SparkSession = df.sparkSession
    path = f"{run_root(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bitmap(keys: DataFrame, column: str, bits: int = 27) -> np.ndarray:
    """A bit for each possible value of the low ``bits`` bits of a long column, set if it occurs.

    The result has a fixed size (16 MB by default) whatever the input. It lets most rows without
    a partner be left out before a shuffle; an exact join must follow, as different keys share bits.
    """
    at = F.col(column).bitwiseAND(F.lit((1 << bits) - 1)) + 1
    rows = (
        keys.where(F.col(column).isNotNull())
        .groupBy(F.bitmap_bucket_number(at).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("set"))
    )
    out = np.zeros(1 << (bits - 3), np.uint8)
    for row in rows.toLocalIterator():
        part = np.frombuffer(bytes(row["set"]), np.uint8)
        at_byte = (row["bucket"] - 1) * len(part)
        out[at_byte : at_byte + len(part)] = part
    return out


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the 64-bit keys may occur."""
    low = keys.astype(np.uint64) & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[(low >> np.uint64(3)).astype(np.int64)] >> (low & np.uint64(7)).astype(np.uint8)) & 1 == 1
