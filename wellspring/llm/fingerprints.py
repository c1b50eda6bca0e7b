"""Homomorphic document fingerprints: sums of wide vectors hashed from paragraphs.

The vector of a paragraph has two parts. Four 64-bit lanes hold a cryptographic hash of its bytes
and are summed modulo 2**64: they decide equality. 128 lanes of 16 bits count its word trigrams
with random signs, summed modulo 2**16: their angle shows how much two texts share. A document's
fingerprint is the sum over its paragraphs, so their order doesn't matter, and a paragraph is
inserted or deleted by adding or subtracting its vector.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from wellspring.llm.batches import EXACT, ngram_hashes, owners, slices, tokens, word_hashes

STRONG, LANES, GRAM = 4, 128, 3

#: The most buckets that neighbouring documents are cut into: their first ids are sent to all workers.
#: Larger tables have larger buckets, which are sorted and read as streams.
MOST_BUCKETS = 20_000


def fingerprints(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The strong lanes and the trigram lanes of whole texts, a row per text.

    Paragraphs end with line feeds; empty ones count for nothing, so NULL, empty and blank texts
    have the zero fingerprint.
    """
    texts = pc.fill_null(texts.cast(pa.string()), "")
    split = pc.split_pattern(texts, "\n")
    paragraphs = split.flatten()
    at = split.offsets.to_numpy().astype(np.int64)
    doc = owners(at - at[0])
    digests = b"".join(
        hashlib.blake2b(p, digest_size=8 * STRONG).digest() if p else bytes(8 * STRONG)
        for p in paragraphs.cast(pa.binary()).to_pylist()
    )
    sums = np.cumsum(np.frombuffer(digests, np.uint64).reshape(-1, STRONG), axis=0, dtype=np.uint64)
    sums = np.concatenate((np.zeros((1, STRONG), np.uint64), sums))
    strong = sums[at[1:] - at[0]] - sums[at[:-1] - at[0]]

    codes, starts, words = tokens(paragraphs, EXACT)
    grams, gram_at = ngram_hashes(word_hashes(words)[codes], starts, GRAM)
    lane = doc[owners(gram_at)] * LANES + (grams % np.uint64(LANES)).astype(np.int64)
    sign = (grams >> np.uint64(63)).astype(np.int64) * 2 - 1
    counts = np.bincount(lane, weights=sign, minlength=len(texts) * LANES).astype(np.int64)
    return strong, counts.astype(np.uint16).reshape(-1, LANES)


def add(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of texts after the paragraphs of ``b`` were inserted into ``a``."""
    return a[0] + b[0], a[1] + b[1]


def subtract(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of texts after the paragraphs of ``b`` were deleted from ``a``."""
    return a[0] - b[0], a[1] - b[1]


def as_text(prints: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """Hexadecimal form, strong lanes first."""
    return [s.tobytes().hex() + w.tobytes().hex() for s, w in zip(*prints)]


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Estimated share of common word trigrams, 0 to 1: the cosine of the trigram lanes.

    Equal fingerprints have 1. The estimate's standard deviation is about 0.09.
    """
    x, y = (p[1].view(np.int16).astype(np.float64) for p in (a, b))
    norm = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    value = np.clip((x * y).sum(axis=1) / np.maximum(norm, 1e-9), 0, 1)
    return np.where((a[0] == b[0]).all(axis=1) & (a[1] == b[1]).all(axis=1), 1.0, value)


def with_next_text(docs: DataFrame, id_column: str = "doc_id", text: str = "text", bucket_rows: int = 4000) -> DataFrame:
    """Documents in the order of their ids, cut into buckets of neighbours that can be read one by one.

    Returns ``bucket``, ``trailing``, the id and the text, sorted by bucket. The row after each
    document of a bucket is the next document; a trailing row only serves as such, for the last
    document of its bucket. The first document follows the last. NULL ids come first, equal ids
    are ordered by text.
    """
    key = F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63)))
    rows = docs.select(key.alias("key"), F.col(id_column), F.col(text).alias("text"))
    buckets = min(1 + rows.count() // bucket_rows, MOST_BUCKETS)
    shares = [i / buckets for i in range(buckets)]
    cuts = rows.agg(F.min("key"), F.percentile_approx("key", shares, max(10_000, 10 * buckets))).first()
    first = np.unique(np.array([cuts[0], *(cuts[1] or [])] if cuts[0] is not None else [0], np.int64))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            bucket = np.searchsorted(first, keys, side="right") - 1
            heads = np.flatnonzero(first[bucket] == keys)
            at = np.concatenate((np.arange(len(keys)), heads))
            bucket = np.concatenate((bucket, (bucket[heads] - 1) % len(first)))
            trailing = np.arange(len(at)) >= len(keys)
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket), pa.array(trailing), *(c.take(pa.array(at)) for c in batch.columns)],
                names=["bucket", "trailing", *batch.schema.names],
            )

    schema = StructType([StructField("bucket", LongType()), StructField("trailing", BooleanType()), *rows.schema.fields])
    placed = rows.mapInArrow(place, schema).repartition("bucket")
    return placed.sortWithinPartitions("bucket", "trailing", "key", "text").drop("key")


def compare_with_next(
    docs: DataFrame, edit: Callable[[str, str], str], id_column: str = "doc_id", bucket_rows: int = 4000
) -> DataFrame:
    """Fingerprint every document, an edited form of it, and compare both and the next document.

    ``edit`` makes the edited text from a document's text and the next document's. Returns the
    id, ``n_chars`` (code points), ``edited_sha256`` (of the edited text's UTF-8 bytes),
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``. NULL texts count
    as empty; a single document is its own next.
    """
    kinds = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    ordered = with_next_text(docs, id_column, bucket_rows=bucket_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: pa.RecordBatch | None = None
        for part in slices(batches, "text"):
            rows = part if before is None else pa.concat_batches([before, part])
            before = rows.slice(rows.num_rows - 1)
            bucket = rows.column(0).to_numpy(zero_copy_only=False)
            trailing = rows.column(1).to_numpy(zero_copy_only=False)
            at = np.flatnonzero((bucket[:-1] == bucket[1:]) & ~trailing[:-1])
            if not len(at):
                continue
            texts = [t or "" for t in rows.column(3).to_pylist()]
            edited = [edit(texts[i], texts[i + 1]) for i in at.tolist()]
            own, new = fingerprints(pa.array(texts, pa.string())), fingerprints(pa.array(edited, pa.string()))
            here, after = (own[0][at], own[1][at]), (own[0][at + 1], own[1][at + 1])
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(2).take(pa.array(at)),
                    pa.array([len(texts[i]) for i in at.tolist()], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                    pa.array(as_text(here)),
                    pa.array(as_text(new)),
                    pa.array(likeness(here, new)),
                    pa.array(likeness(here, after)),
                ],
                names=[id_column, *(k.split()[0] for k in kinds.split(", "))],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    return ordered.mapInArrow(run, f"`{id_column}` {kind}, {kinds}")
