"""N-gram Jaccard join: documents whose sets of word n-grams overlap by a given share.

MinHash values are cut into bands; documents that agree on a band meet in its bucket. Exact
copies are taken together first, so a bucket holds different texts only. Members of a bucket are
compared on their full n-gram sets, many at a time; large buckets are split into cells of two
blocks each. Cells return counts and group links per document, never pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from wellspring.llm.batches import (
    WORDS,
    bitmap,
    in_bitmap,
    mix,
    ngram_hashes,
    slices,
    stored,
    tokens,
    with_result,
    word_hashes,
)
from wellspring.operators.graph import connected_components

SIGNATURE = StructType(
    [StructField("content", BinaryType()), StructField("n_grams", LongType()), StructField("bands", ArrayType(LongType()))]
)


def choose_bands(threshold: float, recall: float = 0.9995, most_hashes: int = 64) -> tuple[int, int]:
    """(bands, rows per band) that find pairs at ``threshold`` with probability ``recall``.

    More rows per band let fewer unlike pairs meet, so the most rows are taken that still reach
    the recall with at most ``most_hashes`` hash functions.
    """
    for rows in range(most_hashes, 0, -1):
        bands = int(np.ceil(np.log(1 - recall) / np.log1p(-(threshold**rows)))) if threshold < 1 else 1
        if bands * rows <= most_hashes:
            return bands, rows
    return most_hashes, 1


def _grams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    codes, starts, words = tokens(texts, WORDS)
    return ngram_hashes(word_hashes(words)[codes], starts, n)


def _signatures(texts: pa.Array, n: int, bands: int, rows: int) -> list[pa.Array]:
    grams, at = _grams(texts, n)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    count = np.diff(at)
    full = np.flatnonzero(count)
    keys = np.zeros((len(full), bands), np.uint64)
    rng = np.random.default_rng(11)
    factors = rng.integers(1, 1 << 32, (bands, rows), dtype=np.uint64).astype(np.uint32) | np.uint32(1)
    shifts = rng.integers(0, 1 << 32, (bands, rows), dtype=np.uint64).astype(np.uint32)
    if len(full):
        for b in range(bands):
            for r in range(rows):
                least = np.minimum.reduceat(short * factors[b, r] + shifts[b, r], at[:-1][full])
                keys[:, b] = mix(keys[:, b] ^ least.astype(np.uint64) ^ np.uint64((b * rows + r + 1) << 32))
    out = np.zeros((len(count), bands), np.int64)
    out[full] = keys.view(np.int64)
    content = [
        hashlib.blake2b(b" ".join(t.encode().translate(WORDS).split()), digest_size=16).digest() if c else None
        for t, c in zip(texts.to_pylist(), count.tolist())
    ]
    offsets = pa.array(np.arange(len(count) + 1, dtype=np.int32) * bands)
    return [pa.array(content, pa.binary()), pa.array(count, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(out.ravel()))]


def _sets(rows: DataFrame, id_column: str, wanted: np.ndarray, n: int) -> DataFrame:
    """The sorted distinct n-grams of the documents that may be wanted, as 32-bit hashes in bytes."""
    chosen = rows.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            part = part.filter(pa.array(in_bitmap(chosen.value, part.column(0).to_numpy(zero_copy_only=False))))
            if part.num_rows:
                grams, at = _grams(part.column(1), n)
                short = (grams >> np.uint64(32)).astype(np.uint32)
                sets = [np.unique(short[a:b]).tobytes() for a, b in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], names=["first", "grams"])

    known = rows.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("first"), "text")
    return known.mapInArrow(run, "first long, grams binary")


def _overlaps(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Sizes of all intersections, from a matrix of sets by n-grams handled some columns at a time."""
    if len(sets) == 2:
        both = np.intersect1d(sets[0], sets[1], assume_unique=True).size
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[gram] > 1
    everywhere = int((count == len(sets)).sum())
    shared &= count[gram] < len(sets)
    owner, gram = owner[shared], np.unique(gram[shared], return_inverse=True)[1]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    out = np.full((len(sets), len(sets)), everywhere, np.float32)
    for a in range(0, int(gram.max(initial=-1)) + 1, columns):
        low, high = np.searchsorted(gram, (a, a + columns))
        part = np.zeros((len(sets), columns), np.float32)
        part[owner[low:high], gram[low:high] - a] = 1
        out += part @ part.T
    return out


def _compare(cell: list[dict], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For each member of a cell: how many documents it links to here, and the smallest member of its group."""
    sets = [np.frombuffer(m["grams"], np.uint32) for m in cell]
    size = np.array([len(s) for s in sets])
    both = _overlaps(sets)
    linked = both >= threshold * (size[:, None] + size[None, :] - both) - 1e-6
    np.fill_diagonal(linked, False)
    block = np.array([m["block"] for m in cell])
    if cell[0]["low"] != cell[0]["high"]:
        linked &= block[:, None] != block[None, :]
    # A pair that already met in an earlier band was counted there.
    bands = np.array([m["bands"] for m in cell])
    fresh = linked.copy()
    for b in range(cell[0]["band"]):
        fresh &= bands[:, b][:, None] != bands[:, b][None, :]
    copies = np.array([m["copies"] for m in cell], np.int64)
    links = fresh @ copies
    first = np.array([m["first"] for m in cell])
    group = first.copy()
    while True:
        least = np.minimum(group, np.where(linked, group[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (least == group).all():
            return links, group
        group = least


def _links(members: DataFrame, threshold: float) -> DataFrame:
    """Compare the members of each cell; cells arrive as neighbouring rows."""
    names = ["first", "links", "group"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell: list[dict] = []
        done: list[tuple[int, int, int]] = []

        def finish() -> None:
            if len(cell) > 1:
                links, group = _compare(cell, threshold)
                done.extend((m["first"], int(n), int(g)) for m, n, g in zip(cell, links, group) if n or g != m["first"])
            cell.clear()

        for batch in batches:
            for row in batch.to_pylist():
                if cell and any(cell[0][k] != row[k] for k in ("key", "band", "low", "high")):
                    finish()
                cell.append(row)
            if len(done) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*done)], names=names)
                done.clear()
        finish()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*done)], names=names)

    cell = ["key", "band", "low", "high"]
    return members.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(run, "first long, links long, group long")


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9995,
    block_rows: int = 1024,
    block_grams: int = 4_000_000,
) -> DataFrame:
    """One row per document: its id, ``class_id`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their sets of word n-grams is at least
    ``threshold``; ``n_links`` counts a document's links, exact copies included, and ``class_id``
    is the smallest id among the documents reachable over links. A text of fewer than ``n``
    words is one n-gram. Pairs at the threshold are found with probability ``recall``, more
    similar ones with a higher one.

    Texts without words (NULL, empty, marks only) have no links and form a class of their own.
    Rows with a NULL id count as copies of equal texts; a class without any id has a NULL
    ``class_id``. Rows that repeat an id with equal texts are linked with each other.
    """
    bands, rows = choose_bands(threshold, recall)
    texts = docs.select(F.col(id_column), "text")
    signed = with_result(texts, "near", SIGNATURE, lambda t: _signatures(t, n, bands, rows), keep=[id_column])
    signed = stored(signed.select(F.col(id_column).cast("long").alias("doc"), F.col(id_column), "near.*"), "ngram_signatures")
    distinct = stored(
        signed.where("content IS NOT NULL")
        .groupBy("content")
        .agg(F.min("doc").alias("first"), F.count("*").alias("copies"), F.max("n_grams").alias("n_grams"), F.max("bands").alias("bands")),
        "ngram_distinct_texts",
    )
    placed = distinct.where("first IS NOT NULL").select("first", "n_grams", F.posexplode("bands").alias("band", "key"))
    buckets = stored(
        placed.groupBy("band", "key")
        .agg(F.count("*").alias("members"), F.sum("n_grams").alias("size"))
        .where("members > 1")
        .select("band", "key", F.ceil(F.greatest(F.col("members") / block_rows, F.col("size") / block_grams)).alias("blocks")),
        "ngram_buckets",
    )
    meeting = stored(placed.select("first", "band", "key").join(buckets, ["band", "key"]), "ngram_meetings")
    sets = _sets(docs, id_column, bitmap(meeting, "first"), n).dropDuplicates(["first"])
    members = (
        meeting.groupBy("first")
        .agg(F.collect_list(F.struct("band", "key", "blocks")).alias("meets"))
        .join(distinct.select("first", "copies", "bands"), "first")
        .join(sets, "first")
        .select("first", "copies", "bands", "grams", F.explode("meets").alias("m"))
        .select("first", "copies", "bands", "grams", "m.*")
        .withColumn("block", F.pmod(F.xxhash64("first"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .drop("other", "blocks")
    )
    found = stored(_links(members, threshold), "ngram_links")
    nodes = found.select(F.col("first").alias("node")).distinct()
    edges = found.select(F.col("first").alias("src"), F.col("group").alias("dst"))
    groups = connected_components(nodes, edges)
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    classes = stored(
        distinct.select("content", "first", "copies")
        .join(links, "first", "left")
        .join(groups.withColumnRenamed("node", "first"), "first", "left")
        .select(
            "content",
            F.coalesce("component", "first").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        ),
        "ngram_classes",
    )
    return signed.join(classes, "content", "left").select(
        F.col(id_column),
        F.when(F.col("content").isNull(), F.col("doc")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
