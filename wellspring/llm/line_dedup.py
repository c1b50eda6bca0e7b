"""Removal of passages that repeat across documents, exact to the word.

A passage repeats if an earlier document has the same stretch of at least ``min_words`` words, so
every window of that many words within it repeats as well. Each window is named after the smallest
hash of its half windows, its anchor, which is the same wherever the window stands. Neighbouring
windows with one anchor form a cell. Where all documents with an anchor have the same cell, the
cell is compared as a whole; where their cells differ, a passage may begin or end inside, and each
window is compared by itself. So a passage is found in full whatever else its holders share.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wellspring.llm.batches import EXACT, bitmap, in_bitmap, mix, owners, slices, stored, tokens, word_hashes

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class _Stretches:
    """Two independent hashes of any stretch of words in a slice of texts, the same wherever it stands."""

    def __init__(self, texts: pa.Array):
        codes, self.starts, words = tokens(texts, EXACT)
        hashes, self.sums, self.undo = word_hashes(words), [], []
        for base in _BASES:
            hashes = mix(hashes + np.uint64(base))
            powers = np.cumprod(np.full(len(codes), base, np.uint64))
            inverse = np.full(len(codes), pow(base, -1, 1 << 64), np.uint64)
            self.sums.append(np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes[codes] * powers, dtype=np.uint64))))
            self.undo.append(np.concatenate((np.ones(1, np.uint64), np.cumprod(inverse))))

    def hash(self, start: np.ndarray, end: np.ndarray, which: int = 0) -> np.ndarray:
        sums, undo = self.sums[which], self.undo[which]
        return mix((sums[end] - sums[start]) * undo[start] ^ (end - start).astype(np.uint64))

    def cells(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(text, anchor, first word, first word of the last window) of all cells of windows of ``size`` words."""
        half = (size + 1) // 2
        doc = owners(self.starts)
        at = np.arange(max(0, len(doc) - size + 1))
        grams = np.arange(len(at) + size - half if len(at) else 0)
        least, width = self.hash(grams, grams + half), 1
        while width < size - half + 1:
            step = min(width, size - half + 1 - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        at = at[doc[at] == doc[at + size - 1]]
        doc, least = doc[at], least[at]
        new = np.ones(len(at) + 1, bool)
        new[1:-1] = (doc[1:] != doc[:-1]) | (least[1:] != least[:-1])
        edges = np.flatnonzero(new) if len(at) else np.zeros(1, np.int64)
        return doc[edges[:-1]], least[edges[:-1]], at[edges[:-1]], at[edges[1:] - 1]


def _over_texts(docs: DataFrame, work: Callable[[_Stretches, np.ndarray], list[np.ndarray]], names: list[str]) -> DataFrame:
    """Rows of long columns made from each slice of texts and its document ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            made = work(_Stretches(part.column(1)), part.column(0).to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([pa.array(m.view(np.int64)) for m in made], names=names)

    return docs.mapInArrow(run, ", ".join(f"{n} long" for n in names))


def _repeated_anchors(docs: DataFrame, size: int) -> DataFrame:
    """Anchors that several documents have, and whether their cells differ (``mixed``)."""

    def work(s: _Stretches, ids: np.ndarray) -> list[np.ndarray]:
        doc, anchor, first, last = s.cells(size)
        return [ids[doc], anchor, s.hash(first, last + size)]

    return (
        _over_texts(docs, work, ["doc", "anchor", "cell"])
        .groupBy("anchor")
        .agg(*(f(c).alias(f"{n}_{c}") for c in ("doc", "cell") for n, f in (("low", F.min), ("high", F.max))))
        .where("low_doc < high_doc")
        .select("anchor", F.expr("low_cell < high_cell").alias("mixed"))
    )


def _candidates(docs: DataFrame, repeated: np.ndarray, mixed: np.ndarray, size: int) -> DataFrame:
    """The cells and windows that may repeat elsewhere, as ranges of words with both hashes."""
    filled = docs.sparkSession.sparkContext.broadcast((repeated, mixed))

    def work(s: _Stretches, ids: np.ndarray) -> list[np.ndarray]:
        repeated, mixed = filled.value
        doc, anchor, first, last = s.cells(size)
        maybe = in_bitmap(repeated, anchor)
        doc, anchor, first, last = doc[maybe], anchor[maybe], first[maybe], last[maybe]
        times = np.where(in_bitmap(mixed, anchor), last - first + 1, 1)
        turn = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        doc, start = np.repeat(doc, times), np.repeat(first, times) + turn
        end = np.where(np.repeat(times, times) > 1, start, np.repeat(last, times)) + size
        return [s.hash(start, end), s.hash(start, end, 1), ids[doc], start - s.starts[doc], end - s.starts[doc]]

    return _over_texts(docs, work, ["hash", "check", "doc", "start", "end"])


def _join_ranges(ranges: list[tuple[int, int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def _cut(text: str, ranges: list[tuple[int, int]]) -> str:
    """``text`` without the word ranges."""
    words = [m.span() for m in re.finditer(r"[^\t-\r ]+", text)]
    kept, at = [], 0
    for a, b in _join_ranges(ranges):
        kept.append(text[at : words[a][0]])
        at = words[b][0] if b < len(words) else len(text)
    return "".join([*kept, text[at:]])


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", min_words: int = 50) -> DataFrame:
    """Remove passages of at least ``min_words`` words that an earlier document also has.

    Earlier means a smaller id: the first document keeps its passage, and a document never loses
    text for repeating itself. Passages are compared by 128 bits of hashes of their words as they
    are, so case and marks count; white space between words may differ. All columns and all other text are returned unchanged; a document
    of which nothing is left is dropped.

    Texts that are NULL, empty or too short stay as they are, and so do rows with a NULL id. Rows
    that repeat an id count as one document.
    """
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("doc"), "text")
    anchors = stored(_repeated_anchors(texts, min_words), "passage_anchors")
    repeated, mixed = bitmap(anchors, "anchor"), bitmap(anchors.where("mixed"), "anchor")
    pieces = stored(_candidates(texts, repeated, mixed, min_words), "passage_pieces")
    firsts = stored(
        pieces.groupBy("hash", "check").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high").drop("high"),
        "passage_firsts",
    )
    cuts = (
        pieces.join(firsts, ["hash", "check"])
        .where("low < doc")
        .groupBy(F.col("doc").alias("__doc"))
        .agg(F.collect_set(F.struct("start", "end")).alias("__cuts"))
    )
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, cuts = columns.index("text"), batch.column(len(columns))
            texts = batch.column(at).to_pylist()
            gone = np.zeros(len(texts), bool)
            for i in np.flatnonzero(cuts.is_valid().to_numpy(zero_copy_only=False)).tolist():
                left = _cut(texts[i], [(c["start"], c["end"]) for c in cuts[i].as_py()])
                gone[i], texts[i] = not left.strip(), left
            made = [pa.array(texts, pa.string()) if k == at else batch.column(k) for k in range(len(columns))]
            yield pa.RecordBatch.from_arrays(made, names=columns).filter(pa.array(~gone))

    joined = docs.join(cuts, docs[id_column].cast("long") == F.col("__doc"), "left").drop("__doc")
    return joined.mapInArrow(run, StructType(docs.schema.fields))
