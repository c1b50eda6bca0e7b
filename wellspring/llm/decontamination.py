"""Benchmark decontamination: which words of training documents also stand in benchmark items.

Each slice of training documents gets an FM-index over word codes. The benchmark's phrases are
searched in it backwards through wavelet-tree ranks, their places are read from sampled suffix
positions, and overlapping places are merged into removal spans. Words that cannot be part of a
phrase, because no benchmark phrase has them beside their neighbours, are not indexed.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from wellspring.llm.batches import WORDS, owners, tokens, with_result
from wellspring.llm.fm_index import FMIndex

SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])
RESULT = StructType(
    [
        StructField("n_words", LongType()),
        StructField("n_hit", LongType()),
        StructField("items", ArrayType(StringType())),
        StructField("spans", ArrayType(SPAN)),
    ]
)
SPAN_ARROW = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_PAIRS = 1 << 22


def _pair_slot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * 0x9E3779B1 + b * 0x85EBCA77) % _PAIRS


class Phrases:
    """All windows of ``window`` consecutive words of the items; a shorter item is one window."""

    def __init__(self, ids: list[str], texts: list[str | None], window: int):
        codes, starts, self.words = tokens(pa.array(texts, pa.string()), WORDS)
        self.codes = codes + 2  # 0 ends the index, 1 separates passages
        size = np.diff(starts)
        count = np.where(size >= window, size - window + 1, np.minimum(size, 1))
        self.item = np.repeat(np.arange(len(ids)), count)
        self.start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - starts[:-1], count)
        self.length = np.minimum(window, size)[self.item]
        self.ids = np.array(ids, dtype=object)
        self.follows = np.zeros(_PAIRS, bool)
        inside = owners(starts)
        same = inside[1:] == inside[:-1]
        self.follows[_pair_slot(self.codes[:-1][same], self.codes[1:][same])] = True
        self.shortest = np.full(len(self.words) + 2, np.iinfo(np.int64).max)
        np.minimum.at(self.shortest, self.codes[self.start], self.length)


def _find(texts: pa.Array, phrases: Phrases) -> list[pa.Array]:
    codes, starts, words = tokens(texts, WORDS)
    n_words, doc = np.diff(starts), owners(starts)
    known = pc.fill_null(pc.index_in(words, value_set=phrases.words), -2).to_numpy(zero_copy_only=False).astype(np.int64) + 2
    codes = known[codes] if len(codes) else codes
    # Runs of words that follow each other in some item, long enough for a phrase to start in them.
    joined = (codes[:-1] > 0) & (codes[1:] > 0) & (doc[1:] == doc[:-1]) & phrases.follows[_pair_slot(codes[:-1], codes[1:])]
    ends = np.flatnonzero(np.concatenate((~joined, [True]))) + 1 if len(codes) else np.zeros(0, np.int64)
    run = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    fits = (codes > 0) & (ends[run] - np.arange(len(codes)) >= phrases.shortest[codes])
    kept = np.flatnonzero(np.isin(run, np.unique(run[fits])))
    hit, pairs = np.zeros(len(codes), bool), np.zeros((0, 2), np.int64)
    if len(kept):
        slot = np.arange(len(kept)) + np.concatenate(([0], np.cumsum(np.diff(run[kept]) != 0)))
        text, place = np.ones(slot[-1] + 1, np.int64), np.zeros(slot[-1] + 1, np.int64)
        text[slot], place[slot] = codes[kept], kept
        index = FMIndex(text)
        which, at = index.locate(*index.search(phrases.codes, phrases.start, phrases.length))
        at = place[at]
        edge = np.bincount(at, minlength=len(codes) + 1) - np.bincount(
            at + phrases.length[which], minlength=len(codes) + 1
        )
        hit = np.cumsum(edge)[:-1] > 0
        pairs = np.unique(np.stack((doc[at], phrases.item[which]), axis=1), axis=0)
    n_hit = np.bincount(doc[hit], minlength=len(texts))
    items: list[list[str]] = [[] for _ in range(len(texts))]
    for d, i in pairs.tolist():
        items[d].append(phrases.ids[i])
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    for d in np.flatnonzero(n_hit).tolist():
        spans[d] = _spans(texts[d].as_py(), hit[starts[d] : starts[d + 1]])
    return [
        pa.array(n_words, pa.int64()),
        pa.array(n_hit, pa.int64()),
        pa.array([sorted(set(x)) for x in items], pa.list_(pa.string())),
        pa.array(spans, SPAN_ARROW),
    ]


def _spans(text: str, hit: np.ndarray) -> list[dict]:
    """Merge hit words into spans of code points; what stands between two hit words belongs to the span."""
    raw = text.encode()
    places = [m.span() for m in re.finditer(rb"\S+", raw.translate(WORDS))]
    edge = np.diff(np.concatenate(([0], hit.astype(np.int8), [0])))
    chars = np.concatenate(([0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)))
    return [
        {"start": int(chars[places[a][0]]), "end": int(chars[places[b - 1][1]])}
        for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1))
    ]


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    into: str = "benchmark_text",
    keep: list[str] | None = None,
    block_bytes: int = 64 << 20,
) -> DataFrame:
    """Append a struct with each document's words that lie in any occurrence of a benchmark phrase.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of letters, digits and non-ASCII
    characters, with A-Z lower-cased. A phrase is ``window`` consecutive words of one item; an
    item with fewer words, but not none, is one phrase. The struct holds ``n_words``, ``n_hit``,
    ``items`` (ids, as sorted distinct strings, of items with an occurring phrase) and ``spans``
    (merged removal spans in code points).

    NULL or wordless texts have no words and no hits; items without words or id are ignored;
    repeated rows are judged alike; an input column named like ``into`` is replaced. The
    benchmark is searched in blocks of about ``block_bytes``, so a benchmark of any size can be
    used: only one block is sent to the workers at a time.
    """
    items = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("item_id").cast("string").alias("item_id"), "text"
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() != into.lower()]
    found: DataFrame | None = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        phrases = docs.sparkSession.sparkContext.broadcast(
            Phrases([r["item_id"] for r in rows], [r["text"] for r in rows], window)
        )
        if blocks == 1:
            return with_result(docs, into, RESULT, lambda texts, p=phrases: _find(texts, p.value), keep=keep)
        before = docs if found is None else found
        columns = [*dict.fromkeys([*before.columns, "text"])]
        found = with_result(before, f"__{into}_{block}", RESULT, lambda texts, p=phrases: _find(texts, p.value), keep=columns)
        found = found.checkpoint()
    return _merged(found, [f"__{into}_{b}" for b in range(blocks)], into, keep)


def _merged(found: DataFrame, parts: list[str], into: str, keep: list[str]) -> DataFrame:
    """Union of the results of several benchmark blocks."""
    kind = StructType([StructField(into, RESULT)])

    def run(batches):
        for batch in batches:
            made = []
            for row in zip(*(batch.column(p).to_pylist() for p in parts), batch.column("text").to_pylist()):
                spans: list[dict] = []
                for s in sorted((s for r in row[:-1] for s in r["spans"]), key=lambda s: s["start"]):
                    if spans and s["start"] <= spans[-1]["end"]:
                        spans[-1] = {"start": spans[-1]["start"], "end": max(spans[-1]["end"], s["end"])}
                    else:
                        spans.append(s)
                hit = sum(len((row[-1][s["start"] : s["end"]]).encode().translate(WORDS).split()) for s in spans)
                items = sorted({i for r in row[:-1] for i in r["items"]})
                made.append({"n_words": row[0]["n_words"], "n_hit": hit, "items": items, "spans": spans})
            shape = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", SPAN_ARROW)])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(made, shape)], names=[*keep, into])

    return found.mapInArrow(run, StructType([found.schema[c] for c in keep] + kind.fields))


def contaminated(n_hit, n_words):
    """True where benchmark words make up at least a twentieth of a text."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
