"""Best-fit packing of tokenised documents into training sequences under several capacities.

A piece of a document takes tokens, one place in the document count, and attention cost (its
length squared). All three follow from its length, so pieces are packed as lengths with counts:
longest first, each length goes to the open sequences whose residual capacities match it best by
weighted dot product or residual norm. That plan has a bounded size however many documents there
are; Spark then hands each piece the place that its rank within its length points to.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wellspring.llm.batches import slices, stored

#: Weights of tokens, document count and attention cost where a sequence is chosen. Tokens come first; the
#: others tell apart sequences with like room, which doesn't cost sequences.
WEIGHTS = (1.0, 0.1, 0.1)

PIECES = "piece int, start long, length long, ids_crc32 long"


#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class ByteLevelTokenizer:
    """Token ids of texts as little-endian bytes, from a byte-level BPE tokenizer's JSON definition.

    Texts are encoded by tiktoken, which gives the same ids several times faster; those that hold
    a special token's text are left to the tokenizers library.
    """

    def __init__(self, definition: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.full = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.full.get_added_tokens_decoder().values()]
        byte = _byte_of()
        ranks = {bytes(byte[c] for c in t): i for t, i in self.full.get_vocab().items() if t not in self.special}
        self.plain = Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return array("I", self.full.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self.plain.encode_ordinary(text)).tobytes()


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, id_column: str = "doc_id", end: int = 0) -> DataFrame:
    """Tokenise whole texts, end each with the id ``end``, and cut only longer ones into pieces.

    All pieces but a document's first are full. Returns the id, ``piece`` (from 0), ``start``,
    ``length`` and ``ids_crc32`` (of the little-endian 32-bit ids). A NULL text counts as empty.
    ``tokenizer_path`` names the JSON definition of a byte-level BPE tokenizer whose ids follow the
    order of its merges; it is sent to the workers.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())
    last = np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for part in slices(batches, "text"):
            tokenizer = tokenizer or ByteLevelTokenizer(content.value)
            rows, made = [], []
            for i, text in enumerate(part.column(1).to_pylist()):
                ids = tokenizer.encode(text or "") + last
                total = len(ids) // 4
                edges = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                    rows.append(i)
                    made.append((k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            values = [pa.array(x, t) for x, t in zip(zip(*made), kinds)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(rows)), *values], names=[id_column, "piece", "start", "length", "ids_crc32"]
            )

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, "text").mapInArrow(run, f"`{id_column}` {kind}, {PIECES}")


def plan_packing(
    lengths: dict[int, int],
    capacities: tuple[float, float, float],
    weights: tuple[float, float, float] = WEIGHTS,
    rule: str = "norm",
) -> np.ndarray:
    """Places for ``lengths`` (length to count): rows of (length, first rank, count, first sequence, offset).

    The pieces of a length, ranked from 0, go to consecutive sequences from ``first sequence`` at
    ``offset``. ``capacities`` bound tokens, pieces and attention cost of a sequence; none is ever
    exceeded. Among open sequences with room for a piece, ``rule`` "dot" takes the largest
    weighted dot product of residual capacities and the piece, "norm" the smallest weighted norm
    of what would remain, both in shares of the capacities.
    """
    room = np.array(capacities, float)
    weight = np.array(weights, float)
    left = np.zeros((0, 3))  # residual capacities of groups of sequences in the same state
    first, count = np.zeros(0, np.int64), np.zeros(0, np.int64)
    opened, out = 0, []
    for length in sorted(lengths, reverse=True):
        size = np.array([length, 1.0, float(length) ** 2])
        if (size > room).any():
            raise ValueError(f"a piece of {length} tokens exceeds a capacity")
        rank, todo = 0, lengths[length]
        while todo:
            fits = np.flatnonzero((left >= size).all(axis=1))
            if len(fits):
                if rule == "dot":
                    value = -((left[fits] / room) * (size / room)) @ weight
                else:
                    value = (((left[fits] - size) / room) ** 2) @ weight
                g = fits[np.argmin(value)]
                used = min(todo, int(count[g]))
                out.append((length, rank, used, first[g], capacities[0] - left[g, 0]))
                state, at = left[g] - size, first[g]
                first[g], count[g] = first[g] + used, count[g] - used
                rank, todo = rank + used, todo - used
            else:
                # As many new sequences as this length fills; each state is filled in turn.
                each = int(min(room // size))
                used = max(1, todo // each)
                state, at = room - size, opened
                out.append((length, rank, used, at, 0))
                opened, rank, todo = opened + used, rank + used, todo - used
            same = np.flatnonzero((left == state).all(axis=1) & (first + count == at))
            if len(same):
                count[same[0]] += used
            else:
                left, first, count = np.vstack((left, state)), np.append(first, at), np.append(count, used)
            useful = (count > 0) & (left[:, 0] > 0) & (left[:, 1] > 0)
            left, first, count = left[useful], first[useful], count[useful]
    return np.array(out, np.int64).reshape(-1, 5)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    tokens: int = 2048,
    documents: int | None = None,
    attention: float | None = None,
    weights: tuple[float, float, float] = WEIGHTS,
    rule: str = "norm",
    id_column: str = "doc_id",
    bucket_rows: int = 20_000,
) -> DataFrame:
    """Pack all documents into few sequences of at most ``tokens`` tokens.

    ``documents`` and ``attention`` bound the pieces and the attention cost of a sequence; by
    default they allow whatever its tokens allow. Returns the columns of :func:`token_pieces`
    with ``sequence_id`` and ``offset``; the pieces of a sequence fill it from 0 without gaps.
    NULL and empty texts are documents of one token. Repeated rows are packed as often as they occur.
    """
    capacities = (tokens, documents or tokens, attention or float(tokens) ** 2)
    pieces = stored(token_pieces(docs, tokenizer_path, tokens, id_column), "token_pieces")
    counts = pieces.groupBy("length").agg(F.count("*").alias("n")).collect()  # at most ``tokens`` rows
    plan = plan_packing({r["length"]: r["n"] for r in counts}, capacities, weights, rule)
    # Rank the pieces of each length: those of a frequent length are ranked in buckets, which are then put in a row.
    buckets = docs.sparkSession.createDataFrame([(r["length"], 1 + r["n"] // bucket_rows) for r in counts], "length long, buckets long")
    placed = pieces.join(F.broadcast(buckets), "length").withColumn(
        "bucket", F.pmod(F.xxhash64(id_column, "piece"), F.col("buckets"))
    )
    before = (
        placed.groupBy("length", "bucket")
        .agg(F.count("*").alias("n"))
        .withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n"))
        .drop("n")
    )
    within = Window.partitionBy("length", "bucket").orderBy(id_column, "piece")
    ranked = (
        placed.withColumn("nth", F.row_number().over(within))
        .join(before, ["length", "bucket"])
        .withColumn("rank", F.col("before") + F.col("nth") - 1)
        .select(*pieces.columns, "rank")
    )
    return _give_places(ranked, plan)


def _give_places(ranked: DataFrame, plan: np.ndarray) -> DataFrame:
    """Replace the rank of each piece within its length by its sequence and offset."""
    order = np.lexsort((plan[:, 1], plan[:, 0]))
    places = ranked.sparkSession.sparkContext.broadcast(plan[order])
    columns = [c for c in ranked.columns if c != "rank"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = places.value
        wide = int((plan[:, 1] + plan[:, 2]).max(initial=0)) + 1
        keys = plan[:, 0] * wide + plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            row = plan[np.searchsorted(keys, length * wide + rank, side="right") - 1]
            made = [pa.array(row[:, 3] + rank - row[:, 1]), pa.array(row[:, 4])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), *made], names=[*columns, "sequence_id", "offset"]
            )

    kinds = [StructField("sequence_id", LongType()), StructField("offset", LongType())]
    return ranked.mapInArrow(run, StructType([ranked.schema[c] for c in columns] + kinds))
