"""Language-model scores from a log-frequency Bloom filter.

Counts of words and of word pairs are quantised to steps of a logarithmic scale. An n-gram at
step q is put into one Bloom filter q times, as (n-gram, 1) to (n-gram, q); asking for step 1, 2
and so on until an answer is no gives its count back. The filter has a bounded size and is sent
to every worker. N-grams for which it has no room, the rarest, are looked up by a join with the
stored counts, so scores don't depend on how much fits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from wellspring.llm.batches import SPACED, mix, slices, stored, tokens, word_hashes

_END = np.uint64(0x5851F42D4C957F2C)
_SEGMENT_BITS = 1 << 20
_SHIFT = np.uint64(64 - 20)  # leaves the number of a bit within its segment
_PROBES = 4  # bits of each step
_SURE = 3  # steps of the lowest count: an absent n-gram passes them about once in 4096 times
_MOST_STEPS = 160
_LOWEST = (1, 2)  # lowest counts of words and of pairs
_SLICE_BYTES = 2 << 20  # scoring holds several arrays for each token
_OPEN = StructType(
    [StructField(n, LongType()) for n in ("word", "before", "pair")]
    + [StructField(n, DoubleType()) for n in ("word_n", "before_n", "pair_n")]
)


def _sequence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys of the distinct tokens, each token's number among them, where each text starts).

    Every text's words are followed by one end, the last of the distinct tokens.
    """
    codes, starts, words = tokens(texts, SPACED)
    keys = np.append(word_hashes(words) & ~np.uint64(1), _END)
    ends = starts[1:] + np.arange(len(starts) - 1)
    out = np.full(len(codes) + len(ends), len(keys) - 1, np.int64)
    is_word = np.ones(len(out), bool)
    is_word[ends] = False
    out[is_word] = codes
    return keys, out, np.concatenate(([0], ends + 1))


def _pairs(sequence: np.ndarray) -> np.ndarray:
    """Keys of each token with the one before it (an end before a text's first). Odd, while words' keys are even."""
    return mix(np.concatenate(([_END], sequence[:-1])) * np.uint64(3) + sequence) | np.uint64(1)


def count_ngrams(docs: DataFrame) -> DataFrame:
    """Counts (``key``, ``n``) of all tokens and of the token pairs that occur at least twice.

    ``step`` is the quantised count: half powers of two above the lowest stored count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            keys, sequence, _ = _sequence(part.column(0))
            pairs, times = np.unique(_pairs(keys[sequence]), return_counts=True)
            n = np.concatenate((np.bincount(sequence, minlength=len(keys)), times))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate((keys, pairs)).view(np.int64)), pa.array(n)], names=["key", "n"])

    counts = docs.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    lowest = F.when(F.col("key") % 2 == 0, _LOWEST[0]).otherwise(_LOWEST[1])
    step = _SURE + F.floor(2 * F.log2(F.col("n") / lowest) + 1e-9)
    return stored(counts.where(F.col("n") >= lowest).withColumn("step", step), "ngram_counts")


@dataclass
class LanguageModel:
    """A Bloom filter of quantised counts and what is needed to read probabilities from it."""

    tokens: int  # training tokens
    types: int  # distinct ones
    bits: np.ndarray  # segments by bytes
    values: np.ndarray  # mean count by step, of words and of pairs
    lowest: tuple[int, int]  # lowest step in the filter, of words and of pairs
    left: tuple[bool, bool]  # whether there are words and pairs below it
    known: float  # probability of all words seen in training, by their summed counts
    unknown: float  # probability of any other token
    pair_weight: float

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Approximate counts of n-grams, 0 if not in the filter: steps are asked for until one is absent."""
        flat, width = self.bits.ravel(), _SEGMENT_BITS >> 3
        # Each n-gram is asked for once, and in the order of segments, which then stay in the CPU's cache.
        keys, back = np.unique(keys, return_inverse=True)
        begin = ((keys >> np.uint64(33)) * np.uint64(len(self.bits)) >> np.uint64(31)).astype(np.int64) * width
        place, stride = _places(keys)
        steps, alive = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for _ in range(_MOST_STEPS - 1):
            for _ in range(_PROBES):
                bit = (place >> _SHIFT).view(np.int64)
                there = np.flatnonzero(flat[begin + (bit >> 3)] >> (bit & 7).astype(np.uint8) & 1)
                alive, begin, stride = alive[there], begin[there], stride[there]
                place = place[there] + stride
            if not len(alive):
                break
            steps[alive] += 1
        pair = (keys & np.uint64(1)).astype(np.int64)
        return np.where(steps < np.array(self.lowest)[pair], 0.0, self.values[pair, steps])[back]

    def token_counts(self, keys: np.ndarray, sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts in the filter of each token, of the one before it and of both as a pair."""
        count = self.counts(keys)
        return count[sequence], np.concatenate((count[-1:], count[sequence[:-1]])), self.counts(_pairs(keys[sequence]))

    def log_probability(self, word: np.ndarray, before: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """log10 probability of tokens after the ones before them, from their counts."""
        single = np.where(word > 0, word * self.known, self.unknown)
        share = np.minimum(1.0, pair / np.maximum(before, 1.0))
        return np.log10(self.pair_weight * share + (1 - self.pair_weight) * single)


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where an n-gram's first bit is and how far apart its bits are; the upper bits of a place number a bit of the segment."""
    return mix(keys + np.uint64(0xD1B54A32D192ED03)), mix(keys) | np.uint64(1)


def _filter(entries: DataFrame, segments: int) -> np.ndarray:
    """Each segment of the filter is filled by one task, and only finished segments reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, bits = -1, np.zeros(_SEGMENT_BITS, bool)

        def finished() -> pa.RecordBatch:
            packed = np.packbits(bits, bitorder="little").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([packed])], names=["segment", "bits"])

        for batch in batches:
            key, step, segment = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "step", "segment"))
            for s in np.unique(segment).tolist():
                if s != current:
                    if current >= 0:
                        yield finished()
                    current, bits[:] = s, False
                here = segment == s
                turns = step[here] * _PROBES
                turn = np.arange(turns.sum()) - np.repeat(np.cumsum(turns) - turns, turns)
                first, stride = (np.repeat(x, turns) for x in _places(key[here].view(np.uint64)))
                bits[(first + turn.astype(np.uint64) * stride >> _SHIFT).view(np.int64)] = True
        if current >= 0:
            yield finished()

    placed = entries.withColumn("segment", F.expr(f"shiftrightunsigned(shiftrightunsigned(key, 33) * {segments}L, 31)")).repartition("segment")
    out = np.zeros((segments, _SEGMENT_BITS // 8), np.uint8)
    for row in placed.sortWithinPartitions("segment").mapInArrow(run, "segment long, bits binary").toLocalIterator():
        out[row["segment"]] = np.frombuffer(bytes(row["bits"]), np.uint8)
    return out


def _by_kind(word: int, pair: int) -> Column:
    """One value for the counts of words, another for those of pairs."""
    return F.when(F.col("key") % 2 == 0, word).otherwise(pair)


def fit_language_model(counts: DataFrame, most_bytes: int = 64 << 20, pair_weight: float = 0.2) -> LanguageModel:
    """Build the model from the result of :func:`count_ngrams`.

    The filter takes as many bytes as its n-grams need, up to ``most_bytes``; beyond that the
    rarest pairs, then the rarest words stay in ``counts`` alone, where scoring looks them up. ``pair_weight`` is the share
    of the pair estimate in a probability; the rest comes from words alone.
    """
    steps = (
        counts.groupBy((F.col("key") % 2 != 0).cast("int").alias("pair"), "step")
        .agg(F.count("*").alias("kinds"), F.sum("n").alias("n"))
        .collect()
    )  # a row for each step of the scale
    words = [s for s in steps if not s["pair"]]
    total, types = sum(s["n"] for s in words), sum(s["kinds"] for s in words)
    room, fewest = int(most_bytes * 8 * np.log(2)), [_MOST_STEPS, _MOST_STEPS]
    needed = 0
    for s in sorted(steps, key=lambda s: (s["pair"], -s["step"])):
        if needed + s["kinds"] * s["step"] * _PROBES > room:
            break
        needed += s["kinds"] * s["step"] * _PROBES
        fewest[s["pair"]] = s["step"]
    scale = 2 ** ((np.arange(_MOST_STEPS) - _SURE) / 2 + 0.25)
    values = np.stack((scale * _LOWEST[0], scale * _LOWEST[1]))
    for s in steps:
        values[s["pair"], s["step"]] = s["n"] / s["kinds"]
    values[:, :_SURE] = 0
    unseen = (sum(s["kinds"] for s in words if s["step"] == _SURE) + 1) / (total + types + 2)
    segments = 1 + int(needed / np.log(2)) // _SEGMENT_BITS
    entries = counts.where(F.col("step") >= _by_kind(*fewest))
    return LanguageModel(
        tokens=total,
        types=types,
        bits=_filter(entries, segments),
        values=values,
        lowest=(fewest[0], fewest[1]),
        left=tuple(any(s["pair"] == pair and s["step"] < fewest[pair] for s in steps) for pair in (0, 1)),
        known=(1 - unseen) / max(1, total),
        unknown=unseen,
        pair_weight=pair_weight,
    )


def _frequent(counts: DataFrame, most: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The step from which on at most ``most`` words are counted, and those words with their counts."""
    words = counts.where("key % 2 = 0")
    step, seen = _MOST_STEPS, 0
    for s in sorted(words.groupBy("step").count().collect(), reverse=True):
        seen += s["count"]
        if seen > most:
            break
        step = s["step"]
    table = words.where(F.col("step") >= step).select("key", "n").toArrow()
    keys, n = (table.column(c).to_numpy() for c in ("key", "n"))
    order = np.argsort(keys.view(np.uint64))
    return step, keys.view(np.uint64)[order], n[order]


def _open_tokens(model: LanguageModel, keys: np.ndarray, sequence: np.ndarray, counts: tuple) -> tuple[np.ndarray, pa.Array]:
    """Which tokens need a count that may be outside the filter, and their n-grams with the counts known."""
    before = np.concatenate((keys[-1:], keys[sequence[:-1]]))
    asked = [(n == 0) & left for n, left in zip(counts, (model.left[0], *model.left))]
    is_open = asked[0] | asked[1] | asked[2]
    ngrams = (keys[sequence], before, _pairs(keys[sequence]))
    columns = [pa.array(k[is_open].view(np.int64)) for k in ngrams]
    columns += [pa.array(n[is_open], mask=a[is_open]) for n, a in zip(counts, asked)]
    return is_open, pa.StructArray.from_arrays(columns, names=[f.name for f in _OPEN.fields])


def _open_scores(scored: DataFrame, counts: DataFrame, model: LanguageModel) -> DataFrame:
    """Summed log10 probabilities (``row``, ``open_score``) of the tokens left open, with the stored counts."""
    of_step = [f"element_at(array({', '.join(f'{v!r}D' for v in values)}), cast(step + 1 AS int))" for values in model.values.tolist()]
    rest = counts.where(F.col("step") < _by_kind(*model.lowest)).select(
        "key", F.expr(f"CASE WHEN key % 2 = 0 THEN {of_step[0]} ELSE {of_step[1]} END").alias("value")
    )
    asked = scored.select("row", F.inline("open"))
    for name, left in zip(("word", "before", "pair"), (model.left[0], *model.left)):
        if left:
            # Tokens whose count is known need no partner; their text's number spreads them evenly.
            asked = asked.withColumn("key", F.when(F.col(f"{name}_n").isNull(), F.col(name)).otherwise(F.col("row")))
            asked = asked.join(rest, "key", "left").withColumn(f"{name}_n", F.coalesce(f"{name}_n", "value", F.lit(0.0))).drop("key", "value")
    single = F.when(F.col("word_n") > 0, F.col("word_n") * model.known).otherwise(model.unknown)
    share = F.least(F.lit(1.0), F.col("pair_n") / F.greatest(F.col("before_n"), F.lit(1.0)))
    chance = model.pair_weight * share + (1 - model.pair_weight) * single
    return asked.groupBy("row").agg(F.sum(F.log10(chance)).alias("open_score"))


def score_texts(
    docs: DataFrame, counts: DataFrame, model: LanguageModel, id_column: str = "doc_id", most_frequent: int = 200_000
) -> DataFrame:
    """Score whole texts; NULL and empty ones hold only their end.

    Returns the id, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (log10
    probability under exact add-one counts of single tokens) and ``score`` (under the model).
    Exact counts of at most ``most_frequent`` frequent words are sent to the workers; all other
    words are joined with the stored counts. Repeated rows are scored each.
    """
    step, keys, n = _frequent(counts, most_frequent)
    shared = docs.sparkSession.sparkContext.broadcast((model, keys, n))
    made = [("row", LongType()), ("n_tokens", LongType()), ("near_known", LongType()), ("near", DoubleType())]
    made += [("score", DoubleType()), ("rare", ArrayType(LongType()))]
    made += [("open", ArrayType(_OPEN))] if any(model.left) else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, frequent, n = shared.value
        row = TaskContext.get().partitionId() << 36
        for part in slices(batches, "text", _SLICE_BYTES):
            keys, sequence, starts = _sequence(part.column(1))
            at = np.minimum(np.searchsorted(frequent, keys), max(0, len(frequent) - 1))
            near = frequent[at] == keys if len(frequent) else np.zeros(len(keys), bool)
            gain = np.where(near, np.log10(n[at] + 1.0), 0.0) if len(frequent) else np.zeros(len(keys))
            far = ~near[sequence]
            add = lambda x: np.add.reduceat(x, starts[:-1])
            list_at = lambda chosen: pa.array(np.concatenate(([0], np.cumsum(chosen)))[starts].astype(np.int32))
            found = model.token_counts(keys, sequence)
            score, more = model.log_probability(*found), []
            if any(model.left):
                is_open, ngrams = _open_tokens(model, keys, sequence, found)
                score, more = np.where(is_open, 0.0, score), [pa.ListArray.from_arrays(list_at(is_open), ngrams)]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array(row + np.arange(part.num_rows)),
                    pa.array(np.diff(starts)),
                    pa.array(add((~far).astype(np.int64))),
                    pa.array(add(gain[sequence])),
                    pa.array(add(score)),
                    pa.ListArray.from_arrays(list_at(far), pa.array(keys[sequence[far]].view(np.int64))),
                    *more,
                ],
                names=[id_column, *(name for name, _ in made)],
            )
            row += part.num_rows

    schema = StructType([docs.schema[id_column], *(StructField(name, kind) for name, kind in made)])
    scored = stored(docs.select(id_column, "text").mapInArrow(run, schema), "scored_texts")
    rest = (
        scored.select("row", F.explode("rare").alias("key"))
        .join(counts.where((F.col("key") % 2 == 0) & (F.col("step") < step)).select("key", "n"), "key")
        .groupBy("row")
        .agg(F.count("*").alias("far_known"), F.sum(F.log10(F.col("n") + 1)).alias("far"))
    )
    score = F.col("score")
    if any(model.left):
        rest = rest.join(_open_scores(scored, counts, model), "row", "full")
        score = score + F.coalesce("open_score", F.lit(0.0))
    outcomes = float(np.log10(model.tokens + model.types + 1))
    return scored.join(rest, "row", "left").select(
        id_column,
        "n_tokens",
        (F.col("near_known") + F.coalesce("far_known", F.lit(0))).alias("n_known"),
        (F.col("near") + F.coalesce("far", F.lit(0.0)) - F.col("n_tokens") * outcomes).alias("base_score"),
        score.alias("score"),
    )
