"""Quality classifier: a kernel machine on document statistics, calibrated to probabilities.

Random Fourier features approximate a Gaussian kernel over about twenty statistics of a text.
Ridge weights come from normal equations summed over partitions; isotonic regression then turns
raw values into probabilities. Only fixed-size sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField, StructType

from wellspring.llm.batches import EXACT, tokens, with_result

RESULT = StructType([StructField("values", ArrayType(FloatType()))])
_LOWER, _UPPER, _DIGIT, _SPACE, _OTHER, _BREAK, _WIDE = range(7)
_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58], _KINDS[[9, 11, 12, 13, 32]], _KINDS[10], _KINDS[128:] = (
    _LOWER,
    _UPPER,
    _DIGIT,
    _SPACE,
    _BREAK,
    _WIDE,
)
#: Marks that ordinary prose uses between words.
_PROSE = np.isin(np.arange(256), np.frombuffer(b".,;:'\"()-", np.uint8))


def _statistics(texts: pa.Array) -> list[pa.Array]:
    """Shares of character kinds, word lengths and repetition of each text."""
    raw = [(t or "").encode() for t in texts.to_pylist()]
    size = np.array([len(t) for t in raw], np.int64)
    data = np.frombuffer(b"".join(raw), np.uint8)
    begin = np.cumsum(size) - size

    def total(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return sums[begin + size] - sums[begin]

    kinds, chars = _KINDS[data], np.maximum(size, 1)
    columns = [np.log1p(size), *(total(kinds == k) / chars for k in range(7))]
    odd = (kinds == _OTHER) & ~_PROSE[data]
    columns.append(total(odd) / chars)
    twice = np.zeros(len(data), bool)
    twice[1:] = odd[1:] & (data[1:] == data[:-1])
    columns.append(total(twice) / chars)

    codes, starts, _ = tokens(texts, EXACT)
    n = np.diff(starts)
    words, doc = np.maximum(n, 1), np.repeat(np.arange(len(n)), n)
    wide = int(codes.max(initial=0)) + 1

    def distinct(keys: np.ndarray, doc: np.ndarray) -> np.ndarray:
        order = np.lexsort((keys, doc))
        k, d = keys[order], doc[order]
        new = np.concatenate(([True], (k[1:] != k[:-1]) | (d[1:] != d[:-1]))) if len(k) else np.zeros(0, bool)
        return np.bincount(d[new], minlength=len(n))

    same = doc[1:] == doc[:-1]
    pairs = codes[:-1] * wide + codes[1:]
    columns += [
        np.log1p(n),
        n / chars,
        distinct(codes, doc) / words,
        distinct(pairs[same], doc[1:][same]) / words,
        np.bincount(doc[1:][same & (codes[1:] == codes[:-1])], minlength=len(n)) / words,
    ]
    table = np.stack(columns, axis=1).astype(np.float32)
    at = np.arange(len(n) + 1, dtype=np.int32) * table.shape[1]
    return [pa.ListArray.from_arrays(pa.array(at), pa.array(table.ravel()))]


def text_statistics(docs: DataFrame, into: str = "statistics", keep: list[str] | None = None) -> DataFrame:
    """Append a struct whose ``values`` describe each whole text; NULL and empty texts give zeros."""
    return with_result(docs, into, RESULT, _statistics, keep=keep)


@dataclass
class QualityModel:
    """Fitted scaling, random features, ridge weights and calibration steps."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    levels: np.ndarray
    chances: np.ndarray

    def features(self, values: np.ndarray) -> np.ndarray:
        scaled = np.clip((values - self.centre) / self.scale, -8, 8)
        waves = np.cos(scaled @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.concatenate((waves, np.ones((len(values), 1))), axis=1)

    def raw(self, values: np.ndarray) -> np.ndarray:
        return self.features(values) @ self.weights

    def score(self, values: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(values), self.levels, self.chances)


def _table(column: pa.Array) -> np.ndarray:
    flat = column.field("values").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _isotonic(at: np.ndarray, good: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Pool neighbouring cells until their means rise."""
    means: list[list[float]] = []
    for g, n in zip(good, count):
        means.append([g, n, 1])
        while len(means) > 1 and means[-2][0] * means[-1][1] >= means[-1][0] * means[-2][1]:
            g2, n2, k2 = means.pop()
            means[-1] = [means[-1][0] + g2, means[-1][1] + n2, means[-1][2] + k2]
    return np.maximum.accumulate(np.concatenate([np.full(k, (g + 0.5) / (n + 1)) for g, n, k in means]))


def fit_quality(labelled: DataFrame, label: str, into: str = "statistics", waves: int = 192, ridge: float = 1e-3, cells: int = 1000) -> QualityModel:
    """Fit on rows that have text statistics and a label of 0 or 1 (rows with a NULL label are ignored).

    All rows count. Without any labelled row the model gives every text 0.5. ``waves`` is the
    number of random features, ``cells`` the number of equal steps of the raw value over which
    calibration sums the labels.
    """
    rows = labelled.where(F.col(label).isNotNull()).select(into, F.col(label).cast("double").alias("label"))
    width = len(_statistics(pa.array([""]))[0][0])
    value = [F.col(into)["values"][i].cast("double") for i in range(width)]
    sums = rows.agg(F.count("*"), *(F.avg(v) for v in value), *(F.stddev_pop(v) for v in value)).first()
    rng = np.random.default_rng(7)
    model = QualityModel(
        np.array([x or 0.0 for x in sums[1 : 1 + width]]),
        np.maximum(1e-3, np.array([x or 0.0 for x in sums[1 + width :]])),
        rng.normal(size=(width, waves)) / np.sqrt(width),
        rng.uniform(0, 2 * np.pi, waves),
        np.zeros(waves + 1),
        np.array([0.0, 1.0]),
        np.array([0.5, 0.5]),
    )
    if not sums[0]:
        return model

    def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((waves + 1, waves + 2))
        for batch in batches:
            x = model.features(_table(batch.column(0)))
            y = batch.column(1).to_numpy(zero_copy_only=False)
            total += x.T @ np.concatenate((x, y[:, None]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((waves + 1, waves + 2))
        for batch in batches:
            for part in batch.column(0):
                total += np.frombuffer(part.as_py()).reshape(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    parts = rows.mapInArrow(normal_equations, "sums binary").repartition(16).mapInArrow(added, "sums binary")
    total = sum(np.frombuffer(bytes(r["sums"])).reshape(waves + 1, waves + 2) for r in parts.toLocalIterator())
    n = float(sums[0])
    model.weights = np.linalg.solve(total[:, :-1] / n + ridge * np.eye(waves + 1) / waves, total[:, -1] / n)

    def cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.clip(model.raw(_table(batch.column(0))), -0.5, 1.5)
            at = np.round((at + 0.5) / 2 * cells).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(at), batch.column(1)], names=["cell", "label"])

    found = rows.mapInArrow(cell, "cell long, label double").groupBy("cell").agg(F.sum("label"), F.count("*")).collect()
    at, good, count = (np.array(x, dtype=float) for x in zip(*sorted(found)))
    model.levels, model.chances = at / cells * 2 - 0.5, _isotonic(at, good, count)
    return model


def score_quality(docs: DataFrame, model: QualityModel, into: str = "statistics", score: str = "score") -> DataFrame:
    """Replace the statistics struct by the calibrated probability that a text is of good quality."""
    fitted = docs.sparkSession.sparkContext.broadcast(model)
    columns = [c for c in docs.columns if c.lower() not in (into.lower(), score.lower())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                value = pa.array(np.clip(fitted.value.score(_table(batch.column(into))), 0, 1))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), value], names=[*columns, score])

    schema = StructType([docs.schema[c] for c in columns] + [StructField(score, DoubleType())])
    return docs.select(*columns, into).mapInArrow(run, schema)
