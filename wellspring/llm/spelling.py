"""Spelling variants: words of a corpus that differ by one letter, grouped under the most frequent one.

Each word is a point whose coordinates are its letter counts. One inserted letter raises one
coordinate by one; one replaced letter also lowers another. So for each length, the words of this
length stand in a k-d tree, and the words of the same length and of one letter less search it for
points in that reach, pruned by boxes. Letter order decides on what is found.

The upper levels of the trees come from a bounded sample and deal the words out to tasks: a word stands
in one leaf and searches all leaves that its reach touches. Each task then grows the lower levels over
all words of its leaf. The sample only shapes the boxes; every word is searched, and results are exact.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.llm.batches import SPACED, owners, slices, stored, tokens

#: Coordinates: a to z, then six for all other letters, which share them.
_AXES = 32
_AXIS = np.array([c - 97 if 97 <= c <= 122 else 26 + c % 6 for c in range(256)])
_SHORT = 64


def _letters_only(texts: pa.Array) -> pa.Array:
    """Texts with a space for each byte outside of A-Z, a-z and the letters from U+00C0 to U+00FF."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data or b"", np.uint8)[at[0] : at[-1]]
    keep = ((raw | 32) - np.uint8(97) < 26) | (raw == 0xC3)
    keep[1:] |= raw[:-1] == 0xC3
    own = [None, pa.py_buffer((at - at[0]).astype(np.int32)), pa.py_buffer(np.where(keep, raw, 32).astype(np.uint8).tobytes())]
    return pa.Array.from_buffers(pa.string(), len(texts), own)


def _after_zeros(crcs: np.ndarray, most: int) -> np.ndarray:
    """Row k: the checksums after k more zero bytes. XOR with a word's own checksum gives that of both texts together."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, step >> 1 ^ np.uint32(0xEDB88320), step >> 1).astype(np.uint32)
    out = [crcs]
    for _ in range(most):
        out.append(out[-1] >> np.uint32(8) ^ step[out[-1] & np.uint32(255)])
    return np.array(out)


def count_words(docs: DataFrame, id_column: str = "doc_id", noise: int | None = None, letters: int = 5, times: int = 3) -> DataFrame:
    """Words of at least ``letters`` letters that occur at least ``times`` times, as ``word`` and ``n``.

    A word is a run of letters (A to Z, a to z and U+00C0 to U+00FF), of which A to Z are lower-cased.
    With ``noise``, typing errors are simulated: where it divides h, the CRC-32 of ``<id>:<word>``, the
    letter at h modulo the word's length is left out. A NULL text has no words; a NULL id counts as
    an empty one.
    """
    docs = docs.select(F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("id"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            codes, starts, found = tokens(_letters_only(part.column("text")), SPACED)
            size = pc.utf8_length(found).to_numpy(zero_copy_only=False)
            long = size[codes] >= letters
            codes, doc = codes[long], owners(starts)[long]
            counts, extra = np.bincount(codes, minlength=len(found)), Counter()
            if noise:
                ids, words = ([t.encode() for t in a.to_pylist()] for a in (part.column("id"), found))
                own = np.array([zlib.crc32(w) for w in words], np.uint32)
                width = np.array([len(w) for w in words], np.int64)
                before = np.array([zlib.crc32(i + b":") for i in ids], np.uint32)
                h = _after_zeros(before, _SHORT)[np.minimum(width[codes], _SHORT), doc] ^ own[codes]
                for k in np.flatnonzero(width[codes] > _SHORT).tolist():
                    h[k] = zlib.crc32(ids[doc[k]] + b":" + words[codes[k]])
                for k in np.flatnonzero(h % np.uint32(noise) == 0).tolist():
                    word, gone = words[codes[k]].decode(), int(h[k]) % int(size[codes[k]])
                    counts[codes[k]] -= 1
                    if len(word) > letters:
                        extra[word[:gone] + word[gone + 1 :]] += 1
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([found.take(pa.array(some)), pa.array(counts[some])], names=["word", "n"])
            if extra:
                yield pa.RecordBatch.from_arrays([pa.array(extra.keys(), pa.string()), pa.array(extra.values(), pa.int64())], names=["word", "n"])

    return docs.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= times)


def _points(words: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Letters and letter counts of words of one length, in Latin-1."""
    chars = np.frombuffer(b"".join(words), np.uint8).reshape(len(words), length)
    at = _AXIS[chars] + np.arange(len(words))[:, None] * _AXES
    return chars, np.bincount(at.ravel(), minlength=len(words) * _AXES).reshape(-1, _AXES)


def _grow(points: np.ndarray, most: float, leaf, rows: np.ndarray | None = None):
    """A k-d tree as nested (axis, cut, at most cut, above cut); ``leaf`` makes leaves from row numbers."""
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    axis = int(own.var(axis=0).argmax()) if len(rows) else 0
    if len(rows) <= most or own[:, axis].min() == own[:, axis].max():
        return leaf(rows)
    cut = int(np.median(own[:, axis]))
    cut -= cut == own[:, axis].max()
    low = own[:, axis] <= cut
    return axis, cut, _grow(points, most, leaf, rows[low]), _grow(points, most, leaf, rows[~low])


def _touched(tree, points: np.ndarray, more: int, less: int) -> Iterator[tuple[object, np.ndarray]]:
    """Leaves and the points that reach their boxes by at most ``more`` added and ``less`` removed letters."""
    nothing = np.zeros(len(points), np.int64)
    open_ = [(tree, np.arange(len(points)), nothing, nothing, {}, {})]
    while open_:
        node, rows, up, down, low, high = open_.pop()
        if not len(rows):
            continue
        if not isinstance(node, tuple):
            yield node, rows
            continue
        axis, cut, below, above = node
        x = points[rows, axis]
        farther = down + np.maximum(x - cut, 0) - (np.maximum(x - high[axis], 0) if axis in high else 0)
        keep = farther <= less
        open_.append((below, rows[keep], up[keep], farther[keep], low, high | {axis: cut}))
        farther = up + np.maximum(cut + 1 - x, 0) - (np.maximum(low[axis] - x, 0) if axis in low else 0)
        keep = farther <= more
        open_.append((above, rows[keep], farther[keep], down[keep], low | {axis: cut + 1}, high))


def _by_length(words: list[bytes]) -> dict[int, np.ndarray]:
    sizes = np.array([len(w) for w in words], np.int64)
    return {int(k): np.flatnonzero(sizes == k) for k in np.unique(sizes)}


def _upper_levels(words: DataFrame, leaf_words: int, sample: int) -> dict[int, object]:
    """For each length a tree over a sample of at most about ``sample`` words; leaves are numbers."""
    share = min(1.0, sample / max(words.count(), 1))
    some = words.where(F.pmod(F.xxhash64("word"), F.lit(1_000_000)) < int(share * 1_000_000)).select("word")
    encoded = [r["word"].encode("latin-1") for r in some.toLocalIterator()]
    leaves = iter(range(1 << 62))
    return {
        k: _grow(_points([encoded[i] for i in rows], k)[1], leaf_words * share, lambda _: next(leaves))
        for k, rows in _by_length(encoded).items()
    }


def _one_letter_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by one replaced letter, or by one inserted if ``long`` is wider."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    begin = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return begin + end >= short.shape[1]


def _near_in_leaf(words: list[bytes], stands: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (word, near word), as row numbers, of which one stands in this leaf and the other searches it."""
    by_length, pairs = _by_length(words), []
    length = len(words[int(stands.argmax())]) if stands.any() else 0
    standing = np.flatnonzero(stands)
    if not len(standing):
        return np.zeros((2, 0), np.int64)
    chars, points = _points([words[i] for i in standing], length)
    tree, exact = _grow(points, 128, lambda rows: rows), points.astype(np.float32)
    for size in (length, length - 1):
        rows = by_length.get(size, np.zeros(0, np.int64))
        if not size or not len(rows):
            continue
        own, searching = _points([words[i] for i in rows], size)
        for leaf, reach in _touched(tree, searching, 1, int(size == length)):
            for k in range(0, len(reach), 1 << 14):
                q = reach[k : k + (1 << 14)]
                a, b = searching[q].astype(np.float32), exact[leaf]
                apart = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
                i, j = np.nonzero(apart < 2.5 if size == length else apart < 1.5)
                i, j = q[i], leaf[j]
                for m in range(0, len(i), 1 << 20):
                    x, y = i[m : m + (1 << 20)], j[m : m + (1 << 20)]
                    near = _one_letter_apart(own[x], chars[y])
                    found = np.array([rows[x[near]], standing[y[near]]])
                    pairs += [found] if size == length else [found, found[::-1]]
    return np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), np.int64)


def near_words(words: DataFrame, leaf_words: int = 20_000, sample: int = 100_000) -> DataFrame:
    """Each word that has near words: ``word``, ``n_near``, and the most frequent near word as ``near`` and ``near_n``.

    ``words`` has distinct words of U+0001 to U+00FF and their counts ``n``. Near words differ by
    exactly one inserted, deleted or replaced letter. Ties go to the first in code-point order.
    """
    trees = _upper_levels(words, leaf_words, sample)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = [w.encode("latin-1") for w in batch.column("word").to_pylist()]
            for size, rows in _by_length(encoded).items():
                points = _points([encoded[i] for i in rows], size)[1]
                home = np.zeros(len(rows), np.int64)
                for length, more, less in ((size, 0, 0), (size, 1, 1), (size + 1, 1, 0)):
                    for leaf, reach in _touched(trees.get(length, -length), points, more, less):
                        if not more:
                            home[reach] = leaf
                        elif length == size:  # there it stands already, and what stands also searches
                            reach = reach[home[reach] != leaf]
                        part = batch.take(pa.array(rows[reach]))
                        more_columns = [pa.array(np.full(len(reach), leaf, np.int64)), pa.array(np.full(len(reach), not more))]
                        yield pa.RecordBatch.from_arrays([part.column("word"), part.column("n"), *more_columns], names=["word", "n", "leaf", "stands"])

    def search(table: pa.Table) -> pa.Table:
        words = np.array(table.column("word").to_pylist(), dtype=object)
        n, stands = table.column("n").to_numpy(), table.column("stands").to_numpy()
        word, near = _near_in_leaf([w.encode("latin-1") for w in words], stands)
        found = pd.DataFrame({"word": word, "near": near, "n": -n[near], "text": words[near]})
        found["text"] = found["text"].rank(method="dense") if len(found) else 0.0
        found = found.sort_values(["word", "n", "text"])
        best = found.drop_duplicates("word")
        counts = np.bincount(word, minlength=len(words))[best["word"].to_numpy(np.int64)] if len(word) else np.zeros(0, np.int64)
        first = best["near"].to_numpy(np.int64)
        columns = [words[best["word"].to_numpy(np.int64)], counts, words[first], n[first]]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64()))], names=["word", "n_near", "near", "near_n"])

    dealt = words.select("word", "n").mapInArrow(deal, "word string, n long, leaf long, stands boolean")
    found = dealt.groupBy("leaf").applyInArrow(search, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("near")))
    grouped = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return grouped.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.n")).alias("near_n"))


def spelling_forms(words: DataFrame, times: int = 2, **search) -> DataFrame:
    """Group words under their usual spelling.

    ``words`` is as in :func:`count_words`. Its ``form`` is a word's most frequent near word, if that
    occurs at least ``times`` times as often, else NULL; ``form_n`` is the form's count. Following the
    forms from a word leads to its ``root``, itself if it has no form. Also returns ``n`` and ``n_near``.
    """
    words = stored(words.select("word", "n"), "words")
    near = near_words(words, **search).withColumnRenamed("word", "__word")
    usual = F.col("near_n") >= times * F.col("n")
    forms = words.join(near, F.col("word") == F.col("__word"), "left").select(
        "word",
        F.when(usual, F.col("near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("near_n")).alias("form_n"),
    )
    forms = stored(forms, "word_forms")
    # Each round doubles the length of the paths that are followed. Counts at least double on each
    # step of a path, so a few rounds reach every root.
    steps = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("__at"), F.col("root").alias("__next"))
        longer = steps.join(onward, F.col("root") == F.col("__at"), "left")
        longer = stored(longer.select("word", F.coalesce("__next", "root").alias("root"), F.col("__next").isNotNull().alias("moved")), "word_roots")
        steps = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            break
    roots = steps.withColumnRenamed("word", "__word")
    joined = forms.join(roots, F.col("word") == F.col("__word"), "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
