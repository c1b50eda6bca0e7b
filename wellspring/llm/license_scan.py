"""Licence scans: find licence texts and notices inside documents.

Normalised words are compared with licence templates by the Dice coefficient of their sets of
word pairs. A passage can only reach the threshold if it shares enough pairs with a template and
isn't much longer; these bounds rule out nearly all passages and templates before any set is built.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from wellspring.llm.batches import WORDS, ngram_hashes, owners, tokens, with_result, word_hashes

#: Short notices and the opening grants of common licences.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MIT-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    'and associated documentation files (the "Software"), to deal in the Software without restriction',
    "BSD-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
}

MATCH = [("license", StringType()), ("dice", DoubleType()), ("first_word", LongType()), ("last_word", LongType())]
RESULT = StructType([StructField("matches", ArrayType(StructType([StructField(n, k) for n, k in MATCH])))])
_ARROW = pa.list_(
    pa.struct([("license", pa.string()), ("dice", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())])
)


def _pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    codes, starts, words = tokens(texts, WORDS)
    return ngram_hashes(word_hashes(words)[codes], starts, 2)


def _best_start(pairs: np.ndarray, wanted: np.ndarray) -> tuple[float, int]:
    """(Dice, length) of the passage most similar to a template among those that end with ``pairs``."""
    back = pairs[::-1]
    new = np.zeros(len(back), np.int64)
    new[np.unique(back, return_index=True)[1]] = 1
    dice = 2 * np.cumsum(new * np.isin(back, wanted)) / (np.cumsum(new) + len(wanted))
    best = int(np.argmax(dice))
    return float(dice[best]), best + 1


def _scan(texts: pa.Array, names: list[str], sets: list[np.ndarray], sizes: np.ndarray, threshold: float) -> list[pa.Array]:
    pairs, starts = _pairs(texts)
    doc = owners(starts)
    vocabulary = np.unique(np.concatenate(sets)) if sets else np.zeros(0, np.uint64)
    hits = np.flatnonzero(np.isin(pairs, vocabulary))
    # Dice >= t needs at least t / (2 - t) of the template's pairs, in a passage of at most (2 - t) / t of its size.
    ratio = (2 - threshold) / threshold
    longest = [int(size * ratio + 1e-9) for size in sizes.tolist()]
    found: list[list[tuple]] = [[] for _ in range(len(texts))]

    def add(d: int, k: int, last: int, low: int) -> None:
        """Note the best passage of a text for template ``k`` that ends at pair ``last`` and starts from ``low`` on."""
        low = max(low, last - longest[k] + 1)
        dice, length = _best_start(pairs[low : last + 1], sets[k])
        if dice >= threshold:
            begin = int(starts[d])
            heapq.heappush(found[d], (-dice, last + 1 - length - begin, last + 1 - begin, names[k], k))

    for k, wanted in enumerate(sets):
        at = hits[np.isin(pairs[hits], wanted)]
        least = max(1, int(np.ceil(len(wanted) / ratio - 1e-9)))
        if len(at) < least:
            continue
        first, last = at[: len(at) - least + 1], at[least - 1 :]
        for p in last[(last - first < longest[k]) & (doc[last] == doc[first])].tolist():
            add(int(doc[p]), k, p, int(starts[doc[p]]))
    out = []
    for d, matches in enumerate(found):
        kept: list[dict] = []
        while matches:
            dice, a, b, name, k = heapq.heappop(matches)
            over = [m for m in kept if b >= m["first_word"] and a <= m["last_word"]]
            if not over:
                kept.append({"license": name, "dice": -dice, "first_word": a, "last_word": b})
            elif (free := max(m["last_word"] for m in over) + 1) < b:  # a shorter passage may still fit behind
                add(d, k, int(starts[d]) + b - 1, int(starts[d]) + free)
        out.append(sorted(kept, key=lambda m: m["first_word"]))
    return [pa.array(out, _ARROW)]


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] | None = None,
    threshold: float = 0.8,
    into: str = "licenses",
    keep: list[str] | None = None,
) -> DataFrame:
    """Append a struct whose ``matches`` list the licence passages of each whole text.

    A match has the template's name, its Dice coefficient and its first and last word (from 0).
    Of overlapping matches the most similar stays; equal ones are decided by place, then name.
    Words are runs of letters, digits and non-ASCII characters with A-Z lower-cased. NULL and
    wordless texts have no matches, templates without words are ignored, and an input column
    named like ``into`` is replaced.
    """
    names = list(TEMPLATES if templates is None else templates)
    pairs, starts = _pairs(pa.array([(TEMPLATES if templates is None else templates)[n] for n in names], pa.string()))
    full = np.flatnonzero(np.diff(starts))
    sets = [np.unique(pairs[starts[i] : starts[i + 1]]) for i in full]
    names, sizes = [names[i] for i in full], np.diff(starts)[full]
    return with_result(docs, into, RESULT, lambda texts: _scan(texts, names, sets, sizes, threshold), keep=keep)
