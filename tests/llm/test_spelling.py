"""Spelling variants against a plain search over all pairs of words."""

from __future__ import annotations

import random
import re
import string
import zlib
from collections import Counter

from tests.llm.cases import documents, prose
from wellspring.llm import spelling


def _words(rows, noise: int) -> dict[str, int]:
    found = Counter()
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = run.translate(lower)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if h % noise == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            found[word] += 1
    return {w: n for w, n in found.items() if len(w) >= 5 and n >= 3}


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def _forms(words: dict[str, int]) -> list[tuple]:
    near = {w: [v for v in words if _near(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= 2 * words[w] else None for w, v in best.items()}
    out = []
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, len(near[w]), words[form[w]] if form[w] else None))
    return sorted(out)


def test_counted_words(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, 300)) for i in range(40)]
    # Odd runs: letters next to signs of other scripts, signs within the range, very long runs.
    odd = "Straße straße STRAßE ×÷×÷× œuvre naïveté́x añejoñejo 北京words words_words don't " + "Longrun" * 30
    rows += [(100 + i, odd) for i in range(30)] + [(None, odd), (None, None), (3, ""), (3, odd)]
    for noise in (7, 97):
        counted = spelling.count_words(documents(spark, [(*r, 1) for r in rows], ", n int").repartition(3), noise=noise)
        assert {r["word"]: r["n"] for r in counted.collect()} == _words(rows, noise)


def test_forms_and_roots(spark):
    rng = random.Random(8)
    words: dict[str, int] = {}
    while len(words) < 900:  # words with many anagrams and near words
        base = "".join(rng.choices("abcdeé", k=rng.randint(5, 8)))
        for _ in range(3):
            k = rng.randrange(len(base))
            base = base[:k] + rng.choice(["", rng.choice("abcdeéz"), rng.choice("abcÿ") + base[k]]) + base[k + 1 :]
            if len(base) >= 5:
                words[base] = rng.choice([3, 4, 8, 9, 20, 20, 50, 130, 400])
    # A chain of forms, letters that share a coordinate (à, æ) and a very long word.
    words |= {"xxxxx": 3, "xxxxy": 6, "xxxyy": 12, "xxyyy": 24, "xyyyy": 48, "yyyyy": 96, "àqqqq": 5, "æqqqq": 10, "l" * 3000: 3, "l" * 3001: 6}
    frame = spark.createDataFrame(list(words.items()), "word string, n long")
    for search in ({}, {"leaf_words": 30}, {"leaf_words": 40, "sample": 300}):
        got = spelling.spelling_forms(frame, **search).collect()
        assert sorted(map(tuple, got), key=lambda r: r[0]) == _forms(words)


def test_no_words(spark):
    counted = spelling.count_words(documents(spark, [(1, None), (2, "a b c")]), noise=97)
    assert spelling.spelling_forms(counted).collect() == []
