from __future__ import annotations

import random

import pytest

from tests.llm.cases import documents, prose, words
from tests.llm.test_decontamination import _words
from wellspring.llm.near_duplicates import choose_bands, near_duplicate_groups


def _grams(text):
    w = _words(text)
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def _expected(texts, threshold):
    sets = {i: _grams(t) for i, t in texts}
    links = {i: 0 for i in sets}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: (root(i), links[i]) for i in sets}


@pytest.mark.parametrize("block_rows", [1024, 5])
def test_against_all_pairs(spark, block_rows):
    rng = random.Random(5)
    texts = [None, "", "!", "one two", "One, two", "three"]
    for size in (40, 120, 600):
        text = prose(rng, size).split()
        for _ in range(12):  # a chain of edits: neighbours are near, the ends aren't
            texts.append(" ".join(text))
            for _ in range(max(1, size // 120)):
                text[rng.randrange(len(text))] = words(rng, 1)[0]
        texts.append(texts[-1].upper())
    texts += [prose(rng, 60) for _ in range(20)]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    result = near_duplicate_groups(documents(spark, rows, ", class_id int"), block_rows=block_rows).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in result} == _expected([r[:2] for r in rows], 0.8)


def test_null_ids_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, [(None, "a b c"), (3, "a b c"), (3, "a b c"), (None, "x y"), (None, None)])
    got = sorted(map(tuple, near_duplicate_groups(docs).collect()), key=str)
    assert got == sorted([(None, 3, 2), (3, 3, 2), (3, 3, 2), (None, None, 0), (None, None, 0)], key=str)
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_bands_reach_the_recall():
    for threshold in (0.5, 0.8, 0.95):
        bands, rows = choose_bands(threshold, 0.99)
        assert bands * rows <= 64 and 1 - (1 - threshold**rows) ** bands >= 0.99
