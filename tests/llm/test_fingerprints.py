from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa

from tests.llm.cases import documents, prose
from wellspring.llm.fingerprints import add, as_text, compare_with_next, fingerprints, likeness, subtract


def _half(text, after):
    half = len(text) // 2
    return text[: len(text) - half] + after[:half]


def test_sums_of_paragraphs():
    rng = random.Random(1)
    a, b, c = (prose(rng, 30).replace("\n", " ") for _ in range(3))
    made = fingerprints(pa.array([f"{a}\n{b}", f"{b}\n{a}", a, b, c, None, ""]))
    names = as_text(made)
    assert names[0] == names[1] and len(set(names)) == 5 and names[5] == names[6]
    row = lambda i: (made[0][i : i + 1], made[1][i : i + 1])
    assert as_text(add(row(2), row(3))) == [names[0]]
    assert as_text(subtract(row(0), row(3))) == [names[2]]
    assert likeness(row(0), row(1)) == 1 and likeness(row(2), row(4)) < 0.5 < likeness(row(0), row(2))


def test_edits_and_neighbours(spark):
    rng = random.Random(6)
    texts = [None, "", "é", *(prose(rng, rng.choice([1, 7, 90, 400])) for _ in range(60)), "same", "same"]
    rows = [(i * 7 - 50, t, "x") for i, t in enumerate(texts)]
    mixed = rng.sample(rows, len(rows))
    got = {r["doc_id"]: r for r in compare_with_next(documents(spark, mixed, ", key string"), _half, bucket_rows=9).collect()}
    assert len(got) == len(rows)
    prints = {}
    for k, (i, text, _) in enumerate(rows):
        text, after = text or "", rows[(k + 1) % len(rows)][1] or ""
        edited = _half(text, after)
        r = got[i]
        assert r["n_chars"] == len(text)
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert prints.setdefault(text, r["fingerprint"]) == r["fingerprint"]
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
        if text == after:
            assert r["near_next"] == 1
    assert len(set(prints.values())) == len(prints)
    long = [r for r in got.values() if r["n_chars"] > 300]
    assert np.mean([r["near_edited"] - r["near_next"] for r in long]) > 0.3


def test_few_rows(spark):
    one = documents(spark, [(5, "ab")])
    assert compare_with_next(one, _half).first()["edited_sha256"] == hashlib.sha256(b"aa").hexdigest()
    assert compare_with_next(one.limit(0), _half).count() == 0
    assert compare_with_next(documents(spark, [(None, "a"), (None, None), (1, "b"), (1, "b")]), _half).count() == 4
