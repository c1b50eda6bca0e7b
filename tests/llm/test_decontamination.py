from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tests.llm.cases import documents, prose
from wellspring.llm.decontamination import find_benchmark_text
from wellspring.llm.fm_index import FMIndex


def _words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _expected(text, items, window):
    doc = _words(text)
    hit, found = set(), set()
    for item, content in items:
        w = _words(content)
        n = min(window, len(w))
        phrases = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(doc) - n + 1 if phrases else 0):
            if tuple(doc[i : i + n]) in phrases:
                hit.update(range(i, i + n))
                found.add(str(item))
    return len(doc), len(hit), sorted(found)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    text = rng.integers(1, 4, 400)
    index = FMIndex(text)
    patterns = [text[i : i + n] for n in (1, 2, 3, 7) for i in (0, 50, 393)] + [np.array([3, 9]), np.array([1] * 30)]
    length = np.array([len(p) for p in patterns])
    which, at = index.locate(*index.search(np.concatenate(patterns), np.cumsum(length) - length, length))
    for k, p in enumerate(patterns):
        want = [i for i in range(len(text) - len(p) + 1) if (text[i : i + len(p)] == p).all()]
        assert sorted(at[which == k].tolist()) == want


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_against_all_windows(spark, block_bytes):
    rng = random.Random(3)
    items = [(i, prose(rng, rng.choice([9, 13, 30]))) for i in range(12)]
    items += [(12, None), (13, "..."), (14, items[0][1]), (None, prose(rng, 20)), (15, "Seven né")]
    texts = [None, "", "?!", "seven Né, it is", items[2][1].upper(), prose(rng, 4000) + " " + items[1][1]]
    for _ in range(30):
        part = items[rng.randrange(12)][1].split()
        cut = rng.randrange(len(part))
        texts.append(" ".join([prose(rng, rng.randrange(40)), *part[cut:], *part[:cut], prose(rng, 5)]))
    texts.append(texts[-1])
    docs = documents(spark, [(i, t, "kept") for i, t in enumerate(texts)], ", Benchmark_Text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: r["benchmark_text"] for r in find_benchmark_text(docs, bench, block_bytes=block_bytes).collect()}
    for i, text in enumerate(texts):
        got = found[i]
        known = [x for x in items if x[0] is not None]
        assert (got["n_words"], got["n_hit"], got["items"]) == _expected(text, known, 13), text
        inside = [w for s in got["spans"] for w in _words(text[s["start"] : s["end"]])]
        assert len(inside) == got["n_hit"]


def test_empty_tables(spark):
    bench = spark.createDataFrame([], "item_id long, text string")
    docs = documents(spark, [(1, "one two")])
    assert find_benchmark_text(docs, bench).first()["benchmark_text"]["n_hit"] == 0
    assert find_benchmark_text(docs.limit(0), bench).count() == 0
