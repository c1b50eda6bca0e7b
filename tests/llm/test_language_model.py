from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.cases import documents, words
from wellspring.llm.language_model import count_ngrams, fit_language_model, score_texts


def _tokens(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def _sentences(rng, vocabulary, n):
    """Made-up texts in which every word prefers one successor."""
    out = []
    for _ in range(n):
        at, text = rng.randrange(len(vocabulary)), []
        for _ in range(rng.randrange(5, 60)):
            text.append(vocabulary[at])
            at = (at * 7 + 1) % len(vocabulary) if rng.random() < 0.6 else min(rng.randrange(1, 400), len(vocabulary) - 1)
        out.append(" ".join(text))
    return out


@pytest.mark.parametrize("most_frequent", [0, 50, 200_000])
def test_exact_counts_and_held_out_texts(spark, most_frequent):
    rng = random.Random(4)
    vocabulary = sorted(set(words(rng, 600)))
    texts = [*_sentences(rng, vocabulary, 400), None, "", "  A b ", "Same same"]
    unseen = [*_sentences(rng, vocabulary, 80), "nowhere seen xx", "", None]
    counts = count_ngrams(documents(spark, list(enumerate(texts))))
    model = fit_language_model(counts)
    known = Counter(t for text in texts for t in _tokens(text))
    total = sum(known.values())
    assert (model.tokens, model.types) == (total, len(known))
    docs = documents(spark, [(i, t, 0) for i, t in enumerate(unseen)], ", row int")
    gain = 0.0
    scored = score_texts(docs, counts, model, most_frequent=most_frequent).collect()
    assert len(scored) == len(unseen)
    for r in scored:
        got = _tokens(unseen[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"]) == (len(got), sum(t in known for t in got))
        base = sum(math.log10((known[t] + 1) / (total + len(known) + 1)) for t in got)
        assert r["base_score"] == pytest.approx(base)
        gain += r["score"] - r["base_score"]
    assert gain > 0


def test_probabilities_sum_to_about_one(spark):
    import numpy as np
    import pyarrow as pa

    from wellspring.llm.language_model import _sequence

    rng = random.Random(7)
    vocabulary = sorted(set(words(rng, 300)))
    model = fit_language_model(count_ngrams(documents(spark, list(enumerate(_sentences(rng, vocabulary, 300))))))
    # After the end of a text: the chance of each word, of an end and of an unknown word.
    chances = []
    for word in [*vocabulary, "", "neverseen"]:
        keys, sequence, _ = _sequence(pa.array([word]))
        chances.append(10 ** model.log_probability(*model.token_counts(keys, sequence))[0])
    assert 0.85 < np.sum(chances) < 1.1


def test_small_filter_and_empty_training(spark):
    rng = random.Random(5)
    docs = documents(spark, list(enumerate(_sentences(rng, sorted(set(words(rng, 600))), 200))))
    counts = count_ngrams(docs)
    model = fit_language_model(counts, most_bytes=400)
    assert all(math.isfinite(r["score"]) for r in score_texts(docs, counts, model).collect())
    none = count_ngrams(docs.limit(0))
    first = score_texts(docs, none, fit_language_model(none)).first()
    assert first["n_known"] == 0 and first["base_score"] == 0 and math.isfinite(first["score"])


@pytest.mark.parametrize("most_bytes", [60, 400, 1500])
def test_scores_do_not_depend_on_the_room_in_the_filter(spark, most_bytes):
    rng = random.Random(6)
    vocabulary = sorted(set(words(rng, 600)))
    counts = count_ngrams(documents(spark, list(enumerate(_sentences(rng, vocabulary, 300)))))
    docs = documents(spark, list(enumerate([*_sentences(rng, vocabulary, 100), "nowhere seen xx", "", None])))
    whole, small = (
        {r["doc_id"]: r["score"] for r in score_texts(docs, counts, fit_language_model(counts, **room)).collect()}
        for room in ({}, {"most_bytes": most_bytes})
    )
    # A filter takes an absent n-gram for a rare one about once in 4096 times.
    same = [small[i] == pytest.approx(score, rel=1e-9) for i, score in whole.items()]
    assert len(small) == len(same) == 103 and sum(same) >= 95
