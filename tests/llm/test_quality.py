from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.llm.cases import documents, prose
from wellspring.llm.quality import fit_quality, score_quality, text_statistics


def _junk(rng, n):
    """Made-up junk: shouting, marks behind words, or one word over and over."""
    text = prose(rng, n)
    return rng.choice([text.upper().replace(" ", "!! "), text.replace(" ", "$$$ "), (text.split()[0] + " ") * n])


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(1)
    rows = [(i, _junk(rng, rng.randrange(20, 200)) if i % 3 == 0 else prose(rng, rng.randrange(20, 200)), int(i % 3 != 0)) for i in range(900)]
    docs = documents(spark, [*rows, (900, None, None), (901, "", 1)], ", good int")
    found = text_statistics(docs)
    model = fit_quality(found.where("doc_id % 2 = 0"), "good")
    scored = score_quality(found, model).collect()
    assert len(scored) == len(rows) + 2 and all(0 <= r["score"] <= 1 for r in scored)
    held_out = [r for r in scored if r["doc_id"] % 2 and r["doc_id"] < 900]
    assert sum((r["score"] >= 0.5) == bool(r["good"]) for r in held_out) > 0.97 * len(held_out)


def test_no_labels_and_clashing_names(spark):
    rows = [(1, "Some words.", 1, 1), (1, "Some words.", 1, 1), (None, None, None, None)]
    docs = documents(spark, rows, ", Statistics int, score int")
    found = text_statistics(docs.select("doc_id", "text", "Statistics", "score", F.lit(None).cast("int").alias("label")))
    model = fit_quality(found, "label")
    scored = score_quality(found, model)
    assert scored.columns == ["doc_id", "text", "label", "score"]
    assert [r["score"] for r in scored.collect()] == [0.5] * 3
    assert score_quality(found.limit(0), model).count() == 0
