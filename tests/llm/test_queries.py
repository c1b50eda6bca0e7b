"""The operators as applied to stored tables, against plain versions of their results."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from tests.llm.cases import documents, prose
from tests.llm.test_fill_middle import _expected as rearranged
from tests.llm.test_personal_data import _data, _strict
from tests.llm.test_spelling import _forms, _words
from wellspring.llm import queries

sha = lambda text: hashlib.sha256((text or "").encode()).hexdigest()


@pytest.fixture(scope="module")
def stored_docs(spark, tmp_path_factory):
    rng = random.Random(21)
    rows = [(i, " ".join([prose(rng, rng.choice([2, 40, 200])), *(_data(rng) for _ in range(rng.randint(0, 3)))])) for i in range(150)]
    rows += [(500, None), (501, ""), (502, "<P>\nx"), (503, "ends in a line feed\n")]
    folder = tmp_path_factory.mktemp("tables")
    documents(spark, [(*r, "en") for r in rows], ", lang string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    return str(folder), rows


def test_fill_in_middle_digests(spark, stored_docs):
    folder, rows = stored_docs
    got = queries.fill_in_middle_digests(spark, folder)
    assert [f.simpleString().split(":")[1] for f in got.schema][1:5] == ["bigint", "string", "bigint", "bigint"]
    expected = [(i, *(e := rearranged(i, t, 100, 50))[:-1], sha(e[-1]), sha(t)) for i, t in rows]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_spelling_variants(spark, stored_docs):
    folder, rows = stored_docs
    got = queries.spelling_variants(spark, folder)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == _forms(_words(rows, 97))


def test_personal_data_spans(spark, stored_docs):
    folder, rows = stored_docs
    got = {r["doc_id"]: r for r in queries.personal_data_spans(spark, folder).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        row, strict = got[doc_id], _strict(text)
        listed = [f"{kind}:{a}:{b}" for kind, a, b in strict]
        counts = Counter(kind for kind, *_ in strict)
        assert [row[f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [counts[k] for k in ("email", "ip", "card", "phone")]
        assert row["base_sha256"] == sha(",".join(listed)) and set(listed) <= set(row["spans"].split(",")) | {""}
