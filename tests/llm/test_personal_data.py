"""Personal data: strict spans against plain regular expressions, learned ones on invented variants."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.cases import documents, prose
from wellspring.llm import personal_data

# All addresses and numbers here are made up for the tests.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _strict(text: str | None) -> list[tuple]:
    out = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            passes = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and _luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }
            if passes[kind]:
                out.append((m.start(), rank, m.end(), kind))
    return [(k, a, b) for a, _, b, k in sorted(out)]


def _card(rng: random.Random) -> str:
    body = "".join(rng.choices("0123456789", k=15))
    return next(body + d for d in "0123456789" if _luhn(body + d))


def _data(rng: random.Random) -> str:
    return rng.choice([
        f"jo.{rng.randint(10, 99)}@mail{rng.randint(0, 9)}.example.com",
        ".".join(str(rng.randint(1, 255)) for _ in range(4)),
        _card(rng),
        "".join(rng.choices("0123456789", k=16)),
        f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}",
    ])


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    out = []
    for i in range(400):
        words = prose(rng, rng.choice([3, 30, 150])).split(" ")
        for _ in range(rng.randint(0, 4)):
            words.insert(rng.randint(0, len(words)), _data(rng))
        out.append((i, " ".join(words)))
    odd = [
        None, "", "@", "a@b", "a@b.c@d.e", "x@y.z+u@v.w", "1.2.3.4.5.6.7.8", "1.2.3.4 000255.0.0.1 256.1.1.1 1.2.3", "+1+12345678901", "é😀 a@b.cé +49 (0) 30-1234 567-",
        "4111 1111-1111 1111 4111  1111 1111 1111", "4111111111111111-12", "9" * 5000, "a" * 20_000, "1.2" * 4000, "(+12 345 678 9012)(+1)", "jörg.müller@beispiel.de", "+1 (202) 555-0101 10.0.0.1",
    ]
    out += [(1000 + i, t) for i, t in enumerate(odd)]
    return out + [(7, out[7][1]), (7, "other a@b.cd"), (None, "null id a@b.cd"), (None, "null id a@b.cd")]


def test_strict_spans(spark, rows):
    docs = documents(spark, [(*r, "x", 1) for r in rows], ", kind string, row int").repartition(5)
    found = personal_data.find_personal_data(docs).collect()
    got = [(r["doc_id"], [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["sure"]]) for r in found]
    assert sorted(got, key=str) == sorted([(i, _strict(t)) for i, t in rows], key=str)


def test_learned_spans_of_other_forms(spark, rows):
    spans = personal_data.propose_spans(documents(spark, rows)).checkpoint()
    detector = personal_data.fit_detector(spans)
    assert set(detector.thresholds) == set(personal_data.KINDS)
    card = _card(random.Random(2))
    personal = {
        "email": ["jane.doe at site dot org", "j_d (at) site (dot) com", "jörg.müller@beispiel.de"],
        "ip": ["10[.]0[.]0[.]1", "192 dot 168 dot 1 dot 7"],
        "card": [f"{card[:4]}.{card[4:8]}.{card[8:12]}.{card[12:]}", f"{card[:4]}/{card[4:8]}/{card[8:12]}/{card[12:]}"],
        "phone": ["(407) 555-7710", "407-555-7711"],
    }
    other = ["meet at example", "2021-02-03 10:15", "1234567.89", "12:30:45", "order 4075557710", "look at site for more"]
    cases = [(kind, text) for kind, texts in personal.items() for text in texts] + [(None, t) for t in other]
    docs = documents(spark, [(i, f"thus {text} and more") for i, (_, text) in enumerate(cases)])
    chosen = personal_data.select_spans(personal_data.propose_spans(docs), detector).where("NOT sure").collect()
    got = {(r["doc_id"], r["kind"], r["text"]) for r in chosen}
    assert got == {(i, kind, text) for i, (kind, text) in enumerate(cases) if kind}


def test_no_python_on_executors_and_nothing_to_learn_from(spark):
    docs = documents(spark, [(1, "call (407) 555-7710"), (2, None)])
    found = personal_data.find_personal_data(docs)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert sorted((r["doc_id"], r["spans"]) for r in found.collect()) == [(1, []), (2, [])]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_examples_come_from_every_strict_span(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "concat('mail a', id, '@b.example') AS text")
    spans = personal_data.propose_spans(docs)
    counts = personal_data.labelled_examples(spans).groupBy("label").count().collect()
    assert {r["label"]: r["count"] for r in counts} == {1.0: 6000, 0.0: 6000}
