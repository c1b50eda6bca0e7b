from __future__ import annotations

import random

from tests.llm.cases import documents, prose
from tests.llm.test_decontamination import _words
from wellspring.llm.license_scan import TEMPLATES, scan_licenses


def _pairs(w):
    return {tuple(w[i : i + 2]) for i in range(max(1, len(w) - 1))} if w else set()


def _best(text, threshold):
    """The most similar passage of any length anywhere in the text."""
    w, best = _words(text), 0.0
    for template in TEMPLATES.values():
        t = _words(template)
        b, most = _pairs(t), int((len(t) - 1) * (2 - threshold) / threshold + 1e-9) + 1
        for i in range(len(w)):
            if _pairs(w[i : i + most]) & b:
                for n in range(1, min(most, len(w) - i) + 1):
                    a = _pairs(w[i : i + n])
                    best = max(best, 2 * len(a & b) / (len(a) + len(b)))
    return best if best >= threshold else None


def test_against_every_window(spark):
    rng = random.Random(3)
    texts = [None, "", "--", "MIT", *TEMPLATES.values()]
    for template in TEMPLATES.values():
        for changes in range(4):
            w = template.split()
            for _ in range(changes):
                w[rng.randrange(len(w))] = "other"
            texts.append(f"{prose(rng, 30)}\n{' '.join(w).upper()}\n{prose(rng, 3000 if changes == 1 else 10)}")
    docs = documents(spark, [(i, t, 1) for i, t in enumerate(texts)], ", licenses int")
    for r in scan_licenses(docs).collect():
        found = [m["dice"] for m in r["licenses"]["matches"]]
        want = _best(r["text"], 0.8)
        assert (max(found) if found else None) == want, r["text"]
    exact = {r["text"]: r["licenses"]["matches"] for r in scan_licenses(docs).collect()}
    for name, template in TEMPLATES.items():
        assert [(m["license"], m["dice"]) for m in exact[template]] == [(name, 1.0)]


def test_own_templates_and_empty_table(spark):
    docs = documents(spark, [(1, "x " * 50 + "use it as you like"), (1, "x")])
    got = scan_licenses(docs, {"free": "Use it as you like", "empty": ""}).collect()
    assert [[(m["license"], m["first_word"], m["last_word"]) for m in r["licenses"]["matches"]] for r in got] == [[("free", 50, 54)], []]
    assert scan_licenses(docs.limit(0)).count() == 0
    assert scan_licenses(docs, {}).count() == 2


def test_shorter_notice_before_other_text(spark):
    notice = "Licensed under the GNU General Public License, version 3."
    rows = [(1, notice), (2, f"{notice} {prose(random.Random(1), 40)}"), (3, f"{notice} {notice}")]
    got = {r["doc_id"]: r["licenses"]["matches"] for r in scan_licenses(documents(spark, rows)).collect()}
    match = ("GPL-3.0", 16 / 19, 0, 8)
    assert [tuple(m) for m in got[1]] == [tuple(m) for m in got[2]] == [match]
    assert [tuple(m) for m in got[3]] == [match, ("GPL-3.0", 16 / 19, 9, 17)]
