"""Fill-in-the-middle texts against a plain version built from regular expressions."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tests.llm.cases import documents, prose
from wellspring.llm import fill_middle


def _expected(doc_id, text: str | None, fim: int, spm: int):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[k : k + 8], 16) for k in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= fim:
        return len(lines), "plain", None, None, text
    form = "spm" if h4 % 100 < spm else "psm"
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(lines), form, len(prefix), len(middle), out


def _rows():
    rng = random.Random(3)
    rows = [(i, prose(rng, rng.choice([1, 5, 60, 400]))) for i in range(60)]
    # Odd texts: marks and halves of marks, only line feeds, no final line feed, other line ends.
    odd = [None, "", "\n", "\n\n\n", "a", "a\n", "<P>", "a <M>\nb", "x<S\nP>y<\n<", "<\n<\n<", "r\r\nr\rz", "é ü\n😀\n\x00"]
    rows += [(100 + i, t) for i, t in enumerate(odd)]
    rows += [(5, rows[5][1]), (5, "other text\nof the same id"), (None, "no id\nbut text\n"), (None, "no id\nbut text\n"), (None, None)]
    return rows + [(900, "long line " * 900 + "\nshort\n" * 300)]


@pytest.mark.parametrize("fim, spm, piece", [(100, 50, 1 << 16), (60, 30, 7), (100, 50, 3)])
def test_outputs_and_restored_texts(spark, fim, spm, piece):
    rows = _rows() if piece > 3 else _rows()[40:-1]
    docs = documents(spark, [(*r, "x", 1) for r in rows], ", form string, row int").repartition(4)
    pieces = fill_middle.cut_pieces(docs, fim_percent=fim, spm_percent=spm, piece_bytes=piece)
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    texts, digests = (f(pieces).collect() for f in (fill_middle.output_texts, fill_middle.digests))
    expected = [(i, *_expected(i, t, fim, spm)) for i, t in rows]
    assert sorted(map(tuple, texts), key=str) == sorted(expected, key=str)
    hashed = [(*e[:-1], sha(e[-1]), sha(t or "")) for e, (_, t) in zip(expected, rows)]
    assert sorted(map(tuple, digests), key=str) == sorted(hashed, key=str)


def test_one_shuffle_and_empty_tables(spark):
    docs = documents(spark, [(1, "a\nb\nc")])
    plan = fill_middle.digests(fill_middle.cut_pieces(docs))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert fill_middle.digests(fill_middle.cut_pieces(docs.limit(0))).count() == 0
