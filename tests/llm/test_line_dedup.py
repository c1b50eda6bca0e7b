from __future__ import annotations

import random

from tests.llm.cases import documents, prose, words
from wellspring.llm.line_dedup import remove_repeated_passages


def test_long_passages_stay_once(spark):
    rng = random.Random(8)
    passages = [prose(rng, 60) for _ in range(6)]
    short = prose(rng, 20)
    rows, clean = [], {}
    for i in range(120):
        # Words of this text alone stand around the passage, so that it doesn't go on by chance.
        before, after = f"{prose(rng, rng.randrange(1, 80))} b{i}.", f"A{i} {prose(rng, rng.randrange(1, 80))}"
        middle = passages[i % 6] if i % 3 else short
        rows.append((i, f"{before}\n{middle} {after}", "x"))
        clean[i] = (before, middle, after)
    result = {r["doc_id"]: r["text"] for r in remove_repeated_passages(documents(spark, rows, ", hash string")).collect()}
    first: dict[str, int] = {}
    for i, text, _ in rows:
        before, middle, after = clean[i]
        if middle is short or first.setdefault(middle, i) == i:
            assert result[i] == text
        else:
            assert result[i].split() == f"{before} {after}".split()


def test_odd_rows(spark):
    rng = random.Random(9)
    long, copy = prose(rng, 5000), prose(rng, 70)
    refrain = (copy + "\n") * 3
    rows = [(1, None), (2, ""), (3, "  "), (4, "a b"), (5, "a b"), (None, copy), (6, refrain), (7, copy), (8, long), (8, long), (9, "It " * 300)]
    got = [tuple(r) for r in remove_repeated_passages(documents(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted([r for r in rows if r[0] != 7], key=str)
    assert remove_repeated_passages(documents(spark, rows).limit(0)).count() == 0


def _by_every_window(rows, size=50):
    """The words left of each text when every window that an earlier text has is cut."""
    seen, out = {}, {}
    for i, text in rows:
        w = text.split()
        windows = [tuple(w[k : k + size]) for k in range(len(w) - size + 1)]
        gone = {k + j for k, window in enumerate(windows) if seen.get(window, i) < i for j in range(size)}
        for window in windows:
            seen.setdefault(window, i)
        if len(gone) < len(w):
            out[i] = [x for k, x in enumerate(w) if k not in gone]
    return out


def test_quotes_from_a_group_of_copies(spark):
    """Quotes of 50 words and more are cut in full, also if all other holders are copies of each other."""
    rng = random.Random(10)
    rows = []
    for length in range(49, 81):
        host = words(rng, 400)
        at = rng.randrange(100, 250)
        near = [*host[:20], "other", *host[21:]]
        quoting = [*words(rng, rng.randrange(5, 90)), *host[at : at + length], *words(rng, rng.randrange(5, 90))]
        rows += [" ".join(host), " ".join(host), " ".join(near), " ".join(quoting)]
    rows = list(enumerate(rows))
    want = _by_every_window(rows)
    got = {r["doc_id"]: r["text"].split() for r in remove_repeated_passages(documents(spark, rows)).collect()}
    assert got == want
    assert sum(len(text.split()) - len(want.get(i, [])) for i, text in rows if i % 4 == 3) > 31 * 50


def test_passages_that_begin_and_end_within_sentences(spark):
    rng = random.Random(11)
    rows = []
    for length in range(48, 61):
        passage = words(rng, length)
        rows += [" ".join([*words(rng, 30), f"b{k}", *passage, f"a{k}", *words(rng, 30)]) for k in range(2)]
    got = {r["doc_id"]: r["text"] for r in remove_repeated_passages(documents(spark, list(enumerate(rows)))).collect()}
    for i, text in enumerate(rows):
        length = 48 + i // 2
        w = text.split()
        assert got[i].split() == ([*w[:31], *w[31 + length :]] if i % 2 and length >= 50 else w)
