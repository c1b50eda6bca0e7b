from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.cases import documents, prose
from wellspring.llm.packing import WEIGHTS, pack_documents, plan_packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _ids(text):
    from tokenizers import Tokenizer

    return [*Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids, 0]


def test_pieces_and_sequences(spark):
    rng = random.Random(2)
    texts = [None, "", " ", "\n\n a", "a  b\n\nc\t d e", "it's  <|endoftext|> end ", "l'été\n x \n", "　x", "🙂🙂 ok"]
    texts += [prose(rng, n) for n in (5, 50, 50, 300, 2500)] * 2
    docs = documents(spark, [(i, t, 1) for i, t in enumerate(texts)], ", length int")
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, TOKENIZER, tokens=256, bucket_rows=2).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids, at = _ids(text), 0
        for k, p in enumerate(sorted(pieces[i], key=lambda p: p["piece"])):
            assert (p["piece"], p["start"]) == (k, at) and (k == 0 or p["length"] == 256)
            at += p["length"]
            assert p["ids_crc32"] == zlib.crc32(np.array(ids[p["start"] : at], "<u4").tobytes())
        assert at == len(ids) and len(pieces[i]) == -(-len(ids) // 256)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert pack_documents(docs.limit(0), TOKENIZER).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
@pytest.mark.parametrize("capacities", [(2048, 2048, 2048.0**2), (2048, 4, 2048.0**2), (2048, 100, 1_500_000.0)])
def test_plan_respects_all_capacities(rule, capacities):
    rng = np.random.default_rng(4)
    lengths = {int(n): int(c) for n, c in zip(rng.integers(1, 1200, 300), rng.integers(1, 500, 300))}
    used, ranks = defaultdict(lambda: np.zeros(3)), defaultdict(list)
    for length, rank, count, first, offset in plan_packing(lengths, capacities, (1.0, 0.5, 0.5), rule).tolist():
        ranks[length].append((rank, count))
        for s in range(first, first + count):
            assert used[s][0] == offset
            used[s] += (length, 1, length**2)
    assert all((u <= capacities).all() for u in used.values())
    for length, parts in ranks.items():
        parts.sort()
        assert parts[0][0] == 0 and sum(c for _, c in parts) == lengths[length]
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:]))
    if capacities[1] == 2048:
        assert len(used) <= 1.01 * sum(n * c for n, c in lengths.items()) / 2048 + 1


def test_every_capacity_chooses_among_sequences():
    """After the longer pieces, 1500 and 800 + 700 tokens leave equal room for the last piece."""
    lengths = {1500: 1, 800: 1, 700: 1, 300: 1}

    def partner(documents, weights):
        plan = plan_packing(lengths, (2048, documents, 2048.0**2), weights)
        sequence = {length: first for length, _, _, first, _ in plan.tolist()}
        return [n for n in (1500, 800, 700) if sequence[n] == sequence[300]]

    assert partner(2048, WEIGHTS) == [1500]  # the least attention cost is left there
    assert partner(4, (1.0, 0.2, 0.1)) == [800, 700]  # the fewest further documents are left there
    assert partner(2048, (1.0, 0.2, 0.1)) == [1500]  # so many are allowed that the count hardly differs


def test_weights_cost_no_sequences():
    rng = np.random.default_rng(5)
    lengths = {int(n): int(c) for n, c in zip(rng.integers(1, 2049, 900), rng.integers(1, 60, 900))}
    used = [plan_packing(lengths, (2048, 2048, 2048.0**2), w) for w in (WEIGHTS, (1.0, 0.0, 0.0))]
    weighted, plain = (int((plan[:, 3] + plan[:, 2]).max()) for plan in used)
    assert weighted <= plain + 1
