"""Components of near-duplicates against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np

from repute.llm import near_duplicates as near
from tests.llm.conftest import prose


def _family(seed: int, copies: int) -> list[str]:
    """Copies of one text, each made from an earlier copy by replacing some words."""
    rng, texts = random.Random(seed), [prose(seed, 150)]
    for i in range(copies - 1):
        words = rng.choice(texts).split(" ")
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = f"new{seed}x{i}"
        texts.append(" ".join(words))
    return texts


def _expected(docs: dict[int, str], size: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in docs.items():
        words = text.lower().split()
        sets[i] = {tuple(words[k:k + size]) for k in range(max(len(words) - size + 1, min(len(words), 1)))}
    lowest = {i: i for i in docs}
    changed = True
    pairs = [(a, b) for a in docs for b in docs if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(lowest[a], lowest[b])
            changed |= (lowest[a], lowest[b]) != (low, low)
            lowest[a] = lowest[b] = low
    return lowest


def test_components_equal_all_pairs(make_docs, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_DOCS", 10)  # so that groups are cut into blocks
    monkeypatch.setattr(near, "BLOCK_SIGNATURES", 20)
    texts = [t for seed in range(6) for t in _family(seed, 25)] + [prose(100 + i, 40) for i in range(30)]
    texts += ["", "one", "One", "one two", "a b c d e f", "a b c d e f g"]
    random.Random(1).shuffle(texts)
    docs = dict(enumerate(texts))
    got = near.near_duplicates(make_docs(docs.items()), size=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == _expected(docs, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_estimate_is_close_to_the_true_similarity():
    rng = np.random.default_rng(3)
    pool = np.sort(rng.integers(0, 1 << 63, 3000, dtype=np.int64).astype(np.uint64) * np.uint64(2))
    a, b = pool[:2500], pool[500:]
    odds = near.register_odds(np.array([len(a), len(b)]))
    found = near.estimate(near.registers(a)[None], odds[:1], near.registers(b), odds[1])
    assert abs(found[0] - 2000 / 3000) < 0.12
