"""Documents with the oddities every operator has to bear.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi wo zu".split()


def prose(seed: int, words: int) -> str:
    """Made-up sentences of four to twelve words, three sentences a line."""
    rng, out = random.Random(seed), []
    while words > 0:
        size = min(words, rng.randint(4, 12))
        out.append(" ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(size)).capitalize() + ".")
        words -= size
    return "\n".join(" ".join(out[i:i + 3]) for i in range(0, len(out), 3))


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build documents from (doc_id, text) pairs, with columns whose names clash with results and inner names."""
    schema = ("doc_id long, text string, lang string, source string, n_chars long, "
              "kept boolean, epoch int, row string, _text string, component long, tokens string, shard string")

    def make(pairs):
        return spark.createDataFrame(
            [(i, text, ("en", "de", None)[(i or 0) % 3], f"src{(i or 0) % 4 * 5}", len(text or ""),
              False, -1, "x", "x", 5, "x", "x") for i, text in pairs], schema)
    return make


@pytest.fixture(scope="session")
def odd_pairs():
    """NULL and empty texts, no id, one word, blanks, repeated rows, a very long text, copies."""
    return [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, prose(5, 120)), (5, prose(5, 120)), (None, prose(6, 90)),
            (None, None), (7, prose(7, 30_000)), (8, prose(8, 200)), (9, prose(8, 200)), (10, "é" * 50_000),
            (11, "\U0001F600 " * 60), (12, prose(12, 80) + "\x00\x0b\x0c")]
