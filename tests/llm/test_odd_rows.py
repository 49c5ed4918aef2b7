"""Every operator on odd rows and on an empty table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from repute.llm import (decontamination, licences, mixing, near_duplicates, quality, repeated_passages, sharding,
                        token_files, toxicity)


def _benchmark(docs):
    return docs.select(F.col("doc_id").alias("item_id"), "text", "row")


def _labels(docs):
    return docs.select("doc_id", F.when(F.col("doc_id") > 2, F.col("doc_id") % 2).cast("int").alias("toxic")).distinct()


# Operator, and whether it returns one row per input row.
OPERATORS = {
    "quality": (quality.clean_lines, True),
    "near duplicates": (near_duplicates.near_duplicates, True),
    "token files": (lambda d: token_files.write_and_digest(d.sparkSession, d), True),
    "sharding": (sharding.assign_shards, True),
    "toxicity": (lambda d: toxicity.toxicity(d, _labels(d)), True),
    "mixing": (lambda d: mixing.mix_sources(d, mixing.LEVELS, mixing.WEIGHTS), False),
    "decontamination": (lambda d: decontamination.contaminated(d, _benchmark(d)), False),
    "licences": (lambda d: licences.scan_licences(d, licences.known_licences(d.sparkSession)), False),
    "repeated passages": (repeated_passages.remove_repeated_passages, False),
}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_table(name, make_docs, odd_pairs):
    operator, row_for_row = OPERATORS[name]
    rows = operator(make_docs(odd_pairs)).collect()
    if row_for_row:
        assert len(rows) == len(odd_pairs)
    assert operator(make_docs([])).collect() == []
