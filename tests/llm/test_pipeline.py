"""Stages from documents to token files, on made-up texts."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import prose


def test_mixing_leaves_out_only_what_the_weights_ask_for(spark, make_docs):
    docs = make_docs([(i, prose(i, 60)) for i in range(0, 240, 12)])  # one language and source
    assert sorted(r.doc_id for r in corpus_pipeline.mix_to_weights(spark, docs, "").collect()) == list(range(0, 240, 12))


def test_rows_without_an_id_of_their_own_are_compared_too(spark, make_docs, tmp_path):
    item = prose(50, 40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    same, other = prose(1, 90), prose(2, 90)
    docs = make_docs([(None, same), (7, same), (7, same), (3, same), (None, other), (None, other), (7, prose(3, 90)), (None, item)])
    kept = corpus_pipeline.keep_one_of_each(spark, docs, str(tmp_path))
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(3, same), (None, other), (7, prose(3, 90)), (None, item)], key=str)
    clean = corpus_pipeline.drop_benchmark_text(spark, kept, str(tmp_path))
    assert sorted(((r.doc_id, r.text) for r in clean.collect()), key=str) == sorted(
        [(3, same), (None, other), (7, prose(3, 90))], key=str)
