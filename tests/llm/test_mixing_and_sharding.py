"""Budgets of the source tree, and the balance of shards."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from repute.llm import mixing, sharding
from tests.llm.conftest import prose


def test_shortage_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 50)], "top string, leaf string, tokens long")
    got = mixing.leaf_budgets(leaves, ["top", "leaf"], {"top": {"a": 3.0}}, F.lit(200), 1)
    assert {r.leaf: round(r.budget) for r in got.collect()} == {"x": 10, "y": 140, "z": 50}
    got = mixing.leaf_budgets(leaves, ["top", "leaf"], {}, F.lit(300), 1)
    assert {r.leaf: round(r.budget) for r in got.collect()} == {"x": 10, "y": 240, "z": 50}


def test_a_weight_of_zero_leaves_a_source_out(spark, make_docs):
    leaves = spark.createDataFrame([("a", "x", 100), ("a", "y", 100), ("b", "x", 50), ("c", "z", 500)], "top string, leaf string, tokens long")
    got = mixing.leaf_budgets(leaves, ["top", "leaf"], {"leaf": {"x": 0.0}}, F.lit(300), 1)
    assert {(r.top, r.leaf): round(r.budget) for r in got.collect()} == {("a", "x"): 0, ("a", "y"): 100, ("b", "x"): 0, ("c", "z"): 200}
    docs = make_docs([(i, prose(i, 20) if i % 4 else None) for i in range(40)])  # src0 holds no words at all
    rows = mixing.mix_sources(docs, {"source": "source"}, {"source": {"src0": 0.0, "src5": 0}}).collect()
    assert {r.source for r in rows} == {"src10", "src15"}


def test_each_leaf_reads_its_budget(make_docs):
    docs = make_docs([(i, prose(i, 20 + i % 7)) for i in range(300)])
    words = {i: 20 + i % 7 for i in range(300)}
    levels = {"source": "source"}
    rows = mixing.mix_sources(docs, levels, {"source": {"src0": 8.0}}, share=1.0, max_epochs=3).collect()
    held, read = Counter(), Counter()
    for i, n in words.items():
        held[f"src{i % 4 * 5}"] += n
    epochs = defaultdict(set)
    for r in rows:
        read[r.source] += words[r.doc_id]
        assert r.epoch not in epochs[r.doc_id]
        epochs[r.doc_id].add(r.epoch)
    total = sum(held.values())
    for source, n in held.items():
        target = min(3 * n, total * 8 / 11) if source == "src0" else (total - min(3 * held["src0"], total * 8 / 11)) / 3
        assert target - 1 <= read[source] < target + 30


@pytest.mark.parametrize("shards", [3, 8])
def test_shards_are_balanced_and_gapless(make_docs, shards):
    docs = make_docs([(i, prose(i, 10 + i * 7 % 90)) for i in range(600)])
    rows = sharding.assign_shards(docs, shards=shards).collect()
    sizes, places = Counter(), defaultdict(list)
    for r in rows:
        sizes[r.shard] += r.size
        places[r.shard].append(r.slot)
    assert len(sizes) == shards and max(sizes.values()) - min(sizes.values()) < 0.01 * sum(sizes.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_the_slot_map_is_found_again(spark, make_docs, tmp_path):
    maps = str(tmp_path / "maps")
    docs = [(i, prose(i, 30)) for i in range(300)]
    first = {r.doc_id: r.shard for r in sharding.assign_shards(make_docs(docs), 4, slots=64, maps=maps).collect()}
    again = {r.doc_id: r.shard for r in sharding.assign_shards(make_docs(docs), 4, maps=maps).collect()}
    assert first == again
    grown = sharding.assign_shards(make_docs(docs + [(1000, prose(1, 400))]), 4, maps=maps).collect()
    moved = sum(first[r.doc_id] != r.shard for r in grown if r.doc_id in first)
    assert moved < 60
    assert sharding.latest_map(spark, maps).agg(F.max("version"), F.count("*")).first()[:] == (3, 64)


def test_rebalancing_moves_only_the_excess(spark):
    current = sharding.first_map(spark, 2, slots=8)
    loads = spark.createDataFrame([(i, 30 if i == 0 else 10) for i in range(8)], "virtual_slot int, bytes long")
    before = {r.virtual_slot: r.shard for r in current.collect()}
    after = {r.virtual_slot: r for r in sharding.rebalance(current, loads, 2).collect()}
    assert {r.version for r in after.values()} == {1}
    assert [i for i in range(8) if before[i] != after[i].shard] == [6]
