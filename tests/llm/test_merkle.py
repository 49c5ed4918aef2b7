"""The tree and its versions against trees rebuilt whole.  All records are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from repute.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, place long, root string"
FIELDS = merkle.RECORD


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(record: dict) -> str:
    return digest(*["-" if record[f] is None else f"{len(str(record[f]).encode())}:{record[f]}" for f in FIELDS])


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i:i + 8]) for i in range(0, len(found[-1]), 8)])
    return found


def records() -> list[dict]:
    """Groups of 1, 2, 9, 65 and 1,100 records, one without a language, with odd values."""
    sizes = {None: 9, "de": 1, "en": 1100, "fr": 65, "é": 2}
    rows, i = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            i += 1
            rows.append({"doc_id": None if i % 400 == 0 else i * 7919 % 10007, "source": None if i % 5 == 0 else f"s{i % 3}",
                         "lang": lang, "n_chars": None if i % 7 == 0 else -i, "text": (None, "", "Text É " * (i % 9))[i % 3]})
    return rows + [dict(rows[12]), dict(rows[12])]


def changed(record: dict) -> bool:
    return record["doc_id"] is None or record["doc_id"] % 3 == 0


@pytest.fixture(scope="module")
def audited(spark):
    rows = spark.createDataFrame([(*[r[f] for f in FIELDS], "x", 5, "x") for r in records()], SCHEMA).drop("received")
    came = F.struct("doc_id", "source", "lang", "n_chars", F.lower("text").alias("text"))
    hit = F.col("doc_id").isNull() | (F.col("doc_id") % 3 == 0)
    return merkle.audit_records(rows.withColumn("received", F.when(hit, came))).collect()


def test_versions_equal_rebuilt_trees(audited):
    groups = {}
    for record in sorted(records(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r))):
        groups.setdefault(record["lang"], []).append(record)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: levels([leaf(r) for r in groups[lang]]) for lang in order}
    tops = levels([trees[lang][-1][0] for lang in order])
    found = {}
    for row in audited:
        found.setdefault((row["doc_id"], row["leaf"]), []).append(row)
    assert sum(map(len, found.values())) == len(records())
    for number, lang in enumerate(order):
        for at, record in enumerate(groups[lang]):
            row = found[record["doc_id"], leaf(record)].pop()
            came = leaf(record | {"text": record["text"] and record["text"].lower()}) if changed(record) else leaf(record)
            # The version's own nodes: the tree is rebuilt with the one record changed.
            new = levels([*trees[lang][0][:at], came, *trees[lang][0][at + 1:]]) if at % 40 == 0 or lang != "en" else None
            assert (row["subroot"], row["root"]) == (trees[lang][-1][0], tops[-1][0])
            assert row["verified"] == (came == leaf(record))
            if new:
                top = levels([*tops[0][:number], new[-1][0], *tops[0][number + 1:]])
                assert row["folded_root"] == top[-1][0]
                path = ([level[at // 8 ** i] for i, level in enumerate(new)]
                        + [level[number // 8 ** i] for i, level in enumerate(top)][1:])
                assert row["copied"] == (path if came != leaf(record) else None)


def test_one_record_is_its_own_root(spark):
    row = spark.createDataFrame([(1, "s", None, 4, "text", "x", 5, "x")], SCHEMA)
    got = merkle.audit_records(row.withColumn("received", F.lit(None).cast(row.select(F.struct(*FIELDS)).schema[0].dataType))).first()
    assert got["leaf"] == got["subroot"] == got["root"] == got["folded_root"]
    assert got["proof_sha256"] == digest("") and got["verified"] and got["copied"] is None


def test_empty_table(spark):
    rows = spark.createDataFrame([], SCHEMA).withColumn("received", F.struct(*FIELDS))
    assert merkle.audit_records(rows).collect() == []
