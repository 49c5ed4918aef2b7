"""Dumps beyond what Spark's VARIANT functions hold, and the scan that reads them."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from repute import schemas
from repute.sources import dumps as du
from repute.sources.deep_json import scan

FETCHED = dt.datetime(2024, 3, 1)


def chain(levels: int, extra: str = "") -> str:
    """A made-up dump whose every comment has one reply, written without recursion."""
    opened = "".join(f'{{"id":"c{i}","author":"u{i % 3}","body":"level {i} [\\"}}{extra}","created_utc":{1709000000 + i}.5,'
                     f'"replies":[' for i in range(levels))
    return '{"comments":[' + opened + "]}" * levels + '],"thread_id":"key1","thread_title":"t"}'


def random_json(rng: random.Random, depth: int = 0):
    kind = rng.randrange(8 if depth < 5 else 6)
    if kind == 7:
        return [random_json(rng, depth + 1) for _ in range(rng.randrange(4))]
    if kind == 6:
        keys = ["id", "body", "comments", "replies", "thread_id", 'q"\\u', ""]
        return {rng.choice(keys): random_json(rng, depth + 1) for _ in range(rng.randrange(6))}
    return [None, True, -1.5e3, "a]}\n\\\"", "é ", 12][kind]


def walk(nodes, parent, depth, out):
    for position, node in enumerate(nodes):
        own = node if isinstance(node, dict) else {}
        out.append((parent, depth, position, {k: own[k] for k in ("id", "author", "body", "created_utc") if k in own}, node))
        if isinstance(own.get("replies"), list):
            walk(own["replies"], own.get("id"), depth + 1, out)
    return out


def test_scan_equals_the_json_module():
    rng = random.Random(1)
    for _ in range(3000):
        doc = {"comments": random_json(rng), "x": random_json(rng), "thread_id": random_json(rng)}
        text = json.dumps(doc, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5)
        top, parts = scan(text)
        expected = walk(doc["comments"], None, 0, []) if isinstance(doc["comments"], list) else []
        assert json.loads(top.members["thread_id"]) == doc["thread_id"]
        got = [(p.parent and json.loads(p.parent.members.get("id", "null")), p.depth, p.position,
                {k: json.loads(v) for k, v in p.members.items()}, json.loads(text[p.begin:p.end])) for p in parts]
        assert got == expected
        # A text with a character missing is read only if the json module reads it too.
        cut = rng.randrange(len(text))
        broken = text[:cut] + text[cut + 1:]
        try:
            valid = isinstance(json.loads(broken), dict)
        except ValueError:
            valid = False
        assert (scan(broken) is not None) == valid, broken


@pytest.fixture(scope="module")
def threads(spark):
    return spark.createDataFrame([(1, "key1", "c", "u/", "n", "{}", True)], schemas.THREADS)


def test_three_thousand_levels(spark, threads):
    dumps = spark.createDataFrame([(1, FETCHED, chain(3000)), (2, FETCHED, chain(3)), (3, FETCHED, chain(3000)[:-1]),
                                   (4, FETCHED, chain(800).replace("key1", "other"))], schemas.THREAD_DUMPS)
    rows = du.flatten_comment_tree(dumps, threads)
    found = {(r["dump_id"], r["depth"]): r for r in rows.collect()}
    assert set(found) == {(1, i) for i in range(3000)} | {(2, i) for i in range(3)}
    for (dump, depth), row in found.items():
        assert (row["message_id"], row["parent_id"]) == (f"c{depth}", f"c{depth - 1}" if depth else None)
        assert (row["body"], row["thread_id"], row["user_key"]) == (f'level {depth} ["}}', 1, f"u{depth % 3}")
        assert row["created"] == dt.datetime(1970, 1, 1) + dt.timedelta(seconds=1709000000.5 + depth)
    top, aside = du.read_thread_dumps(dumps, threads)
    assert {(r["dump_id"], r["comment_id"], r["position"]) for r in top.collect()} == {(1, "c0", 0), (2, "c0", 0)}
    assert {tuple(r) for r in aside.collect()} == {(3, "bad_json"), (4, "unknown_thread")}


def test_old_comments_take_their_replies_along(spark, threads):
    dumps = spark.createDataFrame([(1, FETCHED, chain(700)), (2, FETCHED, chain(7))], schemas.THREAD_DUMPS)
    valid = du.valid_dumps(du.parse_dumps(dumps, threads))
    rows = du.comment_levels(valid, keep=F.col("body") != 'level 5 ["}', with_node=True).collect()
    assert {(r["dump_id"], r["depth"]) for r in rows} == {(d, i) for d in (1, 2) for i in range(5)}
    assert all(r["raw_json"].replace(" ", "").startswith("{") for r in rows)


COUNT = """
import sys
from pyspark.sql import functions as F
from repute import schemas
from repute.session import build_session
from repute.sources import dumps as du

spark = build_session("local[2]", shuffle_partitions=2)
threads = spark.createDataFrame([(1, "key1", "c", "u/", "n", "{}", True)], schemas.THREADS)
rows = du.flatten_comment_tree(spark.read.schema(schemas.THREAD_DUMPS).parquet(sys.argv[1]), threads)
print(*rows.agg(F.count("*"), F.count_distinct("message_id"), F.sum(F.length("body"))).first())
"""


def test_a_dump_of_140_megabytes(tmp_path):
    """In a process of its own, since one such text needs more memory than Spark gives itself by default."""
    comments = ",".join(f'{{"id":"{i}","body":"{"x" * 10_000}","replies":[]}}' for i in range(14_000))
    payload = '{"thread_id":"key1","comments":[' + comments + "]}"
    pq.write_table(pa.table({"dump_id": [1], "fetched_at": [FETCHED], "payload": [payload]}), tmp_path / "dumps.parquet")
    settings = os.environ | {"PYSPARK_SUBMIT_ARGS": "--driver-memory 3g pyspark-shell",
                             "PYTHONPATH": os.pathsep.join([str(Path(__file__).parent.parent), *sys.path])}
    done = subprocess.run([sys.executable, "-c", COUNT, str(tmp_path / "dumps.parquet")], env=settings, timeout=600,
                          capture_output=True, text=True)
    assert done.stdout.split() == ["14000", "14000", "140000000"], done.stderr[-3000:]
