"""Trade jobs on the hand-built forest: each case gives its own answer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from repute.operators import audits as au
from repute.operators import ledger as lg
from repute.operators import reports as rp
from repute.operators import trades as tr

from . import forest


@pytest.fixture(scope="module")
def t(spark):
    return (forest.messages(spark), forest.users(spark), forest.threads(spark))


def ids(df, col):
    return sorted(r[col] for r in df.select(col).collect())


def test_trade_log_and_valid_trades(t):
    m, u, th = t
    assert ids(tr.trade_log(m, u, th, [2]), "confirmation_id") == \
        ["a2", "b2", "c2", "d2", "e2", "f2", "g2", "g3", "h2", "i2", "j2"]
    assert ids(tr.valid_trades(m, u, th, [2]), "confirmation_id") == \
        ["a2", "b2", "e2", "f2", "g2", "g3", "h2", "i2", "j2"]


@pytest.mark.parametrize("scope,expected", [
    ([2], {"alice": 6, "bob": 5, "carol": 5, "d_n": 1}),
    ([4], {"bob": 2, "alice": 1, "carol": 1}),
    (("all_but", [1]), {"alice": 7, "bob": 7, "carol": 6, "d_n": 1}),
])
def test_trade_counts(t, scope, expected):
    m, u, th = t
    got = {r["user_key"]: r["trade_count"] for r in tr.trade_counts(m, u, th, scope).collect()}
    assert got == expected


def test_counts_with_deleted_sum_to_twice_the_trades(t):
    m, u, th = t
    total = tr.trade_counts(m, u, th, [2], keep_deleted=True).agg(F.sum("trade_count")).first()[0]
    assert total == 2 * tr.valid_trades(m, u, th, [2]).count()


def test_partner_edges_are_symmetric(t):
    m, u, th = t
    edges = {(r[0], r[1]) for r in tr.partner_edges(m, u, th, [2]).collect()}
    pairs = [("alice", "bob"), ("alice", "carol"), ("alice", "[deleted]"), ("bob", "carol"),
             ("carol", "d_n")]
    assert edges == {p for a, b in pairs for p in ((a, b), (b, a))}


def test_audits(t):
    m, u, th = t
    assert ids(au.unacked_trade_log(m, u, th, [2]), "confirmation_id") == \
        ["b2", "c2", "d2", "e2", "f2", "g2", "g3", "h2", "j2"]
    assert ids(au.unacked_by_third_party(m, u, th, [2]), "confirmation_id") == \
        ["b2", "c2", "d2", "e2", "f2", "g2", "g3", "i2", "j2", "o2"]
    assert ids(au.posts_without_ack(m, th, [2]), "message_id") == \
        ["b1", "c1", "d1", "e1", "f1", "g1", "h1", "i1", "j1", "m1", "n1"]
    assert ids(au.confirmed_posts_without_ack(m, th, [2]), "message_id") == \
        ["b1", "c1", "d1", "e1", "f1", "g1", "h1", "i1", "j1"]
    assert ids(au.open_trade_posts(m, u, th), "message_id") == ["k1", "m1", "n1"]
    assert ids(au.top_level_confirmations(m, th), "message_id") == ["n1"]


def test_mentions(spark):
    # Made-up body mixing every mention form.
    df = spark.createDataFrame([("x", "u/Bob U/bob /u/x (u/y) u/Bob u/a-b_c!")],
                               "message_id string, body string")
    assert rp.extract_mentions(df).first()["mentions"] == ["Bob", "bob", "a-b_c"]


EXPECTED_VERDICTS = {
    "credit": ["b2", "d2", "e2", "f2", "g2", "j2", "k2", "l2"],
    "superseded": ["b3", "g3", "l3"],
    "acked": ["a2", "i2"],
    "parent_acked": ["h2"],
    "self": ["c2"],
    "no_parent": ["o2"],
}


def test_credit_decisions(spark, t):
    m, u, th = t
    got = lg.credit_decisions(m, u, th, forest.empty(spark, "credits"), forest.AS_OF)
    by = {}
    for r in got.collect():
        by.setdefault(r["verdict"], []).append(r["confirmation_id"])
    assert {k: sorted(v) for k, v in by.items()} == EXPECTED_VERDICTS


def test_rerun_after_recording_credits_gives_no_credit(spark, t):
    m, u, th = t
    credits = forest.empty(spark, "credits")
    first = lg.credit_decisions(m, u, th, credits, forest.AS_OF)
    rows = lg.new_credit_rows(m, first, 1, forest.AS_OF)
    again = lg.credit_decisions(m, u, th, rows, forest.AS_OF)
    assert again.filter(F.col("verdict") == "credit").count() == 0
    paths = {r["confirmation_id"]: r["path"] for r in rows.collect()}
    assert paths["b2"] == ["b2", "b1"] and paths["k2"] == ["k2", "k1"]


def test_require_mention(spark, t):
    m, u, th = t
    got = lg.credit_decisions(m, u, th, forest.empty(spark, "credits"), forest.AS_OF,
                              require_mention=True)
    verdict = {r["confirmation_id"]: r["verdict"] for r in got.collect()}
    # d1 tags alice, not bob; e1 'u/bobby' holds 'bob'; b3's parent b2 lacks 'alice'.
    assert verdict["d2"] == "not_tagged"
    assert verdict["e2"] == "credit"
    assert verdict["b3"] == "not_tagged"
