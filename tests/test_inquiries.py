"""Inquiries on small rows made up for the tests, and user pages against a plain build."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

from repute import schemas
from repute.operators import inquiries as iq
from repute.plans import reports

DAY = dt.datetime(2024, 3, 1)


def one_edit(a: str, b: str) -> bool:
    """Whether inserting, removing or replacing one character turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def test_misspelled_tags_equal_all_pairs(spark):
    rng = random.Random(2)
    names = sorted({"".join(rng.choices("abé", k=rng.randint(1, 5))) for _ in range(120)} | {"poster"})
    tagged = sorted({"".join(rng.choices("abAB", k=rng.randint(1, 6))) for _ in range(80)} | {"x" * 5000, "poste"})
    users = spark.createDataFrame([(n, n.title(), None) for n in names], schemas.USERS)
    threads = spark.createDataFrame([(1, "k", "c", "u/", "n", "{}", True)], schemas.THREADS)
    messages = spark.createDataFrame([(f"m{i}", None, "poster", 1, f"u/{tag} and u/{tag.lower()}", DAY, None)
                                      for i, tag in enumerate(tagged)], schemas.MESSAGES)
    found = iq.misspelled_tags(messages, users, threads).collect()
    expected = {(f"m{i}", tag.lower(), name) for i, tag in enumerate(tagged) if tag.lower() not in names
                for name in names if one_edit(tag.lower(), name) and name != "poster"}
    assert len(expected) > 50
    assert sorted((r["message_id"], r["tagged"], r["suggestion"]) for r in found) == sorted(expected)


def test_shortened_names_are_not_broadcast(spark, sf001):
    """There are many more of them than of users, so they must not pass through one process."""
    plan = reports.misspelled_tags(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [shortened#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins), plan


def test_versions_do_not_depend_on_arrival(spark):
    def fetch(key, day, body):
        return (key, "t1_p", "a", body, 1.0, 1, DAY + dt.timedelta(days=day))

    rows = [fetch("r", 0, "one"), fetch("r", 1, "one"), fetch("r", 2, "two"), fetch("r", 3, None), fetch("r", 4, "one"),
            fetch("same", 0, "x"), fetch("same", 5, "x"), fetch("r", 2, "two"), fetch("case", 0, "A"), fetch("case", 0, "a ")]
    messages = spark.createDataFrame([("c", "r", "b", 1, "Confirmed!", DAY + dt.timedelta(days=2), None)], schemas.MESSAGES)
    comments = spark.createDataFrame([], "message_id string, fetched_at timestamp_ntz, body string")
    for seed in range(2):
        random.Random(seed).shuffle(rows)
        replies = spark.createDataFrame(rows, schemas.FETCHED_REPLIES)
        found = iq.edit_history(comments, replies, messages).orderBy("message_id", "version").collect()
        assert [(r["message_id"], r["version"], r["body"], r["first_seen"].day, r["last_seen"].day, r["after_confirmation"])
                for r in found] == [("case", 1, "A", 1, 1, False), ("case", 2, "a ", 1, 1, False), ("r", 1, "one", 1, 2, False),
                                    ("r", 2, "two", 3, 3, False), ("r", 3, "one", 5, 5, True)]


def test_user_pages_equal_a_plain_build(spark, sf001, tmp_path):
    def clock(time):
        return time and time.strftime("%Y-%m-%dT%H:%M:%S")

    def latest_first(rows, key):
        return sorted(rows, key=lambda r: (r["created"] is None, -(r["created"] or DAY).timestamp(), r[key]))

    history, waiting = defaultdict(list), defaultdict(list)
    for row in reports.trade_history(spark, sf001).collect():
        for user in {row["poster"], row["confirmer"]}:
            history[user].append(row)
    for row in reports.open_trade_posts(spark, sf001).collect():
        for user in {row["poster"], *row["tagged"].lower().split(", ")}:
            waiting[user].append(row)
    partners = {r["user_key"]: json.loads(r["partners_json"]) for r in reports.trade_partners(spark, sf001).collect()}
    profiles = {r["user_key"]: r for r in reports.user_profiles(spark, sf001).collect()}
    users = {r["user_key"]: r["username"] for r in spark.read.parquet(f"{sf001}/users.parquet").collect()}
    out = str(tmp_path / "pages")
    pages = {r["user_key"]: r for r in reports.publish_user_pages(spark, sf001, out).collect()}
    assert set(pages) == set(users)
    for user, page in pages.items():
        profile = profiles.get(user)
        expected = {
            "username": users[user], "trade_count": profile and profile["trade_count"],
            "emojis": profile["emojis"] if profile else [], "updated": clock(profile and profile["updated"]),
            "partners": partners.get(user, []),
            "history": [{"created": clock(r["created"]), **{k: r[k] for k in ("poster", "confirmer", "trade", "confirmation", "link")}}
                        for r in latest_first(history[user], "confirmation_id")],
            "unconfirmed": [{"created": clock(r["created"]), **{k: r[k] for k in ("poster", "tagged", "body", "link")}}
                            for r in latest_first(waiting[user], "message_id")]}
        assert json.loads(page["document"]) == expected
        assert (page["n_partners"], page["n_history"], page["n_unconfirmed"]) == tuple(
            len(expected[k]) for k in ("partners", "history", "unconfirmed"))
    assert sum(p["n_history"] for p in pages.values()) == 2 * reports.valid_trades(spark, sf001).count()
