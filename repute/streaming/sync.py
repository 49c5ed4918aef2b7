"""Streaming merges into the message store: thread dumps and fetched replies.

Both merges keep, per message id, the winning occurrence of everything seen
so far (a ``max_by`` over the earlier winners and the new micro-batch) and
rebuild the messages table from the stored base table and those winners.
Picking a maximum is associative and commutative, so the final tables do
not depend on the order in which files land or on how they are batched, and
a file that lands twice changes nothing.  Both sources may feed one store: each
merge rebuilds the tables from the winners of both.  A store takes one writer at
a time.  The same holds for the first
spelling of each new author (a ``min_by``).

The store holds, besides ``messages`` and ``users``:

- ``base_messages`` / ``base_users``: the tables as they were before the
  stream started (the seed, never rewritten);
- ``dump_winners`` or ``reply_winners``: the winning occurrence per message;
- ``author_firsts``: earliest occurrence of each author not in the base users;
- ``dump_quarantine``: dumps that could not be used, with the reason.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..operators import merge as mg
from ..sources import dumps as du
from ..sources.store import TableStore
from ..sources.tables import table_path

DUMP_WINNERS = "dump_winners"
REPLY_WINNERS = "reply_winners"
AUTHOR_FIRSTS = "author_firsts"
QUARANTINE = "dump_quarantine"

# Columns of a winning comment occurrence: the message fields plus the fields
# that order occurrences.
WINNER_COLUMNS = ["message_id", "parent_id", "author", "user_key", "thread_id", "body",
                  "created", "raw_json", "dump_id", "fetched_at", "depth"]
REPLY_COLUMNS = ["message_id", "parent_id", "author", "user_key", "thread_id", "body",
                 "created", "fetched_at"]


def seed_message_store(store: TableStore, data_dir: str) -> None:
    """Point a new store at the stored tables of ``data_dir`` (no copy)."""
    names = ["threads", "users", "messages"]
    paths = {n: table_path(data_dir, n) for n in names}
    paths["base_messages"] = paths["messages"]
    paths["base_users"] = paths["users"]
    store.seed_paths(paths)


def _read(store: TableStore, name: str, schema=None) -> DataFrame | None:
    if not store.has(name):
        return None
    path = store.current()[name]
    reader = store.spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _base(store: TableStore, name: str, schema) -> DataFrame:
    return store.spark.read.schema(schema).parquet(store.current()[name])


def recent_since(lookback: timedelta | None):
    """Predicate of the incremental sync: created later than fetched_at - lookback."""
    if lookback is None:
        return None
    seconds = int(lookback.total_seconds())
    return F.col("created") > F.col("fetched_at") - F.make_dt_interval(secs=F.lit(seconds))


def merge_author_firsts(previous: DataFrame | None, occurrences: DataFrame,
                        base_users: DataFrame) -> DataFrame:
    """Earliest occurrence per author not in the base users.

    ``occurrences`` has ``user_key``, ``author`` and an ordering struct ``o``.
    """
    fresh = occurrences.join(base_users.select("user_key"), "user_key", "left_anti")
    both = fresh if previous is None else previous.unionByName(fresh)
    return (both.groupBy("user_key")
            .agg(F.min_by("author", "o").alias("author"), F.min("o").alias("o")))


def users_from_firsts(base_users: DataFrame, firsts: DataFrame) -> DataFrame:
    added = firsts.select("user_key", F.col("author").alias("username"),
                          F.lit(0).alias("count_offset"))
    return base_users.select(*schemas.USER_COLUMNS).unionByName(added)


def _all_users(base_users: DataFrame, firsts: DataFrame | None, replies: DataFrame | None) -> DataFrame:
    """Base users plus unseen authors of both sources; the spelling in a dump goes first."""
    users = base_users if firsts is None else users_from_firsts(base_users, firsts)
    return users if replies is None else mg.reply_users(users, replies)


def merge_dump_batch(store: TableStore, batch: DataFrame, key: str,
                     lookback: timedelta | None = timedelta(days=7)) -> None:
    """Merge one micro-batch of thread dumps into the store and publish it."""
    spark = store.spark
    threads = _base(store, "threads", schemas.THREADS)
    base_messages = _base(store, "base_messages", schemas.MESSAGES)
    base_users = _base(store, "base_users", schemas.USERS)
    parsed = du.parse_dumps(batch, threads).persist()
    held: list = [parsed]
    comments = du.comment_levels(du.valid_dumps(parsed), keep=recent_since(lookback),
                                 with_node=True, hold=held)
    previous = _read(store, DUMP_WINNERS)
    occurrences = comments.select(*WINNER_COLUMNS)
    if previous is not None:
        occurrences = previous.select(*WINNER_COLUMNS).unionByName(occurrences)
    winners = mg.winning_comments(occurrences).select(*WINNER_COLUMNS)
    order = F.struct("fetched_at", "dump_id", "created", "message_id")
    firsts = merge_author_firsts(_read(store, AUTHOR_FIRSTS),
                                 comments.select("user_key", "author", order.alias("o")),
                                 base_users)
    quarantine = du.quarantine(parsed)
    old_quarantine = _read(store, QUARANTINE)
    if old_quarantine is not None:
        quarantine = old_quarantine.unionByName(quarantine).dropDuplicates(["dump_id"])
    try:
        # Winners and firsts are written first: the merged tables are then
        # rebuilt from those files, not from a second pass over the batch.
        staged = store.stage(key, {DUMP_WINNERS: winners, AUTHOR_FIRSTS: firsts,
                                   QUARANTINE: quarantine})
        winners = spark.read.parquet(staged[DUMP_WINNERS])
        firsts = spark.read.parquet(staged[AUTHOR_FIRSTS])
        replies = _read(store, REPLY_WINNERS)
        store.publish(key, {
            "messages": mg.merge_messages(base_messages, winners, replies),
            "users": _all_users(base_users, firsts, replies),
        }, staged=staged)
    finally:
        for frame in held:
            frame.unpersist()


def merge_reply_batch(store: TableStore, batch: DataFrame, key: str) -> None:
    """Merge one micro-batch of fetched reply rows into the store and publish it."""
    spark = store.spark
    base_messages = _base(store, "base_messages", schemas.MESSAGES)
    base_users = _base(store, "base_users", schemas.USERS)
    cleaned = du.read_reply_list(batch).select(*REPLY_COLUMNS)
    previous = _read(store, REPLY_WINNERS)
    if previous is not None:
        cleaned = previous.select(*REPLY_COLUMNS).unionByName(cleaned)
    winners = mg.winning_replies(cleaned).select(*REPLY_COLUMNS)
    staged = store.stage(key, {REPLY_WINNERS: winners})
    winners = spark.read.parquet(staged[REPLY_WINNERS])
    store.publish(key, {
        "messages": mg.merge_messages(base_messages, _read(store, DUMP_WINNERS), winners),
        "users": _all_users(base_users, _read(store, AUTHOR_FIRSTS), winners),
    }, staged=staged)
