"""Merging fetched comments, replies and flair snapshots into the stored tables.

Each merge is one aggregate that picks the winning occurrence per key
(``max_by`` over an ordering struct: partial aggregation, no sort of a whole
group) and a join of the winners with the stored table that can broadcast them.
A rerun on the merged output changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import flair_text as ft
from ..functions import text as tx
from ..sources.dumps import comment_levels, parse_dumps, valid_dumps

INSERT, UPDATE, UNCHANGED = "insert", "update", "unchanged"
HIT_BITS = 1 << 25  # of the bitmap of changed messages; half a million words at most


def dump_comments(thread_dumps: DataFrame, threads: DataFrame, keep=None) -> DataFrame:
    """Comments of valid dumps at any depth, with their subtree as JSON."""
    return comment_levels(valid_dumps(parse_dumps(thread_dumps, threads)), keep=keep,
                          with_node=True)


def winning_comments(comments: DataFrame) -> DataFrame:
    """Per message_id the occurrence with the latest fetched_at, then highest dump_id."""
    fields = F.struct("parent_id", "author", "user_key", "thread_id", "body", "created",
                      "raw_json", "dump_id", "fetched_at", "depth")
    order = F.struct("fetched_at", "dump_id", "depth")
    return (comments.groupBy("message_id").agg(F.max_by(fields, order).alias("w"))
            .select("message_id", "w.*"))


def new_users(users: DataFrame, authors: DataFrame, order_cols: list[str]) -> DataFrame:
    """Rows for authors not yet known: earliest spelling by ``order_cols``, offset 0."""
    first = F.min_by("author", F.struct(*order_cols))
    return (authors.join(users.select("user_key"), "user_key", "left_anti")
            .groupBy("user_key").agg(first.alias("username"))
            .select("user_key", "username", F.lit(0).alias("count_offset")))


def upsert_users(users: DataFrame, comments: DataFrame) -> DataFrame:
    """Known users unchanged plus one row per unseen author of the comments."""
    added = new_users(users, comments,
                      ["fetched_at", "dump_id", "created", "message_id"])
    return users.select(*schemas.USER_COLUMNS).unionByName(added)


def upsert_messages(messages: DataFrame, winners: DataFrame) -> DataFrame:
    """Change set of a merge: insert, update (body differs) or unchanged, per message_id."""
    stored = messages.select("message_id", F.col("body").alias("old_body"),
                             F.lit(True).alias("stored"))
    j = winners.join(stored, "message_id", "left")
    action = (F.when(F.col("stored").isNull(), F.lit(INSERT))
              .when(~F.col("old_body").eqNullSafe(F.col("body")), F.lit(UPDATE))
              .otherwise(F.lit(UNCHANGED)))
    return j.select("message_id", action.alias("action"), "old_body",
                    F.col("body").alias("new_body"), "dump_id")


def winning_replies(replies: DataFrame) -> DataFrame:
    """Per message_id the cleaned reply with the latest fetched_at, greatest body, latest created."""
    fields = F.struct("parent_id", "author", "user_key", "thread_id", "body", "created",
                      "fetched_at")
    order = F.struct("fetched_at", "body", "created")
    return (replies.groupBy("message_id").agg(F.max_by(fields, order).alias("w"))
            .select("message_id", "w.*"))


def _sources(comments: DataFrame | None, replies: DataFrame | None) -> DataFrame:
    """Winning comment ``d`` and winning reply ``r`` of each message found in either source."""
    fields = ["parent_id", "user_key", "thread_id", "body", "created", "fetched_at"]
    d = comments and comments.select("message_id", F.struct(*fields, "raw_json").alias("d"))
    r = replies and replies.select("message_id", F.struct(*fields).alias("r"))
    if d and r:
        return d.join(r, "message_id", "full_outer")
    return (d or r).withColumn("r" if d else "d", F.lit(None).cast((d or r).schema[1].dataType))


def _split_by_hits(messages: DataFrame, winners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Messages that winners may change, and those that none does.

    Ids set bits of a bitmap by their hash.  Its size is bounded, so it can be
    broadcast whatever the number of winners; the few other messages whose
    bits are set as well end in the first part.
    """
    def bit(name: str) -> Column:
        return F.pmod(F.xxhash64("message_id"), F.lit(HIT_BITS)).alias(name)

    word, place = F.shiftright("_bit", 6).alias("_word"), (F.col("_bit") % 64).cast("int")
    words = (winners.select(bit("_bit")).groupBy(word)
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place)).alias("_bits")))
    marked = (messages.withColumn("_bit", bit("_bit")).withColumn("_word", word)
              .join(F.broadcast(words), "_word", "left"))
    hit = F.coalesce(F.getbit("_bits", place), F.lit(0)) == 1
    return marked.filter(hit).select(*messages.columns), marked.filter(~hit).select(*messages.columns)


def merge_messages(messages: DataFrame, comments: DataFrame | None = None,
                   replies: DataFrame | None = None) -> DataFrame:
    """Stored messages brought up to date from winning dump comments, winning replies or both.

    The body comes from whichever was fetched later, the reply on a tie.  Time
    and author come from the reply; without one a stored message keeps its own.
    Parent, thread and payload of a stored message stay.  Only messages that the
    winners may change are joined with them; all others pass without a shuffle.
    """
    w = _sources(comments, replies)
    messages, untouched = _split_by_hits(messages.select(*schemas.MESSAGE_COLUMNS), w)
    d, r = F.col("d").isNotNull(), F.col("r").isNotNull()
    newer = d & (~r | F.coalesce(F.col("d.fetched_at") > F.col("r.fetched_at"), F.lit(False)))
    body = F.when(newer, F.col("d.body")).when(r, F.col("r.body"))

    def fresh(name: str, otherwise: str) -> Column:
        return F.when(r, F.col(f"r.{name}")).otherwise(F.col(otherwise)).alias(name)

    def placed(name: str) -> Column:
        return F.when(d, F.col(f"d.{name}")).otherwise(F.col(f"r.{name}"))

    stored = messages.select(*schemas.MESSAGE_COLUMNS).join(w, "message_id", "left").select(
        "message_id", "parent_id", fresh("user_key", "user_key"), "thread_id",
        F.when(d | r, body).otherwise(F.col("body")).alias("body"),
        fresh("created", "created"), "raw_json")
    added = w.join(messages.select("message_id"), "message_id", "left_anti").select(
        "message_id", placed("parent_id").alias("parent_id"), fresh("user_key", "d.user_key"),
        placed("thread_id").alias("thread_id"), body.alias("body"), fresh("created", "d.created"),
        F.when(d, F.col("d")["raw_json"]).alias("raw_json") if comments is not None
        else F.lit(None).cast("string").alias("raw_json"))
    return untouched.unionByName(stored).unionByName(added)


def reply_users(users: DataFrame, winners: DataFrame) -> DataFrame:
    """Known users plus the authors of winning replies not yet known."""
    added = new_users(users, winners.withColumnRenamed("message_id", "reply_id"),
                      ["fetched_at", "reply_id"])
    return users.select(*schemas.USER_COLUMNS).unionByName(added)


def import_flair_snapshot(flair: DataFrame, entries: DataFrame, users: DataFrame,
                          as_of=None) -> tuple[DataFrame, DataFrame]:
    """Upsert counts parsed from displayed labels into stored flair.

    ``entries`` are latest displayed labels of one community.  Returns the new
    flair table and the entries of unknown users (rejected).
    """
    parsed = entries.select("user_key", F.col("flair_text").alias("label"),
                            ft.snapshot_count("flair_text").alias("n"),
                            F.to_json(ft.emojis("flair_text")).alias("e"))
    known = parsed.join(users.select("user_key"), "user_key", "left_semi")
    rejected = (entries.join(users.select("user_key"), "user_key", "left_anti")
                .select("community", "user_key", "username", "flair_text",
                        F.lit("unknown_user").alias("reason")))
    j = flair.select(*schemas.FLAIR_COLUMNS, F.lit(True).alias("kept")).join(
        known, "user_key", "full_outer")
    hit = F.col("n").isNotNull()
    new = F.col("kept").isNull()
    out = j.select(
        "user_key",
        F.when(new, F.col("label")).otherwise(F.col("flair_text")).alias("flair_text"),
        F.when(hit, F.col("n")).otherwise(F.col("trade_count")).alias("trade_count"),
        F.when(hit, F.col("e")).otherwise(F.col("emojis")).alias("emojis"),
        F.when(hit, tx.ts(as_of)).otherwise(F.col("updated")).alias("updated"))
    return out, rejected
