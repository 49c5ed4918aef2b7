"""Audits: trades and messages the acknowledging bot has missed.

Every audit is an anti-join (``left_anti``) against the set of acknowledged
ids; none builds a NOT IN or a LEFT JOIN ... IS NULL, so NULL keys never empty
a result and the planner never falls back to a nested loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as tx
from .scope import Scope, in_scope
from .trades import participants, trade_pairs

# At most this many distinct ack authors per parent are kept: with two traders
# to exclude, three authors always decide whether a third party acked.
_ACK_AUTHORS_NEEDED = 3


def _urls(threads: DataFrame, key: str = "thread_id") -> DataFrame:
    return threads.select(F.col("thread_id").alias(key), "url")


def unacked_trade_log(messages: DataFrame, users: DataFrame, threads: DataFrame,
                      scope: Scope = None) -> DataFrame:
    """Trade-log pairs whose confirmation has no direct reply containing 'added'.

    Acks come from every stored message, any author and any thread.
    """
    acked = (messages.filter(tx.is_ack() & tx.is_reply())
             .select(F.col("parent_id").alias("confirmation_id")))
    return (trade_pairs(messages, users, threads, scope)
            .join(acked, "confirmation_id", "left_anti")
            .select("post_id", "confirmation_id", "poster", "confirmer", "post_body",
                    "confirmation_body", "post_created"))


def unacked_by_third_party(messages: DataFrame, users: DataFrame, threads: DataFrame,
                           scope: Scope = (2,)) -> DataFrame:
    """Confirmations no one but the two traders acknowledged, under it or its post.

    A confirmation whose parent is missing or not a post is always listed.
    Acks are reduced to at most three distinct authors per parent before they
    meet the trades, so a post with many acks never fans out.
    """
    m = participants(messages, users, threads, scope)
    confirmations = m.filter(tx.is_reply() & tx.is_confirmation())
    posts = m.filter(tx.is_top_level()).select(F.col("message_id").alias("parent_id"),
                                               F.col("user_key").alias("poster"))
    pairs = (confirmations.select(F.col("message_id").alias("confirmation_id"), "parent_id",
                                  F.col("user_key").alias("confirmer"))
             .join(posts, "parent_id", "inner"))
    ack_authors = (m.filter(tx.is_ack() & tx.is_reply())
                   .select(F.col("parent_id").alias("target"),
                           F.col("user_key").alias("ack_author")).distinct())
    rank = F.row_number().over(Window.partitionBy("target").orderBy("ack_author"))
    ack_authors = (ack_authors.withColumn("r", rank)
                   .filter(F.col("r") <= _ACK_AUTHORS_NEEDED).drop("r"))
    targets = pairs.select("confirmation_id", "poster", "confirmer",
                           F.explode(F.array("confirmation_id", "parent_id")).alias("target"))
    acked = (targets.join(ack_authors, "target", "inner")
             .filter((F.col("ack_author") != F.col("poster"))
                     & (F.col("ack_author") != F.col("confirmer")))
             .select("confirmation_id"))
    return (confirmations.join(acked, F.col("message_id") == F.col("confirmation_id"),
                               "left_anti")
            .join(_urls(threads), "thread_id", "left")
            .select("parent_id", F.col("message_id").alias("confirmation_id"),
                    tx.link("url", "parent_id").alias("link"), "created"))


def _posts(messages: DataFrame, threads: DataFrame, scope: Scope) -> tuple[DataFrame, DataFrame]:
    s = in_scope(messages, threads, scope)
    return s, s.filter(tx.is_top_level())


def _acked_posts(messages: DataFrame, scoped: DataFrame) -> DataFrame:
    """Posts with a scoped reply that itself has a reply holding the word 'added'."""
    word_acked = (messages.filter(tx.contains_word_ci("body", tx.ADDED) & tx.is_reply())
                  .select(F.col("parent_id").alias("message_id")))
    return (scoped.filter(tx.is_reply()).join(word_acked, "message_id", "left_semi")
            .select(F.col("parent_id").alias("message_id")))


def posts_without_ack(messages: DataFrame, threads: DataFrame, scope: Scope = None) -> DataFrame:
    """Posts in scope with no grandchild holding the word 'added'."""
    scoped, posts = _posts(messages, threads, scope)
    return (posts.join(_acked_posts(messages, scoped), "message_id", "left_anti")
            .join(_urls(threads), "thread_id", "left")
            .select("message_id", tx.link("url", "message_id").alias("link"), "created"))


def confirmed_posts_without_ack(messages: DataFrame, threads: DataFrame,
                                scope: Scope = None) -> DataFrame:
    """posts_without_ack limited to posts with a scoped direct reply holding 'confirmed'."""
    scoped, _ = _posts(messages, threads, scope)
    confirmed = (scoped.filter(tx.is_reply() & tx.is_confirmation())
                 .select(F.col("parent_id").alias("message_id")))
    return posts_without_ack(messages, threads, scope).join(confirmed, "message_id", "left_semi")


def open_trade_posts(messages: DataFrame, users: DataFrame, threads: DataFrame,
                     user: str | None = None) -> DataFrame:
    """Posts that tag someone and have no reply containing 'confirmed' yet."""
    posts = (participants(messages, users, threads, "registered")
             .filter(tx.is_top_level())
             .withColumn("mentions", tx.mentions("body"))
             .filter(F.size("mentions") > 0))
    if user is not None:
        u = user.lower()
        posts = posts.filter((F.col("user_key") == u)
                             | F.exists("mentions", lambda x: F.lower(x) == F.lit(u)))
    confirmed = (messages.filter(tx.is_reply() & tx.is_confirmation())
                 .select(F.col("parent_id").alias("message_id")))
    return (posts.join(confirmed, "message_id", "left_anti")
            .join(_urls(threads), "thread_id", "left")
            .select("message_id", "created", F.col("user_key").alias("poster"),
                    F.array_join("mentions", ", ").alias("tagged"), "body",
                    tx.link("url", "message_id").alias("link")))


def _first(df: DataFrame, limit: int | None) -> DataFrame:
    """The first rows by (created, message_id); a top-k sort, not a global one."""
    ordered = df.orderBy(F.col("created").asc_nulls_first(), F.col("message_id").asc())
    return ordered if limit is None else ordered.limit(limit)


def replies_outside_ack_chain(messages: DataFrame, threads: DataFrame, as_of=None,
                              hours: float = 48, scope: Scope = "active",
                              limit: int | None = 10_000) -> DataFrame:
    """Recent replies that are neither an ack nor its parent or grandparent, oldest first."""
    scoped = in_scope(messages, threads, scope)
    acks = scoped.filter(tx.is_ack()).select(F.col("message_id").alias("ack_id"),
                                             F.col("parent_id").alias("p1"))
    stored = messages.select(F.col("message_id").alias("p1"), F.col("parent_id").alias("p2"))
    chain = (acks.join(stored, "p1", "left")
             .select(F.explode(F.array("ack_id", "p1", "p2")).alias("message_id"))
             .filter(F.col("message_id").isNotNull()))
    candidates = (scoped.filter(tx.is_reply() & (F.col("created") > tx.hours_before(as_of, hours)))
                  .join(chain, "message_id", "left_anti")
                  .join(_urls(threads), "thread_id", "left")
                  .select("message_id", tx.link("url", "parent_id").alias("parent_link"),
                          "created"))
    return _first(candidates, limit)


def top_level_confirmations(messages: DataFrame, threads: DataFrame, since=None) -> DataFrame:
    """Top-level comments containing 'confirmed' (misplaced confirmations), with a link."""
    rows = messages.filter(tx.is_top_level() & tx.is_confirmation())
    if since is not None:
        rows = rows.filter(F.col("created") > tx.ts(since))
    return (rows.join(_urls(threads), "thread_id", "left")
            .select("message_id", "user_key", "thread_id", "body", "created",
                    tx.link("url", "message_id").alias("link")))


def unacked_in_payload(messages: DataFrame, threads: DataFrame, as_of=None,
                       hours: float | None = 72) -> DataFrame:
    """Recent confirmations whose stored payload holds no case-sensitive 'Added'."""
    rows = messages.filter(tx.is_confirmation()
                           & (F.col("raw_json").isNull() | ~tx.contains_cs("raw_json", tx.ACK_CASED)))
    if hours is not None:
        rows = rows.filter(F.col("created") > tx.hours_before(as_of, hours))
    parent_link = F.when(tx.is_reply(), tx.link("url", "parent_id"))
    return (rows.join(_urls(threads), "thread_id", "left")
            .select("message_id", "parent_id", "created", parent_link.alias("parent_link"),
                    "raw_json"))


def recent_non_ack_messages(messages: DataFrame, threads: DataFrame, as_of=None,
                            hours: float = 48, scope: Scope = "active",
                            limit: int | None = 10_000) -> DataFrame:
    """Recent messages in scope without the whole word 'added', oldest first."""
    rows = (in_scope(messages, threads, scope)
            .filter((F.col("created") > tx.hours_before(as_of, hours))
                    & ~tx.contains_word_ci("body", tx.ADDED))
            .join(_urls(threads), "thread_id", "left")
            .select("message_id", tx.link("url", "message_id").alias("link"), "created"))
    return _first(rows, limit)


def thread_health(messages: DataFrame, users: DataFrame, threads: DataFrame) -> DataFrame:
    """Per registered thread and day: posts, confirmations, acks and still-open posts.

    A thread whose confirmations keep coming while its acks stop is one the
    bot has stopped serving.  Every stored message of a registered thread
    counts once, on the day it was created (NULL for messages without a
    time); open posts are those ``open_trade_posts`` lists.  One partial +
    final aggregate on (thread, day), so a hot thread is combined map-side.
    """
    open_ids = (open_trade_posts(messages, users, threads)
                .select("message_id", F.lit(1).alias("open_post")))
    flags = (in_scope(messages, threads, "registered")
             .join(open_ids, "message_id", "left")
             .select("thread_id", F.to_date("created").alias("day"),
                     tx.is_top_level().cast("int").alias("post"),
                     (tx.is_reply() & tx.is_confirmation()).cast("int").alias("confirmation"),
                     tx.is_ack().cast("int").alias("ack"),
                     F.coalesce("open_post", F.lit(0)).alias("open_post")))
    counts = flags.groupBy("thread_id", "day").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("post").alias("posts"),
        F.sum("confirmation").alias("confirmations"), F.sum("ack").alias("acks"),
        F.sum("open_post").alias("open_posts"))
    return (counts.join(threads.select("thread_id", "community"), "thread_id", "left")
            .select("thread_id", "community", "day", "messages", "posts", "confirmations",
                    "acks", "open_posts"))
