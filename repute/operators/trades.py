"""Trade log, valid trades, counts, partners and histories.

A *post* is a top-level comment ("traded with u/bob"); a *confirmation* is a
reply whose body contains 'confirmed'.  A trade-log pair joins each
confirmation to its top-level parent; a *valid* trade also needs two different
users and a post that tags the confirmer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as tx
from ..session import stage
from .components import components
from .scope import Scope, in_scope

DELETED = "[deleted]"

TRADE_LOG_COLUMNS = ["post_id", "confirmation_id", "poster", "confirmer", "post_body",
                     "confirmation_body"]


def participants(messages: DataFrame, users: DataFrame, threads: DataFrame,
                 scope: Scope = None) -> DataFrame:
    """Messages in scope whose author is a known user."""
    return in_scope(messages, threads, scope).join(users.select("user_key"), "user_key",
                                                   "left_semi")


def trade_pairs(messages: DataFrame, users: DataFrame, threads: DataFrame,
                scope: Scope = None) -> DataFrame:
    """Trade-log pairs with the post's time and thread carried along.

    Both sides are filtered before the join (posts, confirmations), so the
    shuffle moves only the rows that can pair; the bot's acks never do.
    """
    m = participants(messages, users, threads, scope)
    posts = m.filter(tx.is_top_level()).select(
        F.col("message_id").alias("post_id"), F.col("user_key").alias("poster"),
        F.col("body").alias("post_body"), F.col("created").alias("post_created"),
        F.col("thread_id").alias("post_thread_id"))
    confirmations = m.filter(tx.is_reply() & tx.is_confirmation()).select(
        F.col("message_id").alias("confirmation_id"), F.col("parent_id").alias("post_id"),
        F.col("user_key").alias("confirmer"), F.col("body").alias("confirmation_body"),
        F.col("created").alias("confirmation_created"))
    return confirmations.join(posts, "post_id", "inner")


def trade_log(messages: DataFrame, users: DataFrame, threads: DataFrame,
              scope: Scope = None) -> DataFrame:
    """Each confirmation paired with its top-level parent post."""
    return trade_pairs(messages, users, threads, scope).select(*TRADE_LOG_COLUMNS)


def is_valid_trade(poster="poster", confirmer="confirmer", post_body="post_body"):
    """Different users, and the post matches '%u/<confirmer>%' ignoring case."""
    return (tx.col(poster) != tx.col(confirmer)) & tx.tags_name(post_body, confirmer)


def valid_pairs(messages: DataFrame, users: DataFrame, threads: DataFrame,
                scope: Scope = None) -> DataFrame:
    return trade_pairs(messages, users, threads, scope).filter(is_valid_trade())


def valid_trades(messages: DataFrame, users: DataFrame, threads: DataFrame,
                 scope: Scope = None) -> DataFrame:
    """Trade-log pairs with two different users where the post tags the confirmer."""
    return valid_pairs(messages, users, threads, scope).select(*TRADE_LOG_COLUMNS)


def _sides(valid: DataFrame, *keep: str) -> DataFrame:
    """One row per side of each valid trade (poster and confirmer)."""
    return valid.select(*keep, F.explode(F.array("poster", "confirmer")).alias("user_key"))


def trade_counts(messages: DataFrame, users: DataFrame, threads: DataFrame,
                 scope: Scope = None, keep_deleted: bool = False) -> DataFrame:
    """Flagship: recomputed number of valid trades per user.

    Each valid trade counts once for its poster and once for its confirmer;
    repeated confirmations under one post each count.  Without keep_deleted the
    '[deleted]' row is dropped but its partners keep their counts.  The count
    is a partial (map-side) plus final hash aggregate, so hot users cost one
    row per map task before the shuffle.
    """
    counts = (_sides(valid_pairs(messages, users, threads, scope))
              .groupBy("user_key").agg(F.count(F.lit(1)).alias("trade_count")))
    if not keep_deleted:
        counts = counts.filter(F.col("user_key") != DELETED)
    return (counts.join(users.select("user_key", "username"), "user_key", "inner")
            .select("user_key", "username", "trade_count"))


def community_trade_counts(messages: DataFrame, users: DataFrame,
                           threads: DataFrame) -> DataFrame:
    """Trade counts per community and user; a trade counts in its post's community."""
    communities = threads.select(F.col("thread_id").alias("post_thread_id"), "community")
    counts = (_sides(valid_pairs(messages, users, threads).join(communities, "post_thread_id"),
                     "community")
              .filter(F.col("user_key") != DELETED)
              .groupBy("community", "user_key").agg(F.count(F.lit(1)).alias("trade_count")))
    return (counts.join(users.select("user_key", "username"), "user_key", "inner")
            .select("community", "user_key", "username", "trade_count"))


def effective_trade_counts(messages: DataFrame, users: DataFrame, threads: DataFrame,
                           scope: Scope = None) -> DataFrame:
    """Recomputed count plus the user's manual offset (NULL offset counts as 0)."""
    counts = trade_counts(messages, users, threads, scope)
    offsets = users.select("user_key", "count_offset")
    return (counts.join(offsets, "user_key", "left")
            .select("user_key", "username", "trade_count",
                    (F.col("trade_count") + F.coalesce("count_offset", F.lit(0)))
                    .cast("bigint").alias("effective_count")))


def partner_edges(messages: DataFrame, users: DataFrame, threads: DataFrame,
                  scope: Scope = None) -> DataFrame:
    """Distinct ordered (user, partner) pairs of valid trades, in both directions."""
    valid = valid_pairs(messages, users, threads, scope)
    both = F.explode(F.array(
        F.struct(F.col("poster").alias("user_key"), F.col("confirmer").alias("partner")),
        F.struct(F.col("confirmer").alias("user_key"), F.col("poster").alias("partner"))))
    return valid.select(both.alias("e")).select("e.user_key", "e.partner").distinct()


def trader_groups(messages: DataFrame, users: DataFrame, threads: DataFrame) -> DataFrame:
    """Users linked by trades, directly or through others, with their group's size and trades.

    A group is named by its smallest user key.  '[deleted]' stands for many
    people and links nobody.
    """
    pairs = stage(valid_pairs(messages, users, threads).select("poster", "confirmer")
                  .where(f"poster != '{DELETED}' AND confirmer != '{DELETED}'"), "pairs")
    members = stage(components(pairs), "groups").select(F.col("node").alias("user_key"),
                                                        F.col("component").alias("group_id"))
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    trades = (pairs.join(members, pairs["poster"] == members["user_key"])
              .groupBy("group_id").agg(F.count("*").alias("group_trades")))
    return members.join(sizes.join(trades, "group_id"), "group_id").select(
        "user_key", "group_id", "group_size", "group_trades")


def trade_partners(messages: DataFrame, users: DataFrame, threads: DataFrame,
                   scope: Scope = None, user: str | None = None) -> DataFrame:
    """Each user's distinct partners as sorted ', ' text, a JSON array and a count."""
    edges = partner_edges(messages, users, threads, scope)
    if user is not None:
        edges = edges.filter(F.col("user_key") == user.lower())
    return (edges.groupBy("user_key").agg(F.array_sort(F.collect_list("partner")).alias("p"))
            .select("user_key", F.array_join("p", ", ").alias("partners"),
                    F.to_json("p").alias("partners_json"),
                    F.size("p").cast("bigint").alias("n_partners")))


TRADE_HISTORY_COLUMNS = ["post_id", "confirmation_id", "created", "poster", "confirmer",
                         "trade", "confirmation", "link"]


def trade_history(messages: DataFrame, users: DataFrame, threads: DataFrame,
                  scope: Scope = None, user: str | None = None) -> DataFrame:
    """Valid trades with the post's time, both users, both bodies and a link."""
    valid = valid_pairs(messages, users, threads, scope)
    if user is not None:
        u = user.lower()
        valid = valid.filter((F.col("poster") == u) | (F.col("confirmer") == u))
    urls = threads.select(F.col("thread_id").alias("post_thread_id"), "url")
    return (valid.join(urls, "post_thread_id", "left")
            .select("post_id", "confirmation_id", F.col("post_created").alias("created"),
                    "poster", "confirmer", F.col("post_body").alias("trade"),
                    F.col("confirmation_body").alias("confirmation"),
                    tx.link("url", "post_id").alias("link")))
