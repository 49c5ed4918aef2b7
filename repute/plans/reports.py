"""Read-only jobs over one table folder: trades, audits, flair and pages.

Each job takes ``(spark, data_dir, **parameters)`` and returns a lazy
DataFrame; nothing is computed until the caller acts on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audits as au
from ..operators import flair as fl
from ..operators import inquiries as iq
from ..operators import reports as rp
from ..operators import scope as sc
from ..operators import trades as tr
from ..operators import trees
from ..operators.scope import Scope
from ..session import scratch_dir
from ..sources import dumps as du
from ..sources.flair_pages import latest_displayed_flair as _latest
from ..sources.tables import Tables
from ..sources.tables import load_store_tables as _load_store


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# -- stored tables and sources ------------------------------------------------

def load_store_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return _load_store(t.messages, t.users)


def read_thread_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return du.read_thread_dumps(t.thread_dumps, t.threads)[0]


def dump_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return du.read_thread_dumps(t.thread_dumps, t.threads)[1]


def flatten_comment_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return du.flatten_comment_tree(t.thread_dumps, t.threads)


def read_reply_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return du.read_reply_list(_t(spark, data_dir).fetched_replies)


def latest_displayed_flair(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latest(_t(spark, data_dir).flair_pages)


# -- scopes and flags ----------------------------------------------------------

def scope_messages(spark: SparkSession, data_dir: str, mode: str = "registered",
                   ids: Sequence[int] | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    return sc.scope_messages(t.messages, t.threads, mode, ids)


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.classify_messages(_t(spark, data_dir).messages)


def recent_messages(spark: SparkSession, data_dir: str, as_of=None, hours: float | None = None,
                    days: int | None = None) -> DataFrame:
    return sc.recent_messages(_t(spark, data_dir).messages, as_of, hours, days)


def messages_since_last_update(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return sc.messages_since_last_update(t.messages, t.threads, t.flair)


def extract_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.extract_mentions(_t(spark, data_dir).messages)


# -- trees ---------------------------------------------------------------------

def descendants(spark: SparkSession, data_dir: str, ids: Sequence[str] | None = None) -> DataFrame:
    return trees.descendants(_t(spark, data_dir).messages, None if ids is None else list(ids))


def prune_tree_since(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    return trees.prune_tree_since(_t(spark, data_dir).messages, since)


def drop_acked_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return trees.drop_acked_chains(sc.messages_since_last_update(t.messages, t.threads, t.flair))


# -- trades --------------------------------------------------------------------

def trade_log(spark: SparkSession, data_dir: str, scope: Scope = None) -> DataFrame:
    t = _t(spark, data_dir)
    return tr.trade_log(t.messages, t.users, t.threads, scope)


def valid_trades(spark: SparkSession, data_dir: str, scope: Scope = None) -> DataFrame:
    t = _t(spark, data_dir)
    return tr.valid_trades(t.messages, t.users, t.threads, scope)


def trade_counts(spark: SparkSession, data_dir: str, scope: Scope = None,
                 keep_deleted: bool = False) -> DataFrame:
    t = _t(spark, data_dir)
    return tr.trade_counts(t.messages, t.users, t.threads, scope, keep_deleted)


def community_trade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return tr.community_trade_counts(t.messages, t.users, t.threads)


def effective_trade_counts(spark: SparkSession, data_dir: str, scope: Scope = None) -> DataFrame:
    t = _t(spark, data_dir)
    return tr.effective_trade_counts(t.messages, t.users, t.threads, scope)


def partner_edges(spark: SparkSession, data_dir: str, scope: Scope = None) -> DataFrame:
    t = _t(spark, data_dir)
    return tr.partner_edges(t.messages, t.users, t.threads, scope)


def trader_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return tr.trader_groups(t.messages, t.users, t.threads)


def trade_partners(spark: SparkSession, data_dir: str, scope: Scope = None,
                   user: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    return tr.trade_partners(t.messages, t.users, t.threads, scope, user)


def trade_history(spark: SparkSession, data_dir: str, scope: Scope = None,
                  user: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    return tr.trade_history(t.messages, t.users, t.threads, scope, user)


def publish_trade_history(spark: SparkSession, data_dir: str, out_dir: str | None = None, scope: Scope = None,
                          user: str | None = None) -> DataFrame:
    """Write the trade history as JSON records, one object per line, and return what was written.

    Without ``out_dir`` the files go below the shared folder of the session.
    """
    rows = trade_history(spark, data_dir, scope, user)
    out_dir = out_dir or scratch_dir(spark, "trade-history")
    times = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    rows.write.mode("errorifexists").options(**times).json(out_dir)
    return spark.read.schema(rows.schema).options(**times).json(out_dir)


def search_trade_history(spark: SparkSession, data_dir: str, q: str | None = None,
                         user: str | None = None, scope: Scope = None,
                         columns: Sequence[str] = ("poster", "confirmer", "trade",
                                                   "confirmation", "link")) -> DataFrame:
    t = _t(spark, data_dir)
    return rp.search_trade_history(t.messages, t.users, t.threads, q, scope, user, columns)


def busiest_user(rows: DataFrame, *user_columns: str) -> str | None:
    """The user named in the most rows of ``rows`` (ties: the smallest name).

    One partial + final aggregate and a top-1 sort; only that one name
    reaches the driver.
    """
    names = rows.select(F.explode(F.array(*user_columns)).alias("user_key"))
    top = (names.filter(F.col("user_key").isNotNull()).groupBy("user_key").count()
           .orderBy(F.col("count").desc(), F.col("user_key").asc()).first())
    return top["user_key"] if top else None


def trade_history_page(spark: SparkSession, data_dir: str, user: str | None = None,
                       column: str = "created", direction: str = "desc", page: int = 1,
                       size: int = 20) -> DataFrame:
    """One page of a user's trade history; without a user, of the busiest trader."""
    t = _t(spark, data_dir)
    if user is None:
        user = busiest_user(tr.valid_trades(t.messages, t.users, t.threads),
                            "poster", "confirmer") or ""
    return rp.trade_history_page(t.messages, t.users, t.threads, user, column, direction, page,
                                 size)


def user_activity(spark: SparkSession, data_dir: str, user: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    return rp.user_activity(t.messages, t.users, t.threads, user)


def completed_user_activity(spark: SparkSession, data_dir: str,
                            user: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    return rp.completed_user_activity(t.messages, t.users, t.threads, user)


# -- audits --------------------------------------------------------------------

def unacked_trade_log(spark: SparkSession, data_dir: str, scope: Scope = None) -> DataFrame:
    t = _t(spark, data_dir)
    return au.unacked_trade_log(t.messages, t.users, t.threads, scope)


def unacked_by_third_party(spark: SparkSession, data_dir: str, scope: Scope = (2,)) -> DataFrame:
    t = _t(spark, data_dir)
    return au.unacked_by_third_party(t.messages, t.users, t.threads, scope)


def posts_without_ack(spark: SparkSession, data_dir: str, scope: Scope = None) -> DataFrame:
    t = _t(spark, data_dir)
    return au.posts_without_ack(t.messages, t.threads, scope)


def confirmed_posts_without_ack(spark: SparkSession, data_dir: str,
                                scope: Scope = None) -> DataFrame:
    t = _t(spark, data_dir)
    return au.confirmed_posts_without_ack(t.messages, t.threads, scope)


def open_trade_posts(spark: SparkSession, data_dir: str, user: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    return au.open_trade_posts(t.messages, t.users, t.threads, user)


def unconfirmed_trades_page(spark: SparkSession, data_dir: str, user: str | None = None,
                            column: str = "created", direction: str = "desc", page: int = 1,
                            size: int = 20) -> DataFrame:
    """One page of a user's open trade posts; without a user, of the busiest poster."""
    t = _t(spark, data_dir)
    if user is None:
        user = busiest_user(au.open_trade_posts(t.messages, t.users, t.threads), "poster") or ""
    return rp.unconfirmed_trades_page(t.messages, t.users, t.threads, user, column, direction,
                                      page, size)


def thread_health(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return au.thread_health(t.messages, t.users, t.threads)


def replies_outside_ack_chain(spark: SparkSession, data_dir: str, as_of=None, hours: float = 48,
                              scope: Scope = "active", limit: int | None = 10_000) -> DataFrame:
    t = _t(spark, data_dir)
    return au.replies_outside_ack_chain(t.messages, t.threads, as_of, hours, scope, limit)


def top_level_confirmations(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    t = _t(spark, data_dir)
    return au.top_level_confirmations(t.messages, t.threads, since)


def unacked_in_payload(spark: SparkSession, data_dir: str, as_of=None,
                       hours: float | None = 72) -> DataFrame:
    t = _t(spark, data_dir)
    return au.unacked_in_payload(t.messages, t.threads, as_of, hours)


def recent_non_ack_messages(spark: SparkSession, data_dir: str, as_of=None, hours: float = 48,
                            scope: Scope = "active", limit: int | None = 10_000) -> DataFrame:
    t = _t(spark, data_dir)
    return au.recent_non_ack_messages(t.messages, t.threads, as_of, hours, scope, limit)


# -- flair ---------------------------------------------------------------------

def _displayed(t: Tables) -> DataFrame:
    return _latest(t.flair_pages)


def snapshot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.snapshot_counts(_displayed(_t(spark, data_dir)))


def displayed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.displayed_counts(_displayed(_t(spark, data_dir)))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return fl.reconcile_counts(t.flair, _displayed(t), t.threads)


def render_flair(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return fl.render_flair(t.flair, _displayed(t), t.flair_overrides, t.threads)


def preview_flair(spark: SparkSession, data_dir: str, user: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    return fl.preview_flair(t.flair, _displayed(t), t.flair_overrides, t.threads, user)


def resolve_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return fl.resolve_overrides(t.flair_overrides, t.users, t.threads)


def user_profiles(spark: SparkSession, data_dir: str, user: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    return fl.user_profiles(t.users, t.flair, user)


def leaderboard(spark: SparkSession, data_dir: str, search: str | None = None,
                top: int | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    return fl.leaderboard(t.flair, t.users, search, top)


def publish_leaderboard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the leaderboard as one JSON object {username: count} and return its rows."""
    write_leaderboard_document(spark, data_dir, out_dir or scratch_dir(spark, "leaderboard"))
    t = _t(spark, data_dir)
    return fl.publish_leaderboard(t.flair, t.users)


def write_leaderboard_document(spark: SparkSession, data_dir: str, out_dir: str,
                               shards: int | None = None) -> str:
    """Write {username: count} as one JSON object split over ordered part files.

    Concatenating the part files in name order gives the document; each task
    writes its own key range.
    """
    t = _t(spark, data_dir)
    board = fl._board(t.flair, t.users)
    lines = fl.leaderboard_document_lines(board)
    n = shards or spark.sparkContext.defaultParallelism
    (lines.repartitionByRange(n, "section", "key").sortWithinPartitions("section", "key")
     .select("line").write.mode("errorifexists").text(out_dir))
    return out_dir


def backfill_flair(spark: SparkSession, data_dir: str, from_thread: int = 2,
                   to_community: str | None = None) -> DataFrame:
    """Labels for every author of one thread in another community.

    Without ``to_community`` the community of thread 4 is used.
    """
    t = _t(spark, data_dir)
    if to_community is None:
        row = t.threads.filter(F.col("thread_id") == 4).select("community").first()
        to_community = row["community"] if row else ""
    return fl.backfill_flair(t.messages, t.users, t.flair, from_thread, to_community)


def count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    effective = tr.effective_trade_counts(t.messages, t.users, t.threads)
    reconciled = fl.reconcile_counts(t.flair, _displayed(t), t.threads)
    return fl.count_drift(effective, t.flair, reconciled)


def stale_flair(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.stale_flair(_t(spark, data_dir).flair)


# -- inquiries -------------------------------------------------------------------

def misspelled_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return iq.misspelled_tags(t.messages, t.users, t.threads)


def edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    comments = du.flatten_comment_tree(t.thread_dumps, t.threads, with_given_body=True)
    return iq.edit_history(comments.withColumn("body", F.col("given_body")), t.fetched_replies, t.messages)


def unexplained_flair(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return iq.unexplained_flair(t.flair_pages, t.messages)


def audit_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return iq.audit_ledger(t.messages, t.credits)


def undeserved_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return iq.undeserved_credits(t.credits, t.messages)


def double_claims(spark: SparkSession, data_dir: str, days: float = 7) -> DataFrame:
    t = _t(spark, data_dir)
    return iq.double_claims(t.messages, t.users, t.threads, t.credits, days)


def reputation_at_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return iq.reputation_at_trade(t.messages, t.users, t.threads, t.flair_pages)


def publish_user_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one JSON document per user and return what was written.

    Each task writes a range of users, one line per user; without ``out_dir`` the
    files go below the shared folder of the session.
    """
    t = _t(spark, data_dir)
    pages = iq.user_pages(t.messages, t.users, t.threads, t.flair)
    out_dir = out_dir or scratch_dir(spark, "user-pages")
    pages.write.mode("errorifexists").json(out_dir)
    return spark.read.schema(pages.schema).json(out_dir)
