"""What the site's pages show: searches, sorted pages and user activity.

Paging never ranks the whole table in one partition: a page is a top-k sort
(``orderBy().offset().limit()``, planned as TakeOrderedAndProject), and only
the page's own rows get a position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as tx
from .audits import open_trade_posts
from .scope import Scope
from .trades import trade_history

EPOCH = "1970-01-01 00:00:00"

# White space as Python's str.strip sees it (ASCII, separators and \x1c-\x1f).
WS = r"[\s\x{1c}-\x{1f}\x{85}\p{Z}]"


def strip_ws(c: str | Column) -> Column:
    return F.regexp_replace(tx.col(c), f"^{WS}+|{WS}+$", "")


def search_rows(df: DataFrame, q: str | None, columns: Sequence[str]) -> DataFrame:
    """Rows where any listed column holds q as a case-insensitive substring."""
    if not q:
        return df
    needle = q.lower()
    hit = F.lit(False)
    for c in columns:
        hit = hit | tx.contains_ci(c, needle)
    return df.filter(hit)


def sort_key(df: DataFrame, column: str) -> Column:
    """Times sort by value (NULL as the epoch); other columns as lower-case text."""
    dtype = df.schema[column].dataType.typeName()
    if dtype.startswith("timestamp") or dtype == "date":
        return F.coalesce(F.col(column).cast("timestamp_ntz"), tx.ts(EPOCH))
    return F.coalesce(F.lower(F.col(column).cast("string")), F.lit(""))


def sort_and_page(df: DataFrame, column: str, direction: str, page: int, size: int,
                  tie: str) -> DataFrame:
    """One 1-based page of the sorted rows, with its positions and the page count."""
    key = sort_key(df, column)
    key = key.desc() if direction.lower().startswith("desc") else key.asc()
    order = [key, F.col(tie).asc()]
    start = max(page - 1, 0) * size
    rows = df.orderBy(*order).offset(start).limit(size) if page >= 1 else df.limit(0)
    positioned = rows.withColumn("position",
                                 (F.row_number().over(Window.orderBy(*order)) + start)
                                 .cast("bigint"))
    pages = df.agg(F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(size)))
                   .cast("bigint")).scalar()
    return positioned.withColumn("total_pages", pages)


def search_trade_history(messages: DataFrame, users: DataFrame, threads: DataFrame,
                         q: str | None = None, scope: Scope = None, user: str | None = None,
                         columns: Sequence[str] = ("poster", "confirmer", "trade",
                                                   "confirmation", "link")) -> DataFrame:
    """A user's trade history rows holding q in any of the chosen columns."""
    return search_rows(trade_history(messages, users, threads, scope, user), q, columns)


def trade_history_page(messages: DataFrame, users: DataFrame, threads: DataFrame,
                       user: str, column: str = "created", direction: str = "desc",
                       page: int = 1, size: int = 20) -> DataFrame:
    """One sorted page of a user's trade history and the total page count."""
    hist = trade_history(messages, users, threads, None, user)
    return sort_and_page(hist, column, direction, page, size, "confirmation_id").select(
        "position", "confirmation_id", "post_id", "created", "poster", "confirmer", "trade",
        "confirmation", "link", "total_pages")


def unconfirmed_trades_page(messages: DataFrame, users: DataFrame, threads: DataFrame,
                            user: str, column: str = "created", direction: str = "desc",
                            page: int = 1, size: int = 20) -> DataFrame:
    """A user's open trade posts as normalized records with a preview, one page."""
    posts = open_trade_posts(messages, users, threads, user)
    lines = F.regexp_replace(strip_ws("body"), r"\r\n|\n|\r", " ")
    records = posts.select(
        "message_id", "created",
        F.regexp_replace(strip_ws("poster"), r"^/?u/", "").alias("poster"),
        "tagged", "body", F.substring(lines, 1, 80).alias("preview"), "link")
    return sort_and_page(records, column, direction, page, size, "message_id").select(
        "position", "message_id", "created", "poster", "tagged", "body", "preview", "link",
        "total_pages")


def _activity(messages: DataFrame, users: DataFrame, threads: DataFrame,
              user: str | None) -> DataFrame:
    m = messages.join(users.select("user_key", "username"), "user_key", "inner")
    if user is not None:
        m = m.filter(F.col("user_key") == user.lower())
    return m.join(threads.select("thread_id", "url"), "thread_id", "left")


def _branches(confirmations: DataFrame, posts: DataFrame) -> DataFrame:
    cols = ["message_id", "username", "body", tx.link("url", "message_id").alias("link")]
    return (confirmations.select(F.lit("confirmation").alias("branch"), *cols)
            .unionByName(posts.select(F.lit("post").alias("branch"), *cols))
            .select("message_id", "branch", "username", "body", "link"))


def user_activity(messages: DataFrame, users: DataFrame, threads: DataFrame,
                  user: str | None = None) -> DataFrame:
    """A user's messages containing 'confirmed' and their posts (UNION ALL)."""
    m = _activity(messages, users, threads, user)
    return _branches(m.filter(tx.is_confirmation()), m.filter(tx.is_top_level()))


def completed_user_activity(messages: DataFrame, users: DataFrame, threads: DataFrame,
                            user: str | None = None) -> DataFrame:
    """Acknowledged confirmations and posts with an acknowledged confirmation."""
    m = _activity(messages, users, threads, user)
    ack_parents = (messages.filter(tx.is_ack() & tx.is_reply())
                   .select(F.col("parent_id").alias("message_id")))
    acked_confirmations = (messages.filter(tx.is_confirmation() & tx.is_reply())
                           .join(ack_parents, "message_id", "left_semi")
                           .select(F.col("parent_id").alias("message_id")))
    confirmations = m.filter(tx.is_confirmation()).join(ack_parents, "message_id", "left_semi")
    posts = m.filter(tx.is_top_level()).join(acked_confirmations, "message_id", "left_semi")
    return _branches(confirmations, posts)


def extract_mentions(messages: DataFrame) -> DataFrame:
    """Names tagged with 'u/' in each message body, in order of appearance."""
    return messages.select("message_id", tx.mentions("body").alias("mentions"))
