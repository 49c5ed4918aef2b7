"""Choosing, flagging and time-boxing stored messages.

A *scope* picks the threads a job looks at.  It is one of

* ``None`` or ``"registered"`` - every thread in ``threads``;
* ``"active"`` - threads whose ``active`` flag is true;
* a list of thread ids - exactly those ids;
* ``("all_but", ids)`` - every registered thread except those ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text as tx

Scope = None | str | Sequence[int] | tuple[str, Sequence[int]]


def _scope_threads(threads: DataFrame, scope: Scope) -> DataFrame | list[int]:
    """The threads a scope keeps: a list of ids or a filtered threads frame."""
    if scope is None or scope == "registered":
        return threads.select("thread_id")
    if scope == "active":
        return threads.filter(F.col("active")).select("thread_id")
    if isinstance(scope, tuple) and len(scope) == 2 and scope[0] == "all_but":
        return threads.filter(~F.col("thread_id").isin(list(scope[1]))).select("thread_id")
    if isinstance(scope, str):
        raise ValueError(f"unknown scope {scope!r}")
    return [int(i) for i in scope]


def scope_threads(threads: DataFrame, scope: Scope) -> DataFrame:
    """Rows of ``threads`` inside the scope."""
    kept = _scope_threads(threads, scope)
    if isinstance(kept, list):
        return threads.filter(F.col("thread_id").isin(kept))
    return threads.join(kept, "thread_id", "left_semi")


def in_scope(messages: DataFrame, threads: DataFrame, scope: Scope) -> DataFrame:
    """Messages whose thread is inside the scope; a NULL thread_id never is.

    Given ids become an ``IN`` filter that reaches the Parquet scan; the other
    modes are a semi-join against the (small, fixed-size) threads table, which
    the planner broadcasts from its statistics.
    """
    kept = _scope_threads(threads, scope)
    if isinstance(kept, list):
        return messages.filter(F.col("thread_id").isin(kept))
    return messages.join(kept, "thread_id", "left_semi")


def scope_messages(messages: DataFrame, threads: DataFrame, mode: str = "registered",
                   ids: Sequence[int] | None = None) -> DataFrame:
    """Stored messages of the chosen threads, all columns unchanged.

    mode is ``given`` (thread_id in ids), ``all_but`` (registered, not in ids),
    ``active`` or ``registered``.
    """
    ids = list(ids or [])
    scope: Scope = {"given": ids, "all_but": ("all_but", ids), "active": "active",
                    "registered": "registered"}[mode]
    return in_scope(messages, threads, scope).select(*messages.columns)


def classify_messages(messages: DataFrame) -> DataFrame:
    """Flag every message as post, confirmation, credit candidate and ack (may overlap)."""
    post = tx.is_top_level()
    return messages.select(
        "message_id",
        post.alias("is_post"),
        (~post & tx.is_confirmation()).alias("is_confirmation"),
        (~post & tx.is_candidate()).alias("is_candidate"),
        tx.is_ack().alias("is_ack"),
    )


def recent_messages(messages: DataFrame, as_of=None, hours: float | None = None,
                    days: int | None = None) -> DataFrame:
    """Messages of a rolling hour window or a calendar-day window before as_of.

    Rolling keeps ``created > as_of - hours``; calendar keeps
    ``created >= midnight(as_of) - days``.  There is no upper bound.
    """
    if days is not None:
        bound = F.col("created") >= tx.midnight_days_before(as_of, days)
    else:
        bound = F.col("created") > tx.hours_before(as_of, 48 if hours is None else hours)
    return messages.filter(bound)


def latest_flair_update(flair: DataFrame) -> Column:
    """The latest non-null ``flair.updated`` (NULL when none), as a scalar subquery."""
    return flair.agg(F.max("updated")).scalar()


def messages_since_last_update(messages: DataFrame, threads: DataFrame,
                               flair: DataFrame) -> DataFrame:
    """Active-thread messages created strictly after the latest stored flair update."""
    active = in_scope(messages, threads, "active").filter(F.col("created").isNotNull())
    since = latest_flair_update(flair)
    # The global max is computed once; the filter is then a plain predicate.
    return active.filter(since.isNull() | (F.col("created") > since)).select(*messages.columns)
