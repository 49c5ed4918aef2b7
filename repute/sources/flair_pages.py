"""Displayed flair as read from the site: pages of {username: label or null}."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENTRY_MAP = "map<string,string>"


def page_entries(flair_pages: DataFrame) -> DataFrame:
    """One row per (page, entry): community, user_key, username, label, page order.

    A body that is not a JSON object gives no entries.
    """
    entries = F.posexplode(F.map_entries(F.from_json("body", ENTRY_MAP)))
    return (flair_pages.select("page_id", "community", "fetched_at",
                               entries.alias("pos", "entry"))
            .select("page_id", "community", "fetched_at", "pos",
                    F.col("entry.key").alias("username"),
                    F.lower(F.col("entry.key")).alias("user_key"),
                    F.col("entry.value").alias("flair_text")))


def entry_winners(entries: DataFrame) -> DataFrame:
    """Latest entry per (community, user_key), null or empty labels included.

    Later fetched_at wins, then the higher page_id, then the later entry of
    that page.  The input may be page entries or earlier winners (same
    columns), so winners of separate batches merge into the winners of all.
    One partial + final aggregate (``max_by``), so a hot community or user
    never gathers its pages in one place.
    """
    order = F.struct("fetched_at", "page_id", "pos")
    winner = F.max_by(F.struct("username", "flair_text", "fetched_at", "page_id", "pos"), order)
    return (entries.groupBy("community", "user_key").agg(winner.alias("w"))
            .select("community", "user_key", "w.*"))


def current_labels(winners: DataFrame) -> DataFrame:
    """Displayed flair from entry winners: a null or empty winning label removes the pair."""
    return (winners.filter(F.col("flair_text").isNotNull() & (F.col("flair_text") != ""))
            .select("community", "user_key", "username", "flair_text", "fetched_at"))


def latest_displayed_flair(flair_pages: DataFrame) -> DataFrame:
    """Current label per (community, user_key): the latest page wins.

    An older label does not come back once a later page shows none.
    """
    return current_labels(entry_winners(page_entries(flair_pages)))
