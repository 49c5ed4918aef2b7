"""Streaming upkeep of the displayed flair table as flair pages arrive.

The latest entry per (community, user) is a streaming aggregation: Spark's
state store keeps, for every pair seen so far, the entry of the latest page
(later fetched_at, then higher page_id, then later position), empty and
null labels included.  A later page that shows no label therefore removes
the pair, and a page that arrives late, after a later page of the same
community, cannot bring an older label back.  In update mode each
micro-batch carries only the pairs whose winner changed; they replace their
rows of the published ``displayed_flair`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..sources.flair_pages import current_labels, entry_winners, page_entries
from ..sources.store import TableStore

DISPLAYED = "displayed_flair"
PAIR = ["community", "user_key"]


def entry_winner_stream(pages: DataFrame) -> DataFrame:
    """Latest entry per (community, user_key) of a stream of flair pages (stateful)."""
    return entry_winners(page_entries(pages))


def _current(spark: SparkSession, store: TableStore) -> DataFrame:
    if store.has(DISPLAYED):
        return store.read(DISPLAYED)
    return spark.createDataFrame([], schemas.DISPLAYED_FLAIR)


def upsert_changed_pairs(store: TableStore, changed: DataFrame, key: str) -> None:
    """Replace the rows of the pairs whose winner changed; publish the table."""
    current = _current(store.spark, store)
    kept = current.join(changed.select(*PAIR), PAIR, "left_anti")
    store.publish(key, {DISPLAYED: kept.unionByName(current_labels(changed))})
