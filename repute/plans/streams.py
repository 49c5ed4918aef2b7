"""Streaming jobs over the tables of one folder.

Each job streams one table of ``data_dir`` (its files read as they land),
merges the micro-batches into a table store and returns the published
result once the stream has caught up.  ``store_dir`` names the store (a
fresh run folder below the checkpoint root when None); the stream's own
checkpoint lives inside it, so calling a job again on the same store resumes
after the last committed micro-batch and applies nothing twice.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..session import scratch_dir
from ..sources.store import TableStore
from ..sources.tables import read_table
from ..streaming import credits as cr
from ..streaming import flair as fs
from ..streaming import sync as sy
from ..streaming.runner import AVAILABLE_NOW, run_stream, table_stream


def _store(spark: SparkSession, store_dir: str | None, purpose: str) -> TableStore:
    return TableStore(spark, store_dir or scratch_dir(spark, purpose))


def sync_recent_threads(spark: SparkSession, data_dir: str,
                        lookback: timedelta | None = timedelta(days=7),
                        store_dir: str | None = None, files_per_batch: int | None = None,
                        trigger: str = AVAILABLE_NOW) -> DataFrame:
    """Stream the thread dumps into the message store, keeping recent subtrees only.

    With ``lookback=None`` it is the full sync of every comment.
    """
    store = _store(spark, store_dir, "sync")
    sy.seed_message_store(store, data_dir)
    stream = table_stream(spark, data_dir, "thread_dumps", schemas.THREAD_DUMPS, files_per_batch)

    def merge(st: TableStore, batch: DataFrame, key: str) -> None:
        sy.merge_dump_batch(st, batch, key, lookback)

    run_stream(stream, store, "sync", merge, f"{store.root}/_checkpoints/sync", trigger)
    return store.read("messages")


def stream_reply_ingest(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                        files_per_batch: int | None = None,
                        trigger: str = AVAILABLE_NOW) -> DataFrame:
    """Stream fetched reply rows into the message store; returns the messages table."""
    store = _store(spark, store_dir, "replies")
    sy.seed_message_store(store, data_dir)
    stream = table_stream(spark, data_dir, "fetched_replies", schemas.FETCHED_REPLIES,
                          files_per_batch)
    run_stream(stream, store, "replies", sy.merge_reply_batch,
               f"{store.root}/_checkpoints/replies", trigger)
    return store.read("messages")


def sync_message_store(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Stream thread dumps and fetched replies into one message store; returns the messages table.

    No comment is dropped for its age, and the order of the two sources does not matter.
    """
    root = store_dir or scratch_dir(spark, "messages")
    sync_recent_threads(spark, data_dir, None, root, files_per_batch)
    return stream_reply_ingest(spark, data_dir, root, files_per_batch)


def stream_displayed_flair(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                           files_per_batch: int | None = None,
                           trigger: str = AVAILABLE_NOW) -> DataFrame:
    """Stream flair pages into the current displayed flair table and return it."""
    store = _store(spark, store_dir, "displayed")
    pages = table_stream(spark, data_dir, "flair_pages", schemas.FLAIR_PAGES, files_per_batch)
    run_stream(fs.entry_winner_stream(pages), store, "displayed", fs.upsert_changed_pairs,
               f"{store.root}/_checkpoints/displayed", trigger, output_mode="update")
    if not store.has("displayed_flair"):
        return spark.createDataFrame([], schemas.DISPLAYED_FLAIR)
    return store.read("displayed_flair")


def stream_credits(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                   files_per_batch: int | None = None,
                   trigger: str = AVAILABLE_NOW) -> DataFrame:
    """Stream the messages table through the credit job; returns the ledger rows added.

    Each micro-batch is credited with the newest message time as its clock.
    """
    store = _store(spark, store_dir, "credits")
    cr.seed_credit_store(store, data_dir)
    seed_credits = read_table(spark, data_dir, "credits").select("confirmation_id")
    stream = table_stream(spark, data_dir, "messages", schemas.MESSAGES, files_per_batch)
    run_stream(stream, store, "credits", cr.credit_message_batch,
               f"{store.root}/_checkpoints/credits", trigger)
    return (store.read("credits").join(seed_credits, "confirmation_id", "left_anti")
            .select("confirmation_id", "parent_id", "path", "poster_key", "confirmer_key",
                    F.col("batch_id").cast("bigint").alias("batch_id")))
