"""Stateful streaming crediting and the hourly worker cycle.

The state of crediting is the ledger itself: the ``credits`` table records
every confirmation already credited (and stands for the ack posted under
it), ``flair`` carries each user's count from one micro-batch to the next,
``displayed_flair`` holds the labels last rendered and ``outbox`` the site
actions emitted so far.  Each micro-batch of arriving messages is merged
into ``messages`` and a whole credit run is computed over the result; the
merged messages and every table the run changes are published under one
key, so a micro-batch is applied entirely or not at all.  A replayed
micro-batch is a no-op, and since credited confirmations count as acked, a
confirmation is credited at most once however often it arrives.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..plans.ingest import STORE_TABLES, store_tables
from ..plans.ledger import credit_run_frames, next_batch_id
from ..sources.store import TableStore
from ..sources.tables import table_path
from .runner import AVAILABLE_NOW, landing_stream, run_stream
from .sync import merge_dump_batch


def seed_credit_store(store: TableStore, data_dir: str) -> None:
    """Point a new store at every stored table of ``data_dir`` (no copy)."""
    paths = {n: table_path(data_dir, n) for n in STORE_TABLES}
    paths["base_messages"] = paths["messages"]
    paths["base_users"] = paths["users"]
    store.seed_paths(paths)


def upsert_arrivals(messages: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Stored messages with arriving rows written over them by message_id.

    Several arrivals of one id keep the latest by (created, body).
    """
    latest = (arrivals.groupBy("message_id")
              .agg(F.max_by(F.struct(*schemas.MESSAGE_COLUMNS[1:]),
                            F.struct("created", "body")).alias("m"))
              .select("message_id", "m.*"))
    return (messages.select(*schemas.MESSAGE_COLUMNS)
            .join(latest.select("message_id"), "message_id", "left_anti")
            .unionByName(latest.select(*schemas.MESSAGE_COLUMNS)))


def newest_time(messages: DataFrame):
    """The latest message time: the clock of a credit run over arrived data."""
    return messages.agg(F.max("created").alias("t")).first()["t"]


def credit_message_batch(store: TableStore, batch: DataFrame, key: str, as_of=None) -> None:
    """Merge arriving messages, credit over the result, publish both together.

    Without ``as_of`` the run's clock is the newest message time, so a replay
    of the same micro-batch decides exactly as the first attempt did.
    """
    spark = store.spark
    t = store_tables(spark, store)
    staged = store.stage(key, {"messages": upsert_arrivals(t.messages, batch)})
    messages = spark.read.schema(schemas.MESSAGES).parquet(staged["messages"])
    clock = as_of if as_of is not None else newest_time(messages)
    frames = credit_run_frames(t.override(messages=messages), clock, next_batch_id(t.credits))
    store.publish(key, frames, staged=staged)


def stream_credits(spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
                   files_per_batch: int | None = None, trigger: str = AVAILABLE_NOW,
                   pattern: str | None = None):
    """Credit messages as their files land in ``landing``; returns the query."""
    stream = landing_stream(spark, landing, schemas.MESSAGES, files_per_batch, pattern)
    return run_stream(stream, store, "credits", credit_message_batch, checkpoint, trigger)


def credit_cycle(store: TableStore, as_of) -> bool:
    """The credit half of a worker cycle, published under the cycle's clock."""
    key = f"cycle-credit:{as_of}"
    if store.has_batch(key):
        return False
    t = store_tables(store.spark, store)
    return store.publish(key, credit_run_frames(t, as_of, next_batch_id(t.credits)))


def hourly_cycle(spark: SparkSession, landing: str, store: TableStore, checkpoint: str, as_of,
                 lookback: timedelta | None = timedelta(days=7),
                 pattern: str | None = None, recursive: bool = True) -> bool:
    """One cycle of the worker: sync the dumps landed so far, then credit.

    The sync is a run-until-caught-up trigger of the dump stream on a fixed
    checkpoint, so each cycle reads only the files landed since the previous
    one, and a cycle restarted after a stop resumes where it stopped.
    """
    stream = landing_stream(spark, landing, schemas.THREAD_DUMPS, pattern=pattern,
                            recursive=recursive)

    def merge(st: TableStore, batch: DataFrame, key: str) -> None:
        merge_dump_batch(st, batch, key, lookback)

    run_stream(stream, store, "sync", merge, checkpoint, AVAILABLE_NOW)
    return credit_cycle(store, as_of)
