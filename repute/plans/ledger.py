"""Credit jobs: decide, apply, render, emit site actions, publish atomically."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import ledger as lg
from ..operators import merge as mg
from ..operators import scope as sc
from ..sources.flair_pages import latest_displayed_flair
from ..sources.store import TableStore
from ..sources.tables import Tables
from .ingest import open_store, store_tables


def _displayed(t: Tables) -> DataFrame:
    """The current displayed labels: the published table if any, else the pages."""
    if "displayed_flair" in t._cache:
        return t.displayed_flair
    return latest_displayed_flair(t.flair_pages)


def credit_decisions(spark: SparkSession, data_dir: str, as_of=None,
                     require_mention: bool = False) -> DataFrame:
    t = Tables(spark, data_dir)
    return lg.credit_decisions(t.messages, t.users, t.threads, t.credits, as_of, require_mention)


def _publish(store: TableStore, key: str, frames: dict[str, DataFrame]) -> DataFrame:
    """Publish the tables of one job together and return the flair table; a key published before changes nothing."""
    if not store.has_batch(key):
        store.publish(key, frames)
    return store.read("flair")


def apply_credits(spark: SparkSession, data_dir: str, as_of=None, store_dir: str | None = None,
                  key: str = "apply_credits") -> DataFrame:
    """The flair table after this run's credits, published with the credits and the labels they give."""
    store = open_store(spark, data_dir, store_dir)
    t = store_tables(spark, store)
    frames = credit_run_frames(t, as_of, next_batch_id(t.credits))
    return _publish(store, key, {name: frames[name] for name in ("flair", "credits", "displayed_flair")})


def credit_labels(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, data_dir)
    decisions = lg.credit_decisions(t.messages, t.users, t.threads, t.credits, as_of)
    return lg.apply_credits(decisions, t.flair, _displayed(t), t.flair_overrides, t.threads,
                            as_of)[1]


def action_outbox(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, data_dir)
    displayed = _displayed(t)
    decisions = lg.credit_decisions(t.messages, t.users, t.threads, t.credits, as_of)
    _, labels = lg.apply_credits(decisions, t.flair, displayed, t.flair_overrides, t.threads,
                                 as_of)
    return lg.action_outbox(decisions, labels, displayed, t.users, t.messages, t.threads)


def merge_displayed(displayed: DataFrame, labels: DataFrame, users: DataFrame,
                    as_of=None) -> DataFrame:
    """Displayed labels with the rendered ones written over them."""
    from ..functions.text import ts
    fresh = (labels.join(users.select("user_key", "username"), "user_key", "left")
             .select("community", "user_key", F.coalesce("username", "user_key").alias("username"),
                     "flair_text", ts(as_of).alias("fetched_at")))
    return (displayed.select(*[f.name for f in schemas.DISPLAYED_FLAIR.fields])
            .join(fresh.select("community", "user_key"), ["community", "user_key"], "left_anti")
            .unionByName(fresh))


def next_batch_id(credits: DataFrame) -> int:
    """One more than the highest batch id in the ledger (1 for an empty ledger)."""
    top = credits.agg(F.max("batch_id").alias("b")).first()["b"]
    return 1 if top is None else int(top) + 1


def batch_recorded(credits: DataFrame, batch_id: int) -> bool:
    return not credits.filter(F.col("batch_id") == batch_id).isEmpty()


def credit_run_frames(t: Tables, as_of, batch_id: int) -> dict[str, DataFrame]:
    """Every table a credit run changes, computed from the tables of ``t``.

    Decisions feed five outputs, so they are computed once and checkpointed.
    """
    displayed = _displayed(t)
    decisions = lg._checkpoint(
        lg.credit_decisions(t.messages, t.users, t.threads, t.credits, as_of))
    new_credits = lg.new_credit_rows(t.messages, decisions, batch_id, as_of)
    new_flair, labels = lg.apply_credits(decisions, t.flair, displayed, t.flair_overrides,
                                         t.threads, as_of)
    previous = t.outbox if "outbox" in t._cache else None
    outbox = lg.action_outbox(decisions, labels, displayed, t.users, t.messages, t.threads,
                              previous)
    return {
        "credits": t.credits.unionByName(new_credits),
        "flair": new_flair,
        "displayed_flair": merge_displayed(displayed, labels, t.users, as_of),
        "outbox": outbox if previous is None else previous.unionByName(outbox),
        "decisions": decisions,
    }


def run_credits(spark: SparkSession, data_dir: str, as_of=None, batch_id: int | None = None,
                store_dir: str | None = None, store=None) -> tuple[DataFrame, bool]:
    """One whole credit run, published atomically; returns (credits added, published).

    Decisions, new ledger rows, the new flair table, rendered labels written
    back as displayed flair and the outbox are written as one batch.  A batch
    id already published, or already present in the ledger, adds nothing.
    Without a batch id the run takes the next one after the ledger's highest.
    """
    store = store or open_store(spark, data_dir, store_dir)
    t = store_tables(spark, store)
    if batch_id is None:
        batch_id = next_batch_id(t.credits)
    if store.has_batch(batch_id) or batch_recorded(t.credits, batch_id):
        return spark.createDataFrame([], _credit_schema()), False
    published = store.publish(batch_id, credit_run_frames(t, as_of, batch_id))
    added = store.read("credits").filter(F.col("batch_id") == batch_id).drop("credited_at")
    return added, published


def _credit_schema() -> str:
    return ("confirmation_id string, parent_id string, path array<string>, poster_key string, "
            "confirmer_key string, batch_id bigint")


def credit_active_threads(spark: SparkSession, data_dir: str, as_of=None,
                          batch_id: int | None = None,
                          store_dir: str | None = None) -> DataFrame:
    """The hourly credit run; returns the ledger rows it added."""
    return run_credits(spark, data_dir, as_of, batch_id, store_dir)[0]


def _mega_thread_id(t: Tables) -> int | None:
    row = lg.mega_thread(t.threads).select("thread_id").orderBy("thread_id").first()
    return row and row["thread_id"]


def single_thread_frames(t: Tables, thread_id: int, as_of=None, batch_id: int | None = None) -> dict[str, DataFrame]:
    """Every table that crediting one thread changes.

    Its credits are recorded, so neither a rerun nor the hourly run gives them again.
    """
    displayed = _displayed(t)
    decisions = lg._checkpoint(lg.decide_single_thread(t.messages, t.users, t.threads, t.credits, thread_id))
    flair, labels = lg.apply_single_thread(decisions, t.threads, t.flair, displayed, thread_id)
    batch_id = batch_id or next_batch_id(t.credits)
    return {"flair": flair, "displayed_flair": merge_displayed(displayed, labels, t.users, as_of),
            "credits": t.credits.unionByName(lg.new_credit_rows(t.messages, decisions, batch_id, as_of)),
            "outbox": _with_actions(t, decisions, labels)}


def _with_actions(t: Tables, decisions: DataFrame, labels: DataFrame) -> DataFrame:
    """The outbox with the site actions of new credits and labels added to it."""
    previous = t.outbox if "outbox" in t._cache else None
    added = lg.action_outbox(decisions, labels, _displayed(t), t.users, t.messages, t.threads, previous)
    return added if previous is None else previous.unionByName(added)


def credit_single_thread(spark: SparkSession, data_dir: str, thread_id: int | None = None, as_of=None,
                         store_dir: str | None = None, key: str = "credit_single_thread") -> DataFrame:
    """The flair table after crediting one thread (default: the mega thread), published with labels, credits and replies."""
    store = open_store(spark, data_dir, store_dir)
    t = store_tables(spark, store)
    thread_id = _mega_thread_id(t) if thread_id is None else thread_id
    return t.flair if thread_id is None else _publish(store, key, single_thread_frames(t, thread_id, as_of))


def onboard_thread(spark: SparkSession, data_dir: str, thread_id: int | None = None, batch_id: int | None = None,
                   as_of=None, store_dir: str | None = None) -> DataFrame:
    """Merge a thread's dumps, credit its whole history and publish all of it together; returns the ledger rows added.

    Merging again changes no message, and what was credited counts as
    acknowledged, so a rerun adds nothing, whatever its ``batch_id``.
    """
    store = open_store(spark, data_dir, store_dir)
    t = store_tables(spark, store)
    thread_id = _mega_thread_id(t) if thread_id is None else thread_id
    batch_id = next_batch_id(t.credits) if batch_id is None else batch_id
    key = f"onboard:{thread_id}:{batch_id}"
    columns = ["confirmation_id", "parent_id", "path", "poster_key", "confirmer_key"]
    if thread_id is None or store.has_batch(key):
        return t.credits.select(columns).limit(0)
    thread = t.threads.filter(F.col("thread_id") == thread_id)
    comments = mg.dump_comments(t.thread_dumps, thread)
    # Written first: the verdicts start from the merged tables.
    staged = store.stage(key, {"messages": mg.merge_messages(t.messages, comments=mg.winning_comments(comments)),
                               "users": mg.upsert_users(t.users, comments)})
    merged = t.override(messages=spark.read.schema(schemas.MESSAGES).parquet(staged["messages"]),
                        users=spark.read.schema(schemas.USERS).parquet(staged["users"]))
    before = t.credits.select("confirmation_id")
    store.publish(key, single_thread_frames(merged, thread_id, as_of, batch_id), staged=staged)
    return store.read("credits").join(before, "confirmation_id", "left_anti").select(columns)


def review_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    batch = sc.messages_since_last_update(t.messages, t.threads, t.flair)
    return lg.review_confirmations(t.messages, t.threads, t.flair, _displayed(t), batch)


def sync_frames(t: Tables, as_of=None) -> dict[str, DataFrame]:
    """Every table that the in-sync credit changes, and ``sync_review``, each reviewed row with its in_sync flag."""
    batch = sc.messages_since_last_update(t.messages, t.threads, t.flair)
    review = lg._checkpoint(lg.review_confirmations(t.messages, t.threads, t.flair, _displayed(t), batch))
    flair, flagged = lg.credit_if_in_sync(t.flair, review)
    credited = flagged.filter("in_sync").withColumn("verdict", F.lit(lg.CREDIT))
    no_labels = t.spark.createDataFrame([], "user_key string, community string, flair_text string")
    new_credits = lg.new_credit_rows(t.messages, credited, next_batch_id(t.credits), as_of)
    return {"flair": flair, "sync_review": flagged, "outbox": _with_actions(t, credited, no_labels),
            "credits": t.credits.unionByName(new_credits.join(t.credits, "confirmation_id", "left_anti"))}


def credit_if_in_sync(spark: SparkSession, data_dir: str, as_of=None, store_dir: str | None = None,
                      key: str = "credit_if_in_sync") -> DataFrame:
    """The flair table with a trade added to both users of each reviewed confirmation whose counts agree.

    Published with the review, the credits and an 'Added!' reply under each credited confirmation.
    """
    store = open_store(spark, data_dir, store_dir)
    return _publish(store, key, sync_frames(store_tables(spark, store), as_of))


def decrement_frames(t: Tables, targets: Sequence[str] | None = None, as_of=None) -> dict[str, DataFrame]:
    """The flair table and labels after taking one trade off each target, and ``decrement_rejects`` with their reasons.

    Without targets, the users on both sides of credited confirmations that
    say 'not confirm' are taken as targets.
    """
    if targets is None:
        wanted = lg.negated_credit_targets(t.credits, t.messages)
    else:
        wanted = t.spark.createDataFrame([(u,) for u in targets], "username string")
    displayed = _displayed(t)
    flair, labels, rejects = lg.decrement_counts(t.flair, displayed, t.threads, t.users, wanted)
    return {"flair": flair, "displayed_flair": merge_displayed(displayed, labels, t.users, as_of),
            "decrement_rejects": rejects}


def decrement_counts(spark: SparkSession, data_dir: str, targets: Sequence[str] | None = None, as_of=None,
                     store_dir: str | None = None, key: str = "decrement_counts") -> DataFrame:
    """The flair table after taking one trade off each target.

    The labels shown in every active community are lowered with it, so that
    the next credit run does not take the old count back from them.
    """
    store = open_store(spark, data_dir, store_dir)
    return _publish(store, key, decrement_frames(store_tables(spark, store), targets, as_of))
