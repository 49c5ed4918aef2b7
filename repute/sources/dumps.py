"""Fetched thread dumps: nested JSON documents of comments to any depth.

A dump is ``{thread_id: <thread key>, thread_title, comments: [C]}`` with
``C = {id, author, body, score, created_utc, replies: [C]}``.  Payloads are
parsed once into VARIANT values; comment levels are then peeled off with
``explode`` one level per step.  Each step is a narrow transformation of the
previous level, persisted, so no level is parsed twice and no shuffle is needed
to flatten.  The few dumps that VARIANT cannot hold (beyond about 500 levels or
128 MB) or that are broken are scanned by ``deep_json`` instead.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as tx
from .deep_json import scan_dumps

DELETED = "[deleted]"

VARIANT_BYTES = 128 << 20  # the most that a VARIANT value holds

BAD_JSON = "bad_json"
NO_COMMENTS = "no_comments"
UNKNOWN_THREAD = "unknown_thread"


def parse_dumps(thread_dumps: DataFrame, threads: DataFrame) -> DataFrame:
    """Every dump with its parsed document, resolved thread id and a reject reason.

    ``reason`` is NULL for a valid dump.  Where VARIANT could not hold the
    document, ``unread`` has its text and ``known`` the ids of the registered
    threads by key, so that it can be scanned and resolved later.
    """
    v = F.when(F.octet_length("payload") <= VARIANT_BYTES, F.try_parse_json("payload"))
    parsed = thread_dumps.select("dump_id", "fetched_at", v.alias("doc"), F.when(v.isNull(), F.col("payload")).alias("unread"))
    kind = F.schema_of_variant("doc")
    key = F.try_variant_get("doc", "$.thread_id", "string")
    comments = F.try_variant_get("doc", "$.comments", "array<variant>")
    keyed = parsed.select("dump_id", "fetched_at", "doc", key.alias("thread_key"),
                          comments.alias("comments"),
                          F.try_variant_get("doc", "$.thread_title", "string")
                          .alias("thread_title"),
                          kind.alias("kind"), "unread")
    # The registered threads are few, so their ids are looked up in a map and no payload is shuffled.
    ids = F.map_from_entries(F.collect_list(F.struct("thread_key", "thread_id")))
    known = threads.filter("thread_key IS NOT NULL").agg(ids).scalar()
    reason = (F.when(F.col("doc").isNull() | ~F.coalesce(F.col("kind").startswith("OBJECT"),
                                                          F.lit(False)), F.lit(BAD_JSON))
              .when(F.col("comments").isNull(), F.lit(NO_COMMENTS))
              .when(F.col("thread_id").isNull(), F.lit(UNKNOWN_THREAD)))
    return (keyed.withColumn("known", known)
            .withColumn("thread_id", F.try_element_at("known", "thread_key"))
            .select("dump_id", "fetched_at", "thread_key", "thread_id", "thread_title",
                    "comments", reason.alias("reason"), "unread",
                    F.when(F.col("unread").isNotNull(), F.col("known")).alias("known")))


def _scanned(dumps: DataFrame, with_subtree: bool = False) -> DataFrame:
    """The dumps with ``unread`` text as ``scan_dumps`` gives them, with thread_id, thread_title and reason."""
    unread = dumps.filter(F.col("unread").isNotNull())
    rows = scan_dumps(unread.select("dump_id", "fetched_at", F.col("unread").alias("payload")), with_subtree)
    facts = F.try_parse_json("facts")
    known = unread.select(F.col("dump_id").alias("_dump"), "known")
    reason = (F.when(F.col("facts").isNull(), F.lit(BAD_JSON)).when(~F.col("has_comments"), F.lit(NO_COMMENTS))
              .when(F.col("thread_id").isNull(), F.lit(UNKNOWN_THREAD)))
    return (rows.join(known, F.col("dump_id") == F.col("_dump"))
            .withColumn("thread_id", F.try_element_at("known", F.try_variant_get(facts, "$.thread_id", "string")))
            .withColumn("thread_title", F.try_variant_get(facts, "$.thread_title", "string"))
            .withColumn("reason", reason).drop("known", "_dump"))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Unusable dumps with the reason they were set aside."""
    read = parsed.filter(F.col("reason").isNotNull() & F.col("unread").isNull()).select("dump_id", "reason")
    scanned = _scanned(parsed).filter(F.col("at").isNull() & F.col("reason").isNotNull())
    return read.unionByName(scanned.select("dump_id", "reason"))


def valid_dumps(parsed: DataFrame) -> DataFrame:
    """The dumps that are valid or still have to be scanned."""
    return parsed.filter(F.col("reason").isNull() | F.col("unread").isNotNull()).drop("reason")


def read_thread_dumps(thread_dumps: DataFrame, threads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per top-level comment of each valid dump, and the quarantine."""
    parsed = parse_dumps(thread_dumps, threads)
    rows = (parsed.filter(F.col("reason").isNull())
            .select("dump_id", "fetched_at", "thread_id", "thread_title",
                    F.posexplode("comments").alias("position", "node"))
            .select("dump_id", "fetched_at", "thread_id", "thread_title",
                    F.try_variant_get("node", "$.id", "string").alias("comment_id"),
                    F.col("position").cast("int").alias("position"),
                    F.to_json("node").alias("node")))
    scanned = _scanned(parsed, with_subtree=True).filter(F.col("reason").isNull() & (F.col("depth") == 0)).select(
        "dump_id", "fetched_at", "thread_id", "thread_title",
        F.try_variant_get(F.try_parse_json("comment"), "$.id", "string").alias("comment_id"), "position",
        F.col("subtree").alias("node"))
    return rows.unionByName(scanned), quarantine(parsed)


def _comment_columns(node: str = "node") -> list:
    author = F.try_variant_get(node, "$.author", "string")
    author = F.coalesce(author, F.lit(DELETED))
    secs = F.try_variant_get(node, "$.created_utc", "decimal(38,9)")
    return [
        F.try_variant_get(node, "$.id", "string").alias("message_id"),
        author.alias("author"),
        F.lower(author).alias("user_key"),
        F.coalesce(F.try_variant_get(node, "$.body", "string"), F.lit("")).alias("body"),
        F.try_variant_get(node, "$.body", "string").alias("given_body"),
        tx.epoch_to_ts(secs).alias("created"),
    ]


def _deep_comments(dumps: DataFrame, keep, with_node: bool) -> DataFrame:
    """The comments of dumps that had to be scanned, as ``comment_levels`` gives them."""
    rows = (_scanned(dumps, with_node).filter(F.col("reason").isNull() & F.col("at").isNotNull())
            .withColumn("node", F.try_parse_json("comment")))
    rows = rows.select("*", *_comment_columns(), F.try_variant_get(F.try_parse_json("parent"), "$.id", "string").alias("parent_id"))
    if keep is not None:
        # A comment that is not kept takes all comments up to its last one along.
        before = Window.partitionBy("dump_id").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        gone = F.max(F.when(~F.coalesce(keep, F.lit(False)), F.col("last"))).over(before)
        rows = rows.withColumn("gone", gone).filter(F.col("gone").isNull() | (F.col("gone") < F.col("at")))
    return rows.withColumn("raw_json", F.col("subtree"))


def comment_levels(valid: DataFrame, keep=None, with_node: bool = False,
                   storage: StorageLevel = StorageLevel.MEMORY_AND_DISK,
                   hold: list | None = None, with_given_body: bool = False) -> DataFrame:
    """Flatten valid dumps into one row per comment at any depth.

    ``keep`` is an optional predicate on a level's rows: a comment failing it
    is dropped together with its replies (used by the incremental sync).
    With ``with_node`` each row also carries its comment subtree as JSON text,
    with ``with_given_body`` the body as it was given, NULL if there was none.
    The persisted levels are appended to ``hold`` when given, so a long-lived
    caller (a stream) can release them once the result is written.
    """
    first = valid.select("dump_id", "fetched_at", "thread_id", F.explode_outer("comments").alias("node"),
                         F.lit(None).cast("string").alias("parent_id"), F.lit(0).alias("depth"), "unread", "known")
    # Dumps that are still to be scanned pass the first level as they are.
    level = first.filter(F.col("node").isNotNull() | F.col("unread").isNotNull())
    out = []
    persisted = hold if hold is not None else []
    while True:
        level = level.select("*", *_comment_columns())
        if keep is not None:
            level = level.filter(keep if out else F.coalesce(keep, F.lit(False)) | F.col("unread").isNotNull())
        level = level.persist(storage)
        persisted.append(level)
        if level.isEmpty():
            break
        out.append(level)
        level = level.select("dump_id", "fetched_at", "thread_id",
                             F.explode(F.try_variant_get("node", "$.replies", "array<variant>"))
                             .alias("node"),
                             F.col("message_id").alias("parent_id"),
                             (F.col("depth") + 1).alias("depth"))
    cols = ["dump_id", "message_id", "parent_id", F.col("depth").cast("int").alias("depth"),
            "author", "user_key", "body", "created", "thread_id", "fetched_at"]
    if with_given_body:
        cols.append("given_body")
    read = [*cols, F.to_json("node").alias("raw_json")] if with_node else cols
    if not out:
        return level.select(*read).limit(0)
    flat = out[0].filter(F.col("unread").isNull()).select(*read)
    for lv in out[1:]:
        flat = flat.unionByName(lv.select(*read))
    unread = out[0].filter(F.col("unread").isNotNull()).select("dump_id", "fetched_at", "unread", "known")
    if unread.isEmpty():
        return flat
    return flat.unionByName(_deep_comments(unread, keep, with_node).select(*cols, *["raw_json"] * with_node))


def flatten_comment_tree(thread_dumps: DataFrame, threads: DataFrame,
                         with_node: bool = False, with_given_body: bool = False) -> DataFrame:
    """One row per (dump, comment) at any depth, with parent, depth, author and time."""
    return comment_levels(valid_dumps(parse_dumps(thread_dumps, threads)), with_node=with_node,
                          with_given_body=with_given_body)


def read_reply_list(fetched_replies: DataFrame) -> DataFrame:
    """Flat fetched replies cleaned into message form; repeated rows stay."""
    author = F.coalesce(F.col("author"), F.lit(DELETED))
    created = F.coalesce(tx.epoch_to_ts("created_utc"), tx.ts("1970-01-01 00:00:00"))
    return fetched_replies.select(
        F.col("reply_id").alias("message_id"),
        F.regexp_replace("parent_ref", "^t[13]_", "").alias("parent_id"),
        author.alias("author"), F.lower(author).alias("user_key"),
        F.coalesce(F.col("body"), F.lit("")).alias("body"),
        created.alias("created"), "thread_id", "fetched_at")
