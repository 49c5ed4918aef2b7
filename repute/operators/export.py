"""Publishing stored comments back in the nested dump format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as tx
from ..session import stage
from .trees import walk_down

DELETED = "[deleted]"
NULLS = {"ignoreNullFields": "false"}  # a missing value keeps its key


def _node_json(rows: DataFrame) -> DataFrame:
    """{id, author, body, score, created_utc, replies} as text, replies spliced in."""
    head = F.to_json(F.struct(F.col("message_id").alias("id"), F.col("author"),
                              F.col("body"), F.lit(1).alias("score"),
                              tx.ts_to_epoch("created").alias("created_utc")), NULLS)
    return rows.withColumn(
        "json", F.concat(F.substring(head, F.lit(1), F.length(head) - 1),
                         F.lit(',"replies":'), F.coalesce(F.col("replies"), F.lit("[]")),
                         F.lit("}")))


def _sorted_json_array(df: DataFrame, key: str) -> DataFrame:
    """Per ``key``: the children's JSON sorted by (created, message_id), NULL first."""
    items = F.array_sort(F.collect_list(F.struct(
        F.col("created").isNotNull().alias("has_time"), "created", "message_id", "json")))
    return (df.groupBy(key).agg(items.alias("items"))
            .select(key, F.concat(F.lit("["),
                                  F.array_join(F.transform("items", lambda x: x["json"]), ","),
                                  F.lit("]")).alias("replies")))


def top_level_comments(messages: DataFrame, threads: DataFrame, users: DataFrame) -> DataFrame:
    """Each stored top-level comment of a registered thread as JSON with its replies.

    Levels are built deepest first: each level's comments get their replies'
    text from one aggregate over the level below, so every comment is touched
    once per level and no tree is gathered before its own level.  Returns
    (thread_id, has_time, created, message_id, json).
    """
    author = F.coalesce(F.col("username"), F.col("user_key"), F.lit(DELETED))
    named = (messages.join(users.select("user_key", "username"), "user_key", "left")
             .select("message_id", "parent_id", "thread_id", "body", "created",
                     author.alias("author")))
    roots = (named.filter(tx.is_top_level())
             .join(threads.select("thread_id"), "thread_id", "left_semi"))
    below = walk_down(named, roots.select(F.col("message_id").alias("ancestor_id")))
    depth_of = below.select("message_id", "distance")
    nodes = (named.join(depth_of, "message_id", "inner")
             .unionByName(roots.withColumn("distance", F.lit(0))))
    nodes = stage(nodes, "export")
    max_depth = nodes.agg(F.max("distance")).first()[0] or 0
    children = None
    level = None
    for d in range(max_depth, -1, -1):
        level = nodes.filter(F.col("distance") == d)
        if children is not None:
            level = level.join(children.withColumnRenamed("parent_id", "message_id"),
                               "message_id", "left")
        else:
            level = level.withColumn("replies", F.lit(None).cast("string"))
        level = _node_json(level)
        if d > 0:
            children = _sorted_json_array(level, "parent_id")
    return level.select("thread_id", F.col("created").isNotNull().alias("has_time"), "created",
                        "message_id", "json")


def _document_head(threads: DataFrame) -> DataFrame:
    """(thread_id, thread_key, head): the document text up to the comment list."""
    head = F.to_json(F.struct(F.col("thread_key").alias("thread_id"),
                              F.col("name").alias("thread_title")), NULLS)
    return threads.select("thread_id", "thread_key",
                          F.concat(F.substring(head, F.lit(1), F.length(head) - 1),
                                   F.lit(',"comments":')).alias("head"))


def export_thread_dump(messages: DataFrame, threads: DataFrame, users: DataFrame) -> DataFrame:
    """One nested JSON document per registered thread with stored top-level comments.

    Each document is one row, so a thread's whole text meets in one task; to
    publish threads of any size use ``thread_dump_lines``, whose lines many
    tasks write in order.
    """
    comments = _sorted_json_array(top_level_comments(messages, threads, users), "thread_id")
    return (comments.join(_document_head(threads), "thread_id")
            .select("thread_id", "thread_key",
                    F.concat("head", "replies", F.lit("}")).alias("document")))


def thread_dump_lines(messages: DataFrame, threads: DataFrame, users: DataFrame) -> DataFrame:
    """The documents of ``export_thread_dump`` as ordered lines, one comment per line.

    Rows are (thread_id, section, has_time, created, message_id, line):
    section 0 is the head with the opening '[', section 1 one top-level
    comment each (every one but the first starts with ','), section 2 the
    closing ']}'.  Sorted by those columns, each thread's lines concatenate to
    its document, so a range-partitioned write spreads one thread over many
    tasks and never gathers it.
    """
    comments = top_level_comments(messages, threads, users)
    first = (comments.groupBy("thread_id")
             .agg(F.min(F.struct("has_time", "created", "message_id")).alias("first")))
    body = (comments.join(first, "thread_id")
            .select("thread_id", F.lit(1).alias("section"), "has_time", "created", "message_id",
                    F.concat(F.when(F.col("message_id") == F.col("first.message_id"),
                                    F.lit("")).otherwise(F.lit(",")),
                             F.col("json")).alias("line")))
    used = _document_head(threads).join(first.select("thread_id"), "thread_id", "left_semi")
    none = [F.lit(None).cast("boolean").alias("has_time"),
            F.lit(None).cast("timestamp_ntz").alias("created"),
            F.lit(None).cast("string").alias("message_id")]
    heads = used.select("thread_id", F.lit(0).alias("section"), *none,
                        F.concat("head", F.lit("[")).alias("line"))
    tails = used.select("thread_id", F.lit(2).alias("section"), *none, F.lit("]}").alias("line"))
    return heads.unionByName(body).unionByName(tails)
