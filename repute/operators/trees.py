"""Walking comment forests stored as parent pointers.

Trees are walked one level per step with an equi-join on ``parent_id``: each
step is a shuffle join whose output is only the next level, so the work is
proportional to the number of (ancestor, descendant) pairs, i.e. to the sum of
depths, never to pairs of siblings.  Levels are checkpointed into the folder of
``spark.checkpoint.dir`` so a lost executor recomputes at most one level and
the plan does not grow with depth.  A parent cycle is reported, not looped on.

The stored ids are shuffled once per walk and kept dealt out by the key that
every level joins on, so a level moves its own rows only.  Membership in the
stored set is tested with an inner join on the (unique) message id.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as tx
from ..session import checkpoint_root


class CycleError(ValueError):
    """Raised when parent pointers form a cycle."""


def child_edges(messages: DataFrame) -> DataFrame:
    """(child_id, parent_id) for every message that names a parent."""
    return (messages.filter(tx.is_reply())
            .select(F.col("message_id").alias("child_id"), "parent_id"))


@contextmanager
def _dealt_out(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """The rows kept by partitions of ``key`` for the joins of one walk.

    The number of partitions is given, since Spark would merge them otherwise,
    and the rows are counted first, since it knows where they lie only then; in
    both cases it would shuffle them again.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = rows.repartition(partitions, key).persist()
    try:
        kept.count()
        yield kept
    finally:
        kept.unpersist()


def _settle(level: DataFrame) -> tuple[DataFrame, int]:
    """Materialise one level in the checkpoint folder and count its rows."""
    checkpoint_root(level.sparkSession)
    level = level.checkpoint(eager=True)
    stats = level.agg(F.count(F.lit(1)).alias("n"),
                      F.sum((F.col("ancestor_id") == F.col("message_id")).cast("int"))
                      .alias("loops")).first()
    if stats["loops"]:
        raise CycleError("parent pointers form a cycle")
    return level, int(stats["n"])


def walk_down(messages: DataFrame, roots: DataFrame, keep=None,
              max_depth: int | None = None, first_hop: bool = False) -> DataFrame:
    """(ancestor_id, message_id, distance) below the given root ids.

    ``roots`` has one column ``ancestor_id``; a root that is not stored gives
    nothing.  ``keep`` is an optional column predicate over ``messages`` a
    message must satisfy to be reached (and to pass the walk on to its own
    replies).  Distances start at 1.  With ``first_hop`` each row also names
    ``first_id``, the root's reply the path goes through, so one walk from a
    parent answers for each of its replies too.
    """
    edges = child_edges(messages if keep is None else messages.filter(keep))
    stored = messages.select(F.col("message_id").alias("ancestor_id"))
    frontier = (roots.select("ancestor_id").join(stored, "ancestor_id", "inner")
                .select("ancestor_id", F.col("ancestor_id").alias("message_id"),
                        F.lit(0).alias("distance"),
                        F.lit(None).cast("string").alias("first_id")))
    levels = []
    depth = 0
    with _dealt_out(edges, "parent_id") as edges:
        while max_depth is None or depth < max_depth:
            nxt = (frontier.join(edges, frontier.message_id == edges.parent_id, "inner")
                   .select("ancestor_id", F.col("child_id").alias("message_id"),
                           (F.col("distance") + 1).alias("distance"),
                           F.coalesce("first_id", "child_id").alias("first_id")))
            nxt, n = _settle(nxt)
            if n == 0:
                break
            levels.append(nxt)
            frontier = nxt
            depth += 1
    if not levels:
        out = frontier.limit(0)
    else:
        out = levels[0]
        for lv in levels[1:]:
            out = out.unionByName(lv)
    return out if first_hop else out.drop("first_id")


def descendants(messages: DataFrame, ids: list[str] | DataFrame | None = None) -> DataFrame:
    """All stored replies at any depth below the given ids, with their distance.

    A message below several requested ancestors appears once per ancestor.
    Without ids every stored message is a root.
    """
    if ids is None:
        roots = messages.select(F.col("message_id").alias("ancestor_id"))
    elif isinstance(ids, DataFrame):
        roots = ids.select(F.col(ids.columns[0]).alias("ancestor_id"))
    else:
        spark = messages.sparkSession
        roots = spark.createDataFrame([(str(i),) for i in ids], "ancestor_id string")
    roots = roots.distinct()
    return walk_down(messages, roots).select("ancestor_id", "message_id",
                                             F.col("distance").cast("int"))


def marked_ancestors(messages: DataFrame, marked: DataFrame) -> DataFrame:
    """Ids of stored messages that have at least one marked stored descendant.

    ``marked`` has a column ``message_id``.  Walking up from the marked
    messages touches only their ancestors, one level per step.
    """
    parents = messages.select(F.col("message_id").alias("node"), "parent_id")
    found = []
    with _dealt_out(parents, "node") as parents:
        frontier = marked.select(F.col("message_id").alias("node")).join(parents, "node", "inner").distinct()
        while True:
            up = (frontier.filter(tx.is_reply("parent_id")).select(F.col("parent_id").alias("node"))
                  .join(parents, "node", "inner").distinct())
            for f in found:
                up = up.join(f, "node", "left_anti")
            checkpoint_root(up.sparkSession)
            up = up.checkpoint(eager=True)
            if up.isEmpty():
                break
            found.append(up.select("node"))
            frontier = up
    if not found:
        return up.select(F.col("node").alias("message_id"))
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out.select(F.col("node").alias("message_id"))


def prune_tree_since(messages: DataFrame, since=None) -> DataFrame:
    """Keep a comment only when it and every stored ancestor are newer than since.

    The walk starts at new comments without a stored parent and descends only
    through new comments, so old subtrees are never expanded.  The result is
    closed upward.
    """
    if since is None:
        cut = tx.ts(None) - F.expr("INTERVAL 7 DAYS")
    else:
        cut = tx.ts(since)
    fresh = F.coalesce(F.col("created") > cut, F.lit(False))
    new = messages.filter(fresh)
    stored_ids = messages.select(F.col("message_id").alias("parent_id"))
    top = new.filter(tx.is_top_level())
    orphan = new.filter(tx.is_reply()).join(stored_ids, "parent_id", "left_anti")
    roots = top.unionByName(orphan).select(F.col("message_id").alias("ancestor_id"))
    below = walk_down(new, roots).select("message_id")
    kept = roots.select(F.col("ancestor_id").alias("message_id")).unionByName(below)
    return messages.join(kept, "message_id", "left_semi")


def drop_acked_chains(batch: DataFrame) -> DataFrame:
    """Remove every ack of the batch, its parent and grandparent when in the batch."""
    acks = batch.filter(tx.is_ack()).select(F.col("message_id").alias("ack_id"),
                                            F.col("parent_id").alias("p1"))
    parents = batch.select(F.col("message_id").alias("p1"), F.col("parent_id").alias("p2"))
    drop = (acks.join(parents, "p1", "left")
            .select(F.explode(F.array("ack_id", "p1", "p2")).alias("message_id"))
            .filter(F.col("message_id").isNotNull()))
    return batch.join(drop, "message_id", "left_anti")


def ancestor_paths(messages: DataFrame, ids: DataFrame) -> DataFrame:
    """(message_id, path): the message followed by each stored ancestor, nearest first.

    ``ids`` has a column ``message_id``.  Walks upward one level per step.  Each
    walk remembers the node it had reached at the last power of two; meeting it
    again means that the parent pointers form a cycle.
    """
    parents = messages.select(F.col("message_id").alias("node"), "parent_id")
    levels = []
    with _dealt_out(parents, "node") as parents:
        # Each row holds the parent of its node, which the next level looks up.
        up = (ids.select("message_id", F.col("message_id").alias("node"), F.lit(0).alias("distance"),
                         F.col("message_id").alias("mark")).join(parents, "node", "inner"))
        while True:
            checkpoint_root(up.sparkSession)
            up = up.checkpoint(eager=True)
            stats = up.agg(F.count(F.lit(1)).alias("n"),
                           F.sum(((F.col("node") == F.col("mark")) & (F.col("distance") > 0)).cast("int"))
                           .alias("loops")).first()
            if stats["loops"]:
                raise CycleError("parent pointers form a cycle")
            levels.append(up.select("message_id", "node", "distance"))
            if stats["n"] == 0:
                break
            at_power = (F.col("distance") > 0) & (F.col("distance").bitwiseAND(F.col("distance") - 1) == 0)
            up = (up.filter(tx.is_reply("parent_id"))
                  .select("message_id", F.col("parent_id").alias("node"), (F.col("distance") + 1).alias("distance"),
                          F.when(at_power, F.col("node")).otherwise(F.col("mark")).alias("mark"))
                  .join(parents, "node", "inner"))
    allp = levels[0]
    for lv in levels[1:]:
        allp = allp.unionByName(lv)
    return (allp.groupBy("message_id")
            .agg(F.array_sort(F.collect_list(F.struct("distance", "node"))).alias("p"))
            .select("message_id", F.transform("p", lambda s: s["node"]).alias("path")))
