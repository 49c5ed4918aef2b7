"""A Merkle tree over a dataset's records, with a version for every changed record.

Each record is a leaf.  Leaves of one group (a language) follow each other by
id, every eight consecutive nodes have a parent that holds the digest of theirs,
and the roots of the groups form a tree of the same kind.  The tree is built in
aligned blocks of 512 leaves: a block finds its lower levels by itself, and the
blocks' digests are the leaves of the next, much smaller step.

Versions are persistent.  A changed record copies only the nodes between its
leaf and the root; all others are shared with the original tree.  So a version
is a list of digests, one per level, and its last one is its root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repute.llm.ordered import totals_before
from repute.session import stage

FAN_OUT = 8
BLOCK_LEVELS = 3
BLOCK = FAN_OUT ** BLOCK_LEVELS
RECORD = ("doc_id", "source", "lang", "n_chars", "text")


def record_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of the fields in turn: '-' if NULL, else UTF-8 length, ':' and the value."""
    written = [F.when(f.isNull(), F.lit("-")).otherwise(
        F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string"))) for f in fields]
    return F.sha2(F.concat(*written), 256)


def _inside_blocks(nodes: DataFrame) -> DataFrame:
    """Add ``steps`` (the siblings left and right of each node's ancestors, level by level) and ``top``, the block's digest."""
    own, steps = F.col("digest"), []
    nodes = nodes.withColumn("block", F.expr(f"place div {BLOCK}"))
    for level in range(BLOCK_LEVELS):
        size = FAN_OUT ** level
        run = Window.partitionBy("tree", "block", F.expr(f"place div {size * FAN_OUT}"))
        # One leaf stands for each child: the first below it.
        child = F.when(F.col("place") % size == 0, F.struct((F.expr(f"place div {size}")).alias("at"), own.alias("digest")))
        nodes = nodes.withColumn(f"run_{level}", F.array_sort(F.collect_list(child).over(run)))
        at = F.expr(f"place div {size}")
        grows = F.col("held") > size  # else a single node is left, the root

        def joined(keep) -> Column:
            return F.array_join(F.transform(F.filter(f"run_{level}", keep), lambda c: c["digest"]), "")

        steps.append(F.when(grows, F.struct(joined(lambda c: c["at"] < at).alias("left"),
                                            joined(lambda c: c["at"] > at).alias("right"))))
        nodes = nodes.withColumn(f"digest_{level}", F.when(
            grows, F.sha2(joined(lambda c: F.lit(True)), 256)).otherwise(own))
        own = F.col(f"digest_{level}")
    found = nodes.withColumns({"steps": F.array_compact(F.array(*steps)), "top": own})
    return found.drop(*[f"{name}_{level}" for level in range(BLOCK_LEVELS) for name in ("run", "digest")])


def _paths(nodes: DataFrame, largest: int) -> DataFrame:
    """Add to each node its ``steps`` up to its tree's root, and that ``root``.

    Takes tree, place (from 0), held (nodes of the tree) and digest;
    ``largest`` is the largest ``held``.
    """
    inside = _inside_blocks(nodes)
    if largest <= BLOCK:
        return inside.withColumnRenamed("top", "root").drop("block")
    blocks = stage(inside.where(F.col("place") % BLOCK == 0).select(
        "tree", F.col("block").alias("place"), F.expr(f"(held + {BLOCK - 1}) div {BLOCK}").alias("held"),
        F.col("top").alias("digest")), "tree-blocks")
    above = _paths(blocks, -(-largest // BLOCK)).select("tree", F.col("place").alias("block"),
                                                       F.col("steps").alias("above"), "root")
    return (inside.join(above, ["tree", "block"]).withColumn("steps", F.concat("steps", "above"))
            .drop("block", "above", "top"))


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, gapless from 0 within each tree, and ``held``, the tree's number of nodes."""
    placed = stage(totals_before(nodes, "tree", order, {"place": F.lit(1)}), "tree-leaves")
    held = stage(placed.groupBy("tree").agg(F.count("*").alias("held")), "tree-sizes")
    return placed.join(held, "tree")


def _largest(nodes: DataFrame) -> int:
    return nodes.agg(F.coalesce(F.max("held"), F.lit(0)).alias("n")).first()["n"]


def audit_records(records: DataFrame) -> DataFrame:
    """Check each record as received against the tree of the records as published.

    Takes the columns of ``RECORD`` and ``received``, a struct of the same fields, or
    NULL where the record came unchanged.  Returns one row per record: doc_id,
    ``leaf``, ``subroot`` (of its language), ``root``, ``proof_sha256`` (digest of the
    siblings on its way to the root), ``folded_root`` (the root of the version in which
    only this record is as received), ``verified`` (it equals the root) and ``copied``,
    the nodes of that version which are not shared, leaf first (NULL if all are).
    NULL values count as values of their own.  Records without language form a group,
    the first.  Repeated ids follow each other by their digests.
    """
    received = record_digest([F.col(f"received.{name}") for name in RECORD])
    leaves = stage(records.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("")).alias("tree"),
        record_digest([F.col(name) for name in RECORD]).alias("digest"),
        F.when(F.col("received").isNotNull(), received).alias("received")), "leaf-digests")
    placed = _numbered(leaves, ["doc_id", "digest"])
    in_group = _paths(placed, _largest(placed))
    tops = in_group.where("place = 0").select(F.col("tree").alias("group"), F.lit("").alias("tree"),
                                              F.col("root").alias("digest"))
    groups = _numbered(stage(tops, "group-roots"), ["group"])
    upper = stage(_paths(groups, _largest(groups)).select(
        F.col("group").alias("tree"), F.col("steps").alias("above"), F.col("root").alias("whole")), "group-paths")
    rows = (in_group.join(upper, "tree").withColumn("steps", F.concat("steps", "above"))
            .withColumn("came", F.coalesce("received", "digest")))
    path = F.expr("aggregate(steps, array(came), (path, s) -> "
                  "array_append(path, sha2(concat(s.left, element_at(path, -1), s.right), 256)))")
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), "")
    return (rows.withColumns({"path": path, "proof_sha256": F.sha2(siblings, 256)})
            .withColumn("folded_root", F.element_at("path", -1))
            .select("doc_id", F.col("digest").alias("leaf"), F.col("root").alias("subroot"), F.col("whole").alias("root"),
                    "proof_sha256", "folded_root", (F.col("folded_root") == F.col("whole")).alias("verified"),
                    F.when(F.col("came") != F.col("digest"), F.col("path")).alias("copied")))
