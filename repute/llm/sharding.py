"""Sharding by fixed virtual slots.

Every record hashes to one of a few thousand slots, which never changes.  A
small table maps slots to shards.  Rebalancing edits that table and writes it
as a new version: a shard keeps its slots up to the mean load, and only the
slots beyond it move.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repute.llm.tables import read_table, text_bytes
from repute.session import scratch_dir, stage

SLOTS = 4096


def first_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """Version 0: slots dealt to the shards in turn."""
    return spark.range(slots).select(F.lit(0).alias("version"), F.col("id").cast("int").alias("virtual_slot"),
                                     (F.col("id") % shards).cast("int").alias("shard"))


def latest_map(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest slot map in a folder of versions; None if the folder holds none."""
    try:
        versions = spark.read.parquet(folder)
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == newest).select("version", "virtual_slot", "shard")


def rebalance(current: DataFrame, loads: DataFrame, shards: int) -> DataFrame:
    """The next version of a slot map, with nearly equal bytes in each of ``shards`` shards.

    ``loads`` has virtual_slot and bytes.  Each shard keeps its largest slots
    while they fit the mean load; the others go, largest first, to the shard
    with the fewest bytes.  The map has one row per slot, a fixed number, so
    it is folded in one row.
    """
    loaded = (current.join(loads, "virtual_slot", "left")
              .select("version", "virtual_slot", "shard", F.coalesce("bytes", F.lit(0)).alias("bytes")))
    one = loaded.agg(F.max("version").alias("version"), F.sum("bytes").alias("total"), F.expr(
        "sort_array(collect_list(struct(-bytes AS order, virtual_slot, shard, bytes)))").alias("slots"))
    kept = f"""aggregate(slots, struct(array_repeat(0L, {shards}) AS held,
                                       cast(array() AS array<struct<virtual_slot:int,shard:int,bytes:bigint>>) AS stay,
                                       cast(array() AS array<struct<virtual_slot:int,shard:int,bytes:bigint>>) AS move),
        (a, s) -> if(s.shard < {shards} AND (get(a.held, s.shard) + s.bytes) * {shards} <= total,
            struct(transform(a.held, (h, i) -> if(i = s.shard, h + s.bytes, h)) AS held,
                   array_append(a.stay, struct(s.virtual_slot, s.shard, s.bytes)) AS stay, a.move AS move),
            struct(a.held AS held, a.stay AS stay,
                   array_append(a.move, struct(s.virtual_slot, s.shard, s.bytes)) AS move)))"""
    moved = """aggregate(kept.move, struct(kept.held AS held, kept.stay AS stay),
        (a, s) -> struct(
            transform(a.held, (h, i) -> if(i = array_position(a.held, array_min(a.held)) - 1, h + s.bytes, h)) AS held,
            array_append(a.stay, struct(s.virtual_slot AS virtual_slot,
                cast(array_position(a.held, array_min(a.held)) - 1 AS int) AS shard, s.bytes AS bytes)) AS stay))"""
    return (one.withColumn("kept", F.expr(kept)).withColumn("moved", F.expr(moved))
            .select((F.col("version") + 1).alias("version"), F.explode("moved.stay").alias("slot"))
            .select("version", "slot.virtual_slot", "slot.shard"))


def assign_shards(docs: DataFrame, shards: int = 8, slots: int = SLOTS, maps: str | None = None) -> DataFrame:
    """Place every document in a shard, with near-equal bytes per shard.

    Takes doc_id and text.  Returns one row per input row: doc_id, size (UTF-8
    bytes of the text plus 1), text_crc32 (unsigned), virtual_slot, shard and
    slot, the row's position in its shard, gapless from 0.  ``maps`` is a
    folder of slot maps: the newest is edited, keeps its number of slots, and the
    result is added as the next version.  In an empty or missing folder, slots start
    dealt in turn.  Without ``maps``, the map serves this run only.  NULL counts as an empty text.  A
    row hashes by its doc_id and text, so copies under different ids and rows
    without an id spread over the slots; fully equal rows share a slot.
    """
    spark = docs.sparkSession
    versions = maps or scratch_dir(spark, "slot-map")
    current = latest_map(spark, versions)
    if current is None:
        current = first_map(spark, shards, slots)
    else:
        slots = current.count()
    text = F.coalesce("text", F.lit(""))
    rows = stage(docs.select(
        "doc_id", (text_bytes() + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
        .withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int")), "slots")
    loads = stage(rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")), "loads")
    rebalance(current, loads, shards).write.mode("append").partitionBy("version").parquet(versions)
    slot_map = latest_map(spark, versions)
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (loads.join(slot_map, "virtual_slot")
              .select("virtual_slot", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")))
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return (rows.withColumn("at", F.row_number().over(inside) - 1).join(starts, "virtual_slot")
            .select("doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
                    (F.col("start") + F.col("at")).cast("long").alias("slot"), "virtual_slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in eight shards of near-equal bytes."""
    placed = assign_shards(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
