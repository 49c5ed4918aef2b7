"""Stored and displayed reputation: parsing labels, reconciling counts, rendering.

The count a user sees is a label per community.  ``reconcile_counts`` takes the
highest of the stored count and every displayed count in active communities;
``render_flair`` writes the label each active community should show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import flair_text as ft
from ..functions import text as tx
from ..session import checkpoint_root
from ..sources.tables import load_store_tables

COUNT = ft.COUNT_TYPE


def snapshot_counts(displayed: DataFrame) -> DataFrame:
    """Integer count and emojis of each displayed label, as the snapshot import reads it."""
    return displayed.select("community", "user_key", "flair_text",
                            ft.snapshot_count("flair_text").alias("trade_count"),
                            ft.emojis("flair_text").alias("emojis"))


def displayed_counts(displayed: DataFrame) -> DataFrame:
    """Decimal count and emojis of each displayed label, as crediting reads it."""
    return displayed.select("community", "user_key", "flair_text",
                            ft.displayed_count("flair_text").alias("trades"),
                            ft.emojis("flair_text").alias("emojis"))


def active_communities(threads: DataFrame) -> DataFrame:
    """Communities with at least one active thread (a small, fixed-size set)."""
    return threads.filter(F.col("active")).select("community").distinct()


def stored_count(trade_count="trade_count"):
    """Stored count for reconciliation: NULL or negative counts as 0."""
    c = tx.col(trade_count)
    return F.when(c.isNull() | (c < 0), F.lit(0)).otherwise(c)


def reconcile_counts(flair: DataFrame, displayed: DataFrame, threads: DataFrame) -> DataFrame:
    """Highest of the stored count and the counts displayed in active communities."""
    shown = (displayed_counts(displayed)
             .join(active_communities(threads), "community", "left_semi")
             .select("user_key", F.lit(None).cast("int").alias("stored"),
                     F.col("trades").alias("value")))
    kept = flair.select("user_key", stored_count().alias("stored"),
                        stored_count().cast(COUNT).alias("value"))
    return (kept.unionByName(shown).groupBy("user_key")
            .agg(F.coalesce(F.max("stored"), F.lit(0)).cast("int").alias("stored"),
                 F.max("value").cast(COUNT).alias("highest")))


def active_overrides(overrides: DataFrame, threads: DataFrame) -> DataFrame:
    """Per (user_key, community): the override of the lowest active thread id."""
    active = threads.filter(F.col("active")).select("thread_id", "community")
    return (overrides.join(active, "thread_id", "inner")
            .groupBy("user_key", "community")
            .agg(F.min_by("override_text", "thread_id").alias("override_text")))


def render_values(values: DataFrame, displayed: DataFrame, threads: DataFrame,
                  overrides: DataFrame | None = None, sep: str = "::") -> DataFrame:
    """Labels for (user_key, value) rows in every active community.

    ``values`` has ``user_key`` and a decimal ``value``.  Each row is expanded
    over the sorted list of active communities, computed once as a scalar
    subquery: a narrow ``explode`` per row, no join and no shuffle.
    """
    communities = (active_communities(threads)
                   .agg(F.array_sort(F.collect_set("community")).alias("c")).scalar())
    grid = values.select("*", F.explode(communities).alias("community"))
    emoji = displayed_counts(displayed).select("community", "user_key", "emojis")
    rows = grid.join(emoji, ["community", "user_key"], "left")
    value = ft.plain_decimal("value")
    if overrides is not None:
        rows = rows.join(active_overrides(overrides, threads), ["user_key", "community"], "left")
        value = F.coalesce(F.col("override_text"), value)
    emojis = F.coalesce(F.col("emojis"), F.array().cast("array<string>"))
    return rows.select("user_key", "community",
                       ft.render_label(value, emojis, sep).alias("flair_text"))


def render_flair(flair: DataFrame, displayed: DataFrame, overrides: DataFrame,
                 threads: DataFrame, sep: str = "::") -> DataFrame:
    """Label of every reconciled user in every active community."""
    values = reconcile_counts(flair, displayed, threads).select(
        "user_key", F.col("highest").alias("value"))
    return render_values(values, displayed, threads, overrides, sep)


def preview_flair(flair: DataFrame, displayed: DataFrame, overrides: DataFrame,
                  threads: DataFrame, user: str | None = None) -> DataFrame:
    """Dry run: rendered label, the current one and whether it would change."""
    rendered = render_flair(flair, displayed, overrides, threads)
    if user is not None:
        rendered = rendered.filter(F.col("user_key") == user.lower())
    current = displayed.select("community", "user_key", F.col("flair_text").alias("current"))
    return (rendered.join(current, ["community", "user_key"], "left")
            .select("user_key", "community", "flair_text", "current",
                    (F.col("current").isNull() | (F.col("flair_text") != F.col("current")))
                    .alias("changed")))


def resolve_overrides(overrides: DataFrame, users: DataFrame, threads: DataFrame) -> DataFrame:
    """Each override with its user's spelling and its thread's community."""
    return (overrides.join(users.select("user_key", "username"), "user_key", "inner")
            .join(threads.select("thread_id", "community", "active"), "thread_id", "inner")
            .select("user_key", "thread_id", "username", "community", "active",
                    "override_text"))


def user_profiles(users: DataFrame, flair: DataFrame, user: str | None = None) -> DataFrame:
    """Stored count, emojis and last update of users that have a flair row."""
    rows = users.select("user_key", "username").join(flair, "user_key", "inner")
    if user is not None:
        rows = rows.filter(F.col("user_key") == user.lower())
    return rows.select("user_key", "username", "trade_count",
                       ft.json_names("emojis").alias("emojis"), "updated")


def _board(flair: DataFrame, users: DataFrame) -> DataFrame:
    return (users.select("user_key", "username").join(flair, "user_key", "inner")
            .select("user_key", "username",
                    F.coalesce("trade_count", F.lit(0)).cast("int").alias("trade_count")))


def global_rank(df: DataFrame, count: str = "trade_count", name: str = "user_key",
                parts: int | None = None) -> DataFrame:
    """Positions 1..n by (count desc, name asc) without a single-partition sort.

    ``name`` must be unique.  Rows are range-partitioned on the sort key, which
    balances partitions however skewed the counts are (thousands of users
    share a count of 0); each partition numbers its own rows, and a table of
    partition sizes (one row per partition, so its size is bounded by
    ``parts``) gives each partition its offset.  The partitioned rows are
    checkpointed, so the partition ids stay fixed if a task is recomputed.
    """
    spark = df.sparkSession
    n = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(count).desc(), F.col(name).asc()]
    checkpoint_root(spark)
    keyed = (df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
             .checkpoint(eager=True))
    sizes = keyed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (keyed.join(F.broadcast(offsets), "_part", "inner")
            .withColumn("rank", (F.col("_offset") + inside).cast("bigint"))
            .drop("_part", "_offset"))


def leaderboard(flair: DataFrame, users: DataFrame, search: str | None = None,
                top: int | None = None) -> DataFrame:
    """Users ranked by stored count (desc, then user_key); search runs after ranking."""
    board = _board(flair, users)
    order = [F.col("trade_count").desc(), F.col("user_key").asc()]
    if not search and top is not None:
        ranked = (board.orderBy(*order).limit(top)
                  .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint")))
    else:
        ranked = global_rank(board)
        if search:
            ranked = ranked.filter(tx.contains_ci("username", search))
        if top is not None:
            ranked = ranked.filter(F.col("rank") <= top)
    return ranked.select("rank", "user_key", "username", "trade_count")


def publish_leaderboard(flair: DataFrame, users: DataFrame) -> DataFrame:
    """(username, trade_count) of users with a flair row; NULL counts as 0."""
    return _board(flair, users).select("username", "trade_count")


def leaderboard_document_lines(board: DataFrame, user_key: str = "user_key") -> DataFrame:
    """Lines whose concatenation, in (part, order) order, is one JSON object.

    Each entry is its own line; every entry but the first starts with ','.
    Sorting by (section, user_key) with a range partitioning lets each task
    write its slice, so the document is never assembled in one place.
    """
    first = board.agg(F.min(user_key)).scalar()
    entry = F.to_json(F.create_map(F.col("username"), F.col("trade_count")))
    entry = F.substring(entry, F.lit(2), F.length(entry) - 2)
    entries = (board
               .select(F.lit(1).alias("section"), F.col(user_key).alias("key"),
                       F.concat(F.when(F.col(user_key) == first, F.lit(""))
                                .otherwise(F.lit(",")), entry).alias("line")))
    spark = board.sparkSession
    ends = spark.createDataFrame([(0, "", "{"), (2, "", "}")], "section int, key string, line string")
    return entries.unionByName(ends)


def backfill_flair(messages: DataFrame, users: DataFrame, flair: DataFrame, from_thread: int,
                   to_community: str) -> DataFrame:
    """'Trades: <stored>:upvote:' in another community for every author of one thread."""
    authors = (load_store_tables(messages.filter(F.col("thread_id") == from_thread), users)
               .select("user_key").distinct())
    stored = F.coalesce(F.col("trade_count"), F.lit(0)).cast("string")
    return (authors.join(flair.select("user_key", "trade_count"), "user_key", "left")
            .select(F.lit(to_community).alias("community"), "user_key",
                    F.concat(F.lit("Trades: "), stored, F.lit(":upvote:")).alias("flair_text")))


def count_drift(effective: DataFrame, flair: DataFrame, reconciled: DataFrame) -> DataFrame:
    """Recomputed, stored and displayed counts side by side, with their drift."""
    e = effective.select("user_key", "effective_count")
    s = flair.select("user_key", F.col("trade_count").alias("stored_count"))
    h = reconciled.select("user_key", "highest")
    return (e.join(s, "user_key", "full_outer").join(h, "user_key", "full_outer")
            .select("user_key", "effective_count", "stored_count", "highest",
                    (F.coalesce("stored_count", F.lit(0)).cast("bigint")
                     - F.coalesce("effective_count", F.lit(0))).cast("bigint").alias("drift")))


def stale_flair(flair: DataFrame) -> DataFrame:
    """Stored flair rows whose label text no longer reads to the stored count.

    The label is read as the snapshot import reads it (integer after
    'Trades', 0 when absent); a NULL stored count counts as 0.  Rows without
    a label are not listed.  These labels need rewriting on the site.
    """
    label_count = ft.snapshot_count("flair_text")
    stored = F.coalesce(F.col("trade_count"), F.lit(0))
    return (flair.filter(F.col("flair_text").isNotNull() & (label_count != stored))
            .select("user_key", "flair_text", label_count.alias("label_count"),
                    "trade_count"))
