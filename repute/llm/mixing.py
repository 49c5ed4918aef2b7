"""Mixing sources to target weights with a budget that flows down a tree.

The tree has one level per column, such as domain, language and source.  Each
node passes its token budget to its children by weight.  A child never gets
more than its subtree can supply; what it cannot take goes to its siblings
first, and reaches other branches only when no sibling has room.  Every leaf
then reads its documents in seeded orders, one per epoch, and stops where its
budget is used up.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repute.llm.quality import WORD
from repute.llm.tables import read_table
from repute.session import stage

SLICES = 4096  # parts of a leaf's order whose token sums locate the cut
# Levels of the tree as SQL expressions; src10 to src19 count as curated text, all other sources as crawled.
LEVELS = {"domain": "if(source RLIKE '^src1[0-9]$', 'curated', 'crawl')", "lang": "lang", "source": "source"}
WEIGHTS = {"domain": {"curated": 3.0, "crawl": 2.0}, "lang": {"en": 4.0}}  # relative among siblings; others weigh 1


def n_tokens() -> Column:
    """Words of a text, as a measure of its tokens; NULL has none."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    own = weights.get(level, {})
    return reduce(lambda rest, item: F.when(F.col(level) == item[0], F.lit(float(item[1]))).otherwise(rest),
                  own.items(), F.lit(1.0))


def _left_out(levels: list[str], weights: dict[str, dict[str, float]]) -> Column:
    """Whether a leaf or a node above it has the weight 0."""
    return reduce(lambda a, b: a | b, [_weight(level, weights) == 0 for level in levels])


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]],
                 budget: Column, max_epochs: int) -> DataFrame:
    """Add ``budget``, the tokens each leaf shall give; ``leaves`` has the level columns and ``tokens``.

    What stands below a weight of 0 supplies nothing, and its siblings share its part.
    """
    usable = F.when(_left_out(levels, weights), F.lit(0)).otherwise(F.col("tokens"))
    tree = leaves.withColumn("_budget", budget.cast("double")).withColumn("_usable", usable)
    for depth, level in enumerate(levels):
        above, node = levels[:depth], levels[:depth + 1]
        supply = (tree.groupBy(*node).agg((max_epochs * F.sum("_usable")).cast("double").alias("_supply"),
                                          F.first("_budget").alias("_given"))
                  .withColumn("_weight", F.when(_weight(level, weights) > 0, _weight(level, weights)).otherwise(F.lit(1.0))))
        siblings = Window.partitionBy(*above, F.lit(0)).orderBy(F.col("_supply") / F.col("_weight"), level)
        before = siblings.rowsBetween(Window.unboundedPreceding, -1)
        onward = siblings.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        # In order of supply per weight, a child is used up if an equal share for all from it on would exceed its supply.
        left = F.greatest(F.col("_given") - F.coalesce(F.sum("_supply").over(before), F.lit(0.0)), F.lit(0.0))
        share = left * F.col("_weight") / F.sum("_weight").over(onward)
        family = Window.partitionBy(*above, F.lit(0))
        shared = (supply.withColumn("_share", share).withColumn("_short", F.col("_share") >= F.col("_supply"))
                  .withColumn("_rate", F.max(F.when(~F.col("_short"), F.col("_share") / F.col("_weight"))).over(family)))
        part = F.when(F.col("_short"), F.col("_supply")).otherwise(F.col("_rate") * F.col("_weight"))
        parts = shared.select(*[F.col(c).alias(f"_{c}_") for c in node], part.alias("_part"))
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}_")) for c in node])
        tree = tree.join(parts, same).drop(*[f"_{c}_" for c in node], "_budget").withColumnRenamed("_part", "_budget")
    return tree.drop("_usable").withColumnRenamed("_budget", "budget")


def _order(epoch: Column, seed: int) -> Column:
    """Place of a document in the order of an epoch."""
    return F.xxhash64(F.lit(seed), epoch.cast("long"), F.col("doc_id"))


def _cuts(rows: DataFrame, levels: list[str], seed: int) -> DataFrame:
    """Per leaf with an incomplete epoch, ``cut``: the place of the last document read in it.

    ``rows`` has the level columns, doc_id, tokens, full (complete epochs) and
    rest (tokens wanted beyond them).
    """
    placed = (rows.where("rest > 0").withColumn("place", _order(F.col("full") + 1, seed))
              .withColumn("slice", F.floor(F.col("place") / F.lit(2.0 ** 64 / SLICES))))
    by_slice = Window.partitionBy(*levels).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = (placed.groupBy(*levels, "slice").agg(F.sum("tokens").alias("held"), F.first("rest").alias("rest"))
            .withColumn("before", F.coalesce(F.sum("held").over(by_slice), F.lit(0)))
            .where("before < rest and before + held >= rest")
            .select(*[F.col(c).alias(f"_{c}_") for c in levels], F.col("slice").alias("_slice_"), "before"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}_")) for c in levels])
    inside = Window.partitionBy(*levels).orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = (placed.join(sums, same & (F.col("slice") == F.col("_slice_")))
            .withColumn("read", F.col("before") + F.sum("tokens").over(inside))
            .where("read >= rest"))
    return last.groupBy(*levels).agg(F.min("place").alias("cut"))


def mix_sources(docs: DataFrame, levels: dict[str, str], weights: dict[str, dict[str, float]],
                share: float = 1.0, max_epochs: int = 4, seed: int = 17) -> DataFrame:
    """Documents chosen so that each leaf of the tree gives its budget of tokens.

    ``levels`` names the tree's levels from the top with an SQL expression
    for each; ``weights`` gives relative weights per level and value (1 where
    absent; 0 leaves a value out).  The whole budget is ``share`` times the tokens of ``docs``.  Returns the
    columns of ``docs`` and ``epoch``: a document stands once for each epoch in
    which its leaf reads it, at most ``max_epochs`` times.  A leaf exceeds its
    budget by less than its last document.  NULL is a value like any other in
    the level columns; texts without words cost nothing and stand in every
    complete epoch.  Rows that repeat a doc_id are chosen together.  An input
    column named epoch is replaced.  An empty table gives no rows.
    """
    names = [f"_level_{name}" for name in levels]
    placed = docs.select(F.struct("*").alias("row"), "doc_id", n_tokens().alias("tokens"),
                         *[F.expr(value).alias(own) for own, value in zip(names, levels.values())])
    narrow = stage(placed.select(*names, "doc_id", "tokens"), "mix")
    leaves = stage(narrow.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "leaves")
    total = F.lit(share * (leaves.agg(F.sum("tokens")).first()[0] or 0))
    own_weights = {own: weights.get(name, {}) for own, name in zip(names, levels)}
    given = leaf_budgets(leaves, names, own_weights, total, max_epochs)
    whole = F.when(F.col("tokens") > 0, F.floor(F.round(F.col("budget")) / F.col("tokens"))).otherwise(
        F.when(_left_out(names, own_weights), F.lit(0)).otherwise(F.lit(1)))
    plan = stage(given.withColumn("full", whole.cast("long"))
                 .withColumn("rest", (F.round("budget") - F.col("full") * F.col("tokens")).cast("long"))
                 .select(*[F.col(c).alias(f"{c}_") for c in names], "full", "rest"), "plan")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in names])
    cuts = _cuts(narrow.join(plan, same).drop(*[f"{c}_" for c in names]), names, seed)
    cuts = cuts.select(*[F.col(c).alias(f"{c}__") for c in names], "cut")
    met = reduce(lambda a, b: a & b, [F.col(f"{c}_").eqNullSafe(F.col(f"{c}__")) for c in names])
    ends = stage(plan.join(cuts, met, "left").select(
        *[f"{c}_" for c in names], F.struct("full", "cut").alias("_plan")), "cuts")
    times = F.col("_plan.full") + F.coalesce(
        _order(F.col("_plan.full") + 1, seed) <= F.col("_plan.cut"), F.lit(False)).cast("long")
    epochs = F.explode(F.filter(F.sequence(F.lit(0).cast("long"), times), lambda e: e > 0))
    row = [F.col("row")[name].alias(name) for name in docs.columns if name != "epoch"]
    return placed.join(ends, same).select(*row, epochs.alias("epoch"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and epochs of a mix by domain, language and source, as large as the corpus."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs, LEVELS, WEIGHTS).select("doc_id", "lang", "source", "epoch")
