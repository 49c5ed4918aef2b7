"""Running totals and digests over rows in order, for groups of any size."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repute.session import stage


def totals_before(rows: DataFrame, group: str, order: Sequence[str], totals: Mapping[str, Column]) -> DataFrame:
    """Add, per name, the total of its column over the earlier rows of the same group.

    Rows are sorted by group and order (NULL first) into ranges, so a large
    group spans many tasks; each range then adds what the ranges before it
    hold.  A NULL group is a group, a NULL amount counts as 0, and an empty
    table stays empty.
    """
    amounts = {f"_n_{name}": F.coalesce(amount.cast("long"), F.lit(0)) for name, amount in totals.items()}
    sorted_rows = rows.withColumns(amounts).repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    marked = stage(sorted_rows.select("*", F.spark_partition_id().alias("_range"),
                                      F.monotonically_increasing_id().alias("_at")), "ranges")
    earlier = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = stage(  # a row per range, and one more per group that ends inside a range
        marked.groupBy("_range", F.col(group).alias("_group")).agg(*[F.sum(n).alias(n) for n in amounts])
        .select(F.col("_range").alias("_in"), "_group",
                *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_before{n}") for n in amounts]), "carried")
    inside = Window.partitionBy("_range", group).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    found = marked.join(carried, (F.col("_range") == F.col("_in")) & F.col(group).eqNullSafe(F.col("_group")))
    return found.select(*rows.columns, *[
        (F.col(f"_before_n_{name}") + F.coalesce(F.sum(f"_n_{name}").over(inside), F.lit(0))).alias(name)
        for name in totals])


def digests_in_order(rows: DataFrame, group: str, order: Sequence[str], texts: Mapping[str, Column],
                     separator: str = "") -> DataFrame:
    """The SHA-256 (lower-case hex) of each group's texts, joined in order; one row per group.

    NULL texts are left out.  Texts stream through the hash one by one, so a
    group of any size needs no more memory than its longest text.
    """
    names, between = list(texts), separator.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, open_group = None, None
        for batch in batches:
            done = []
            for key, *pieces in zip(*(column.to_pylist() for column in batch.columns)):
                if open_group is None or key != current:
                    if open_group is not None:
                        done.append((current, open_group))
                    current, open_group = key, [None] * len(names)
                for i, piece in enumerate(pieces):
                    if piece is not None:
                        if open_group[i] is None:
                            open_group[i] = hashlib.sha256()
                        else:
                            open_group[i].update(between)
                        open_group[i].update(piece.encode())
            yield closed(done)
        if open_group is not None:
            yield closed([(current, open_group)])

    def closed(groups: list) -> pa.RecordBatch:
        hashes = [[(h or hashlib.sha256()).hexdigest() for h in found] for _, found in groups]
        columns = [pa.array([key for key, _ in groups], kind)]
        columns += [pa.array([row[i] for row in hashes], pa.string()) for i in range(len(names))]
        return pa.RecordBatch.from_arrays(columns, [group, *names])

    kind = pa.int64()
    keyed = rows.select(F.col(group).cast("long").alias("_group"), *[F.col(c).alias(f"_by_{i}") for i, c in enumerate(order)],
                        *[text.alias(f"_text_{i}") for i, text in enumerate(texts.values())])
    by = [f"_by_{i}" for i in range(len(order))]
    streams = keyed.repartition("_group").sortWithinPartitions("_group", *by).drop(*by)
    return streams.mapInArrow(digest, f"{group} long, " + ", ".join(f"{name} string" for name in names))
