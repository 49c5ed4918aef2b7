"""Benchmark decontamination by greedy string tiling.

A rolling hash over every five consecutive words of a document is joined with
those of the benchmark items.  Each document and item that share one are then
tiled, unless those runs cover too little of the item: the longest common run of words is marked, then the longest run outside
the marked words, and so on.  The share of an item covered by tiles also finds
passages whose parts were reordered.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repute.llm.tables import read_table
from repute.llm.words import U64, hashes, shingles, spans, text_chunks
from repute.session import stage

SHORTEST = 5       # words in the shortest tile
FILTER_BITS = 24   # size of the filter over benchmark seeds: 2 MB, whatever the benchmark's size


def seeds(batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per group of rows: row, word position and hash of every run of ``length`` words, and the rows' word counts.

    A text with fewer words gives its whole sequence as one run.
    """
    for first, data, offsets in text_chunks(batch.column(1)):
        start, end = spans(data, offsets)
        n = len(offsets) - 1
        row = np.searchsorted(offsets, start, "right") - 1
        found, owner = shingles(hashes(data, start, end, fold_case=True), row, n, length)
        at = np.arange(len(owner)) - np.searchsorted(owner, owner)
        yield first + owner, at, found, np.bincount(row, minlength=n)[owner]


def tile(doc_at: np.ndarray, item_at: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (position in the document, position in the item, words) from equal runs of ``length`` words."""
    order = np.lexsort((doc_at, doc_at - item_at))
    doc_at, item_at = doc_at[order], item_at[order]
    cuts = np.flatnonzero((np.diff(doc_at) != 1) | (np.diff(item_at) != 1)) + 1
    first, last = np.append(0, cuts), np.append(cuts, len(doc_at))
    heap = [(-int(b - a + length - 1), int(doc_at[a]), int(item_at[a])) for a, b in zip(first, last)]
    heapq.heapify(heap)
    doc_used, item_used, tiles = set(), set(), []
    while heap:
        size, d, i = heapq.heappop(heap)
        free = [d + k not in doc_used and i + k not in item_used for k in range(-size)]
        if all(free):
            tiles.append((d, i, -size))
            doc_used.update(range(d, d - size))
            item_used.update(range(i, i - size))
            continue
        k = 0
        while k < len(free):  # what is left of the run between marked words
            run = k
            while run < len(free) and free[run]:
                run += 1
            if run - k >= length:
                heapq.heappush(heap, (k - run, d + k, i + k))
            k = run + 1
    return tiles


def _seed_filter(items: DataFrame) -> np.ndarray:
    """A bit for each value that the low bits of a benchmark seed take; its size is fixed."""
    low = F.col("seed").bitwiseAND((1 << FILTER_BITS) - 1)
    words = (items.select(F.shiftright(low, 5).alias("word"), F.expr(f"shiftleft(1L, cast(seed & 31 AS int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    held = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    held[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint32)
    return held


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.6, length: int = SHORTEST) -> DataFrame:
    """Documents that hold a benchmark item: one row per document and item covered by at least ``coverage``.

    Takes doc_id and text, and item_id and text.  Returns doc_id, item_id,
    n_words (of the item), n_covered, coverage and tiles (doc_at, item_at,
    words), all counted in words with A-Z read as a-z.  An item with fewer
    than ``length`` words is only found in a document that equals it.  NULL and
    empty texts hold nothing; rows without an id are left out; rows that repeat
    an id count as one text.  Empty tables give no rows.
    """
    def item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, at, found, size in seeds(batch, length):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(at), pa.array(size.astype(np.int64)),
                     pa.array(found.view(np.int64))], ["item_id", "item_at", "n_words", "seed"])

    items = stage(benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), "text")
                  .mapInArrow(item_seeds, "item_id long, item_at long, n_words long, seed long"), "seeds")
    held = docs.sparkSession.sparkContext.broadcast(_seed_filter(items))

    def doc_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, at, found, _ in seeds(batch, length):
                low = found & U64((1 << FILTER_BITS) - 1)
                hit = (held.value[low >> U64(5)] >> (low & U64(31)).astype(np.uint32)) & 1 > 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row[hit])), pa.array(at[hit]), pa.array(found[hit].view(np.int64))],
                    ["doc_id", "doc_at", "seed"])

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_type = pa.list_(pa.struct([("doc_at", pa.int64()), ("item_at", pa.int64()), ("words", pa.int64())]))
        for batch in batches:
            sizes, covered, found = batch.column(2).to_pylist(), [], []
            for size, doc_at, item_at in zip(sizes, batch.column(3), batch.column(4)):
                tiles = tile(doc_at.values.to_numpy(), item_at.values.to_numpy(), length)
                covered.append(sum(min(words, size) for _, _, words in tiles))
                found.append([{"doc_at": d, "item_at": i, "words": min(words, size)} for d, i, words in tiles])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(covered, pa.int64()),
                 pa.array([n / size for n, size in zip(covered, sizes)], pa.float64()), pa.array(found, tile_type)],
                ["doc_id", "item_id", "n_words", "n_covered", "coverage", "tiles"])

    found = (docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
             .mapInArrow(doc_seeds, "doc_id long, doc_at long, seed long"))
    shared = (found.join(items, "seed").groupBy("doc_id", "item_id")
              .agg(F.max("n_words").alias("n_words"), F.collect_list(F.struct("doc_at", "item_at")).alias("places")))
    # Tiles lie within the shared runs, so these bound what tiles can cover.
    within = F.array_distinct(F.flatten(F.transform(
        F.array_distinct("places.item_at"), lambda at: F.sequence(at, at + (length - 1)))))
    return (shared.where(F.size(within) >= coverage * F.col("n_words"))
            .select("doc_id", "item_id", "n_words", "places.doc_at", "places.item_at").mapInArrow(
        cover, "doc_id long, item_id long, n_words long, n_covered long, coverage double, "
               "tiles array<struct<doc_at:long,item_at:long,words:long>>").where(F.col("coverage") >= coverage))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least 60 % of a benchmark item."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
