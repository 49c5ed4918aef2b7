"""Removal of passages that repeat across or within documents, wherever they begin and end.

A repeated passage is a run of at least thirty words that stands more than once.
Every word of it lies in a window of thirty words that repeats, so equal windows
find it from its first word to its last.  To spare most windows the comparison,
each has a seed: the half of its length that has the smallest hash.  Equal
windows have equal seeds, and few seeds cover many windows.  Seeds are
compared over the whole corpus first, then only the windows around those that
repeat.  Words covered by any occurrence but the first are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repute.llm.tables import read_table
from repute.llm.words import U64, powers, hashes, mix, spans, text_chunks
from repute.session import short_stage, stage

WORDS = 30  # the least that a passage holds


def runs(sums: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the runs of ``length`` words that begin at ``first``, given the running sums of weighted words."""
    down = powers(max(21, len(sums).bit_length()))[1]
    return mix((sums[first + length] - sums[first]) * down[first])


def running_sums(words: np.ndarray) -> np.ndarray:
    """Sums from which ``runs`` takes the hash of any run of words."""
    up = powers(max(21, (len(words) + 1).bit_length()))[0]
    return np.append(U64(0), np.cumsum(words * up[:len(words)], dtype=U64))


def least_of(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` consecutive values."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def seed_places(sums: np.ndarray, row: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions and hashes of the seeds of all windows; ``row`` holds each word's text in ascending order."""
    half = (words + 1) // 2
    n_windows = len(row) - words + 1
    if n_windows < 1:
        return np.empty(0, np.int64), np.empty(0, U64)
    found = runs(sums, np.arange(len(row) - half + 1), half)
    least = least_of(found, words - half + 1)
    inside = row[:n_windows] == row[words - 1:]
    chosen = np.zeros(len(found), bool)
    for i in range(words - half + 1):
        chosen[i:i + n_windows] |= inside & (found[i:i + n_windows] == least)
    at = np.flatnonzero(chosen)
    return at, found[at]


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per group of rows: its first row, the running sums, each word's row in the group, and each row's first word."""
    for top, data, offsets in text_chunks(batch.column(1)):
        start, end = spans(data, offsets)
        row = np.searchsorted(offsets, start, "right") - 1
        yield top, running_sums(hashes(data, start, end)), row, np.searchsorted(row, np.arange(len(offsets) - 1))


def _seeds(docs: DataFrame, words: int) -> DataFrame:
    """The seeds of every document with their word positions."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for top, sums, row, first in _texts(batch):
                at, found = seed_places(sums, row, words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), batch.column(0).take(pa.array(top + row[at])),
                     pa.array((at - first[row[at]]).astype(np.int32))], ["seed", "doc_id", "at"])

    return docs.mapInArrow(find, "seed long, doc_id long, at int")


def _windows(docs: DataFrame, words: int) -> DataFrame:
    """The windows around the seeds listed in the column ``seeds``, with their word positions."""
    before = words - (words + 1) // 2  # how far a window may begin before its seed

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            cuts, places = lists.offsets.to_numpy(), lists.values.to_numpy()
            for top, sums, row, first in _texts(batch):
                own = np.repeat(np.arange(len(first)), np.diff(cuts[top:top + len(first) + 1]))
                seed = places[cuts[top]:cuts[top + len(first)]] + first[own]
                near = np.zeros(len(row) + 1, np.int64)
                np.add.at(near, np.minimum(np.maximum(seed - before, first[own]), len(row)), 1)
                np.add.at(near, np.minimum(seed + 1, len(row)), -1)
                at = np.flatnonzero(np.cumsum(near)[:max(len(row) - words + 1, 0)])
                at = at[row[at] == row[at + words - 1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs(sums, at, words).view(np.int64)), batch.column(0).take(pa.array(top + row[at])),
                     pa.array((at - first[row[at]]).astype(np.int32))], ["span", "doc_id", "at"])

    return docs.mapInArrow(find, "span long, doc_id long, at int")


def _without(text: str | None, windows: np.ndarray, words: int) -> tuple[str, list[dict[str, int]]]:
    """A text without the words of some windows, and the byte ranges taken out."""
    data = (text or "").encode()
    start, end = spans(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    rest, upto, gone = [], 0, []
    at = np.unique(windows).astype(np.int64)
    at = at[at < len(start)]
    breaks = np.flatnonzero(np.diff(at) > words) + 1  # windows that touch or overlap go as one
    for part in np.split(at, breaks) if len(at) else []:
        a, b = int(start[part[0]]), int(end[min(part[-1] + words, len(end)) - 1])
        rest.append(data[upto:a])
        gone.append({"from_byte": a, "to_byte": b})
        upto = b
    return b"".join([*rest, data[upto:]]).decode(), gone


def remove_repeated_passages(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Documents that repeat a passage of at least ``words`` words, without it.

    Takes doc_id and text.  Returns one row per document that loses text:
    doc_id, text (what remains), removed (merged byte ranges of the original
    text) and first_doc_ids (the documents where the removed passages first
    stand).  The first occurrence is the one with the smallest doc_id, then the
    earliest in the text; later ones in the same document also go.  NULL and empty texts hold none; rows without a
    doc_id are left out; rows that repeat a doc_id lose the words found in any
    of them.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    place = F.struct("doc_id", "at")

    def repeated(found: DataFrame, key: str, *first: Column) -> DataFrame:
        """Rows whose key stands more than once, with aggregates over all rows of the key."""
        # Written first, so that Spark can split the rows of a very common key when it joins them.
        often = stage(found.groupBy(key).agg(F.count("*").alias("n"), *first).where("n > 1").drop("n"), f"repeated-{key}s")
        return found.join(often, key)

    with short_stage(_seeds(texts, words), "seeds") as found:
        seeds = repeated(found, "seed").groupBy("doc_id").agg(F.collect_list("at").alias("seeds"))
        windows = stage(_windows(texts.join(seeds, "doc_id"), words), "windows")
    covered = (repeated(windows, "span", F.min(place).alias("first")).where(place > F.col("first"))
               .groupBy("doc_id").agg(F.collect_list("at").alias("windows"),
                                      F.collect_set("first.doc_id").alias("first_doc_ids")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        removed = pa.list_(pa.struct([("from_byte", pa.int64()), ("to_byte", pa.int64())]))
        for batch in batches:
            cleaned = [_without(text.as_py(), windows.values.to_numpy(), words)
                       for text, windows in zip(batch.column(1), batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([text for text, _ in cleaned], pa.string()),
                 pa.array([gone for _, gone in cleaned], removed), batch.column(3)],
                ["doc_id", "text", "removed", "first_doc_ids"])

    return (texts.join(covered, "doc_id")
            .mapInArrow(cut, "doc_id long, text string, removed array<struct<from_byte:long,to_byte:long>>, "
                             "first_doc_ids array<long>"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that repeats a passage found elsewhere, without it."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))
