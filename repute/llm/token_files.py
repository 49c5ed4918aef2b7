"""Token ids in ORC files, sorted by document.

One row per document: doc_id, n_tokens, its start among the tokens of its shard,
and the token ids, which ORC run-length encodes.  Row indexes and a Bloom filter
on doc_id let a reader skip to single documents, and stripes are read in
parallel.  Shards follow each other in doc_id order, so a document's start in the
whole corpus is its start in the shard plus the tokens of the shards before it.
"""

from __future__ import annotations

import gc
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repute.llm.tables import read_table
from repute.session import scratch_dir

CACHED_WORDS = 1_000_000  # whose ids a Python worker keeps, and as many units; beyond them it starts anew
ROWS_AT_ONCE = 2000
ORC_OPTIONS = {"compression": "zstd", "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01",
               "orc.row.index.stride": "10000", "orc.stripe.size": str(64 << 20)}


# Letters, then marks, each of which a tokenizer may take as one unit; apostrophes may begin a unit with letters.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
UNITS_AT_ONCE = 1000


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words it has seen.

    Right for tokenizers that drop white space and never join characters
    across it: then the ids of a text are those of its words in turn.  If the
    tokenizer also reads lower case, keeps letters and marks apart and ends each
    of these units with a token of its own kind, new words are put together
    from units, of which there are fewer, and many units are encoded in one text.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {b"": b""}
        self.units: dict[str, bytes] = {"": b""}
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.closes = None
        if suffix and self._same(["ÉA", "éa!", "éa", "!"]):
            self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
            self.closes[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def _same(self, words: list[str]) -> bool:
        """Whether case does not matter and a word is the sum of its letters and its marks."""
        upper, both, letters, marks = (found.ids for found in self.tokenizer.encode_batch(words, add_special_tokens=False))
        return upper == letters and both == letters + marks

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words."""
        known, units, joined, rest, fresh = self.known, self.units, [], [], {}
        plain = PLAIN.fullmatch if self.closes is not None else lambda _: None
        for word in words:
            text = word.decode()
            found = plain(text)
            if found is None:
                rest.append((word, text))
                continue
            letters, marks = found[1].lower(), found[2]
            if letters in units and marks in units:
                known[word] = units[letters] + units[marks]
            else:
                joined.append((word, letters, marks))
                fresh[letters] = fresh[marks] = None
        encode = self.tokenizer.encode_batch_fast
        for (word, _), found in zip(rest, encode([text for _, text in rest], add_special_tokens=False)):
            known[word] = np.array(found.ids, "<u4").tobytes()
        names = [unit for unit in fresh if unit not in units]
        groups = [names[i:i + UNITS_AT_ONCE] for i in range(0, len(names), UNITS_AT_ONCE)]
        for group, found in zip(groups, encode([" ".join(group) for group in groups], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            data, ends = ids.tobytes(), (4 * np.flatnonzero(self.closes[ids]) + 4).tolist()
            units.update(zip(group, [data[start:end] for start, end in zip([0, *ends], ends)], strict=True))
        for word, letters, marks in joined:
            known[word] = units[letters] + units[marks]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each closed by ``end_id``, and where each text begins (one more than texts)."""
        if len(self.known) > CACHED_WORDS:
            self.known = {b"": b""}
        if len(self.units) > CACHED_WORDS:
            self.units = {"": b""}
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        names = words.dictionary.cast(pa.binary()).to_pylist()
        found = list(map(self.known.get, names))
        gaps = [i for i, ids in enumerate(found) if ids is None]
        gc.disable()  # nothing here refers to itself, and each collection would walk through all remembered words
        self._learn([names[i] for i in gaps])
        gc.enable()
        for i in gaps:
            found[i] = self.known[names[i]]
        found.append(np.array([end_id], "<u4").tobytes())
        sizes = np.array(list(map(len, found)), np.int64) // 4
        ids = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), np.frombuffer(b"".join(found), "<i4"))
        ends = np.cumsum(split.value_lengths().to_numpy())
        order = np.insert(words.indices.to_numpy(), ends, len(names))  # the end id counts as a last word of each text
        cuts = np.append(0, np.cumsum(sizes[order])[ends + np.arange(len(ends))])
        return ids.take(pa.array(order)).flatten().to_numpy(), cuts


@cache
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Write the token ids of every document to ORC files at ``path``, in ascending doc_id order.

    Takes doc_id and text; ``end_id`` closes each document.  NULL and empty
    texts give that id alone.  Rows without doc_id come first, and rows that
    repeat a doc_id follow each other.  An empty table gives no rows.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                ids, cuts = _encoder(tokenizer).encode(part.column(1), end_id)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(cuts)), pa.array(written + cuts[:-1]),
                     pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(ids))],
                    ["doc_id", "n_tokens", "shard_start", "ids"])
                written += int(cuts[-1])

    placed = docs.select(F.col("doc_id").cast("long"), "text", F.crc32(F.col("text").cast("binary")).alias("tie"))
    rows = placed.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    (rows.mapInArrow(encode, "doc_id long, n_tokens long, shard_start long, ids array<int>")
     .select(F.spark_partition_id().alias("shard"), "*")
     .write.options(**ORC_OPTIONS).orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written documents with ``start``, the number of ids of all documents before each."""
    rows = spark.read.schema("shard int, doc_id long, n_tokens long, shard_start long, ids array<int>").orc(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (rows.groupBy("shard").agg(F.sum("n_tokens").alias("held"))  # one row per written file
              .select("shard", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("shards_before")))
    return rows.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("shards_before") + F.col("shard_start")).alias("start"), "n_tokens", "ids")


def token_digests(tokens: DataFrame) -> DataFrame:
    """Replace the ids of each document by ids_crc32, the checksum of their little-endian 32-bit form."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            cuts = ids.offsets.to_numpy()
            flat = ids.values.to_numpy(zero_copy_only=False).astype("<i4")
            sums = [zlib.crc32(flat[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def write_and_digest(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write documents as token files below the shared folder and return what the files hold, as digests."""
    path = scratch_dir(spark, "tokens")
    write_tokens(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_digests(read_tokens(spark, path))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Start, length and checksum of every document's token ids, as read back from the files."""
    return write_and_digest(spark, read_table(spark, folder, "documents"))
