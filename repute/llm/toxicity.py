"""Toxicity scores for text that may hide its words.

A disguised word such as "1d10t", "i d i o t" or "idiooot" is read as a noisy
copy of a plain one.  Each character allows a few letters; the Viterbi path
through them under a character model of the corpus restores the word.  The
restored words are then looked up in a lexicon learned from labelled documents.
It holds words and stems, and tells a stem that a text keeps using from one that
it holds once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from functools import lru_cache
from itertools import groupby
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repute.llm.tables import read_table

FIT_ROWS = 50_000       # labelled documents to learn from, at most
LEXICON_SIZE = 50_000   # entries of the lexicon, at most
ALPHABET_SIZE = 80      # letters of the character model, at most; others count as one
STEMS = (4, 5, 6)
OFTEN = 0.01            # the share of a text's words from which a stem counts as often used
CACHED_WORDS = 500_000  # words whose stems a Python worker remembers
LEAST_SURETY = 0.05     # entries that tell less are left out
TOXIC_FROM = 0.7

# What each disguise character may stand for.
READINGS = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
            "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
EDGES = ".,;:!?\"'()[]{}|-_*#%&$<>«»“”‘’…¿¡"
LETTERS = re.compile(r"[^\W\d_]+")
REPEATED = re.compile(r"(.)\1\1")
SPACED = re.compile(r"\s([\w@$!](?:[ .*_-]{1,2}[\w@$!]){2,})(?!\w)")  # the space lets the search skip from word to word


def _slices(batches: Iterator[pa.RecordBatch], size: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), size):
            yield batch.slice(first, size)


class CharacterModel:
    """Log-probability of a letter after the two before it; a space stands for the edge of a word."""

    def __init__(self, counts: dict[str, int]) -> None:
        self.counts = counts
        self.pairs = Counter()
        for triple, n in counts.items():
            self.pairs[triple[:2]] += n

    def __call__(self, pair: str, letter: str) -> float:
        return log((self.counts.get(pair + letter, 0) + 0.1) / (self.pairs[pair] + 0.1 * ALPHABET_SIZE))

    def restore(self, word: str) -> str:
        """The likeliest plain spelling of a disguised word."""
        best = {"  ": (0.0, "")}
        for char, run in groupby(word):
            length = len(list(run))
            letters = READINGS.get(char, char if char.isalpha() else "")
            if not letters:
                continue  # separators inside a word
            options = [x * n for x in letters for n in range(1, min(length, 2) + 1)]
            if length == 2 and char.isalpha():
                options = [char * 2]
            reached: dict[str, tuple[float, str]] = {}
            for pair, (score, text) in best.items():
                for option in options:
                    at, total = pair, score
                    for letter in option:
                        total += self(at, letter)
                        at = at[1] + letter
                    if at not in reached or total > reached[at][0]:
                        reached[at] = (total, text + option)
            best = reached
        return max((score + self(pair, " "), text) for pair, (score, text) in best.items())[1]


def plain(word: str, model: CharacterModel) -> str:
    """A lower-case word without punctuation around it, restored if it mixes letters with signs or repeats one."""
    bare = word.strip(EDGES)
    if bare.isalpha() and not REPEATED.search(bare) or not LETTERS.search(bare):
        return bare
    return model.restore(word.strip(".,;:?"))


def written_words(text: str) -> Counter[str]:
    """The words of a text as they stand, with their counts, and those spelled out letter by letter."""
    text = text.lower()
    words = Counter(text.split())
    words.update(re.sub(r"[ .*_-]", "", found[1]) for found in SPACED.finditer(f" {text}"))
    return words


def stems(word: str) -> set[str]:
    """A whole word of any length and its beginnings of at least four letters."""
    return {word, *(word[:n] for n in STEMS if n < len(word))} if word else set()


def entries(words: Counter[str], stems_of: Callable[[str], Collection[str]]) -> set[str]:
    """What the lexicon may hold of a text: its stems, and once more with a + those that it uses often."""
    found: Counter[str] = Counter()
    for of_word, n in zip(map(stems_of, words), words.values()):
        for stem in of_word:
            found[stem] += n
    often = max(OFTEN * words.total(), 2)
    return {*found, *(f"{stem}+" for stem, n in found.items() if n >= often)}


def letter_triples(words: Counter[str]) -> pa.Table:
    """How often each three letters follow each other in the words, with spaces for a word's edges: triple, n."""
    runs = [(letters, n) for word, n in words.items() for letters in LETTERS.findall(word)]
    codes = np.frombuffer("".join([f"  {letters} " for letters, _ in runs]).encode("utf-32-le"), np.uint32).astype(np.int64)
    sizes = np.array([len(letters) + 3 for letters, _ in runs], np.int64)
    begins = np.ones(len(codes), bool)  # the last two characters of a run begin no triple
    ends = np.cumsum(sizes)
    begins[ends - 1] = begins[ends - 2] = False
    at = np.flatnonzero(begins)
    found = pa.table({"code": codes[at] << 42 | codes[at + 1] << 21 | codes[at + 2],
                      "n": np.repeat(np.array([n for _, n in runs], np.int64), sizes)[at]}).group_by("code").aggregate([("n", "sum")])
    triples = [chr(code >> 42) + chr(code >> 21 & 0x1FFFFF) + chr(code & 0x1FFFFF) for code in found["code"].to_pylist()]
    return pa.table({"triple": pa.array(triples, pa.string()), "n": found["n_sum"]})


def character_model(docs: DataFrame) -> CharacterModel:
    """Counts of letter triples over all texts; the alphabet bounds their number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, 5000):
            words: Counter[str] = Counter()
            for text in batch.column(0).to_pylist():
                words.update((text or "").lower().split())
            yield from letter_triples(words).to_batches()

    counts = docs.select("text").mapInArrow(count, "triple string, n long").groupBy("triple").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "triple").limit(ALPHABET_SIZE ** 3 // 4)
    return CharacterModel({row.triple: row.n for row in top.toLocalIterator()})


def _lexicon(labelled: DataFrame, model) -> dict[str, float]:
    """How surely each entry marks a toxic document, from its documents of either kind."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(CACHED_WORDS)
        def restored_stems(word: str) -> set[str]:
            return stems(plain(word, model.value))

        for batch in _slices(batches, 5000):
            toxic: Counter[str] = Counter()
            every: Counter[str] = Counter()
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = entries(written_words(text or ""), restored_stems)
                every.update(found)
                if label:
                    toxic.update(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(every), pa.string()), pa.array([toxic[x] for x in every], pa.int64()),
                 pa.array(list(every.values()), pa.int64())], ["entry", "toxic", "every"])

    total = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0))).first()[0]
    counts = (labelled.select("text", "toxic").mapInArrow(count, "entry string, toxic long, every long")
              .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("every").alias("every")))
    # Clean documents weigh more, and a few unseen ones are added, so that chance finds stay low.
    surety = F.col("toxic") / (F.col("toxic") + 2.5 * (F.col("every") - F.col("toxic")) + 2 + 0.01 * total)
    top = (counts.where("toxic > 1").select("entry", surety.alias("surety")).where(F.col("surety") >= LEAST_SURETY)
           .orderBy(F.desc("surety"), "entry").limit(LEXICON_SIZE))
    return {row.entry: row.surety for row in top.toLocalIterator()}


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document; learns from the rows of ``labels`` (doc_id, toxic) alone.

    Takes doc_id and text, and returns one row per input row: doc_id, score
    (0 to 1) and predicted (1 from 0.7 on).  At most ``FIT_ROWS`` labelled
    documents are used, chosen by a hash of their id; the character model
    covers all texts.  NULL and empty texts score 0, as does every text if
    nothing is labelled toxic.  Labels that are NULL are left out.
    """
    context = docs.sparkSession.sparkContext
    model = context.broadcast(character_model(docs))
    sample = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS))
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    lexicon = context.broadcast(_lexicon(labelled, model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(CACHED_WORDS)
        def telling(word: str) -> list[str]:
            return [stem for stem in stems(plain(word, model.value)) if stem in lexicon.value or f"{stem}+" in lexicon.value]

        for batch in _slices(batches):
            scores = [max((lexicon.value.get(entry, 0.0)
                           for entry in entries(written_words(text or ""), telling)), default=0.0)
                      for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, folder, "labels").where(~held_out)
    scored = toxicity(read_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
