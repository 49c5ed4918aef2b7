"""Line-first cleaning: drop lines that are not prose, then documents that lose too much.

Everything here is a column expression, so texts never leave the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repute.llm.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEATED = 50  # percent of the words standing in three-word windows found twice or more
MAX_REMOVED = 30   # percent of the characters that cleaning may take from a kept document
MIN_MARKED, MARKED = 3, 25  # a line fails if so many of its words, and so many percent of them, hold marks
# From a mark such as | # * $ % to the end of its word; the signs of numbers, as in 5%, $20 and #1, are none.
MARK = r"(?:[*&|<>]|[#$](?!\d)|(?<!\d)%)[^\x20\x09-\x0D]*"

# A line also fails if one of these patterns is found in it.
LINE_RULES = {
    # several words in a row that each end in repeated exclamation or question marks
    "shouting": r"(?:[!?]{2}\s+\S+){2}[!?]{2}",
    # notices that sites print on every page
    "boilerplate": r"(?i)^\s*(?:all rights reserved|(?:we|this (?:site|website)) uses? cookies|accept (?:all )?cookies"
                   r"|please enable javascript|javascript is (?:disabled|required)|privacy policy|terms of (?:use|service)"
                   r"|skip to (?:main )?content|sign (?:in|up)|log in|subscribe to our newsletter|share this|read more"
                   r"|click here)\b.{0,80}$",
    # up to three words without closing punctuation, as in menus and buttons
    "unpunctuated": r"^\s*\S+(?:\s+\S+){0,2}(?<![.!?:;,\"'”’»…)\]。！？؟।])\s*$",
}
# Navigation: three or more short entries between separators, as in "Home | About | Contact" or "News > Sport > Results".
SEPARATORS = "|>»•·/"
SEPARATOR = rf"\s+[{SEPARATORS}]\s+"
ENTRY = r"\S+(?:\s+\S+){0,3}"


def _navigation(line: Column) -> Column:
    """Whether a line is navigation; it is split, since one pattern for lines of any length would recurse per entry."""
    begins = line.rlike(rf"^\s*{ENTRY}(?:{SEPARATOR}{ENTRY}){{2}}")
    return begins & F.forall(F.split(line, SEPARATOR), lambda entry: entry.rlike(rf"^\s*{ENTRY}\s*$"))


def _marked(line: Column) -> Column:
    """Whether a line holds marks in many of its words; a few close together do not condemn a long line."""
    marks = F.regexp_count(line, F.lit(MARK))
    return (marks >= MIN_MARKED) & (100 * marks >= MARKED * F.regexp_count(line, F.lit(WORD)))


def _measures(docs: DataFrame) -> DataFrame:
    """The input with its lines, word counts and repetition counts."""
    blank = " \t\n\x0b\f\r"
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    split = (docs.withColumn("_text", text)
             .withColumn("_words", F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""))
             .withColumn("_lines", lines))
    # Equal windows become neighbours once sorted by hash; each keeps its position.
    windows = split.withColumn("_windows", F.expr("""
        sort_array(transform(filter(sequence(0, size(_words)), i -> i < size(_words) - 2),
                             i -> struct(xxhash64(get(_words, i), get(_words, i + 1), get(_words, i + 2)) AS h, i AS at)))
    """))
    repeats = windows.withColumn("_repeats", F.expr("""
        sort_array(transform(filter(transform(_windows, (w, i) -> struct(
            w.at AS at,
            coalesce(w.h = get(_windows, i - 1).h, false) OR coalesce(w.h = get(_windows, i + 1).h, false) AS again)),
            w -> w.again), w -> w.at))
    """))
    counts = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate("_text", blank, "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.translate("_text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""aggregate(_repeats, struct(0L AS n, 0 AS upto),
                            (a, at) -> struct(a.n + at + 3 - greatest(a.upto, at) AS n, at + 3 AS upto)).n
               """).alias("n_repeat_words"),
        reduce(Column.__or__, [F.col("_text").contains(mark) for mark in SEPARATORS]).alias("_separated"))
    # Generated rather than projected, so that filters on the counts do not compute them again.
    return repeats.select(*docs.columns, "_text", F.inline(F.array(counts)))


def clean_lines(docs: DataFrame) -> DataFrame:
    """Clean each text line by line and judge what is left.

    Takes any columns beside ``text`` and returns them with ``text`` replaced by
    its passing lines (unchanged where all pass), the counts of the original
    text (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words),
    n_removed_chars, base_failed (under 50 words, or over half of them in
    repeated three-word windows) and kept (not base_failed, and at most 30 % of
    the characters removed).  NULL counts as an empty text: it has no words and
    is not kept.  Columns of the input named like a result column are replaced.
    """
    results = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_removed_chars",
               "base_failed", "kept"]
    others = [name for name in docs.columns if name not in (*results, "text")]
    packed = docs.select(F.struct(*others).alias("row") if others else F.lit(None).alias("row"), "text")
    failing = "|".join(f"(?:{rule})" for rule in LINE_RULES.values() if not rule.startswith("(?i)"))
    notices = LINE_RULES["boilerplate"]
    passing = F.filter(F.split("_text", "\n"), lambda line: ~line.rlike(failing) & ~line.rlike(notices)
                       & ~(F.col("_separated") & _navigation(line)) & ~_marked(line))
    cleaned = _measures(packed).withColumn("_clean", F.array_join(passing, "\n"))
    removed = F.length("_text") - F.length("_clean")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    judged = (cleaned.withColumn("n_removed_chars", removed.cast("long")).withColumn("base_failed", failed)
              .withColumn("kept", ~F.col("base_failed") & (100 * F.col("n_removed_chars") <= MAX_REMOVED * F.length("_text"))))
    text = F.when(F.col("n_removed_chars") > 0, F.col("_clean")).otherwise(F.col("text"))
    row = [text.alias("text") if name == "text" else F.col("row")[name].alias(name)
           for name in docs.columns if name not in results]
    return judged.select(*row, *results)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return clean_lines(docs).drop("text")
