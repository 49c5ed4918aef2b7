"""From raw documents to token files, in five stages.

Each stage is a function of (spark, docs, folder of the tables).  Its result is
written as Parquet and read again as the next one's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repute.llm import decontamination, mixing, near_duplicates, quality, token_files
from repute.llm.tables import DOCUMENT_COLUMNS, read_table
from repute.session import stage


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines."""
    kept = quality.clean_lines(docs.select(DOCUMENT_COLUMNS)).where("kept")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(DOCUMENT_COLUMNS)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """The documents with ``row_key``, since a doc_id may be missing or repeated; written, so that the keys stay."""
    return stage(docs.select(F.monotonically_increasing_id().alias("row_key"), *DOCUMENT_COLUMNS), "keyed")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near-duplicates, the one with the smallest doc_id."""
    rows = with_row_keys(docs)
    found = near_duplicates.near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "text"))
    groups = stage(found.select(F.col("doc_id").alias("row_key"), "component_id")
                   .join(rows.select("row_key", "doc_id"), "row_key"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first.row_key")
    others = groups.select("row_key").join(kept, "row_key", "left_anti")
    return rows.join(others, "row_key", "left_anti").select(DOCUMENT_COLUMNS)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = with_row_keys(docs)
    found = decontamination.contaminated(rows.select(F.col("row_key").alias("doc_id"), "text"),
                                         read_table(spark, folder, "benchmark"))
    held = found.select(F.col("doc_id").alias("row_key")).distinct()
    return rows.join(held, "row_key", "left_anti").select(DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """As many tokens as there are, in the target mix of domains, languages and sources.

    A document stands once for each epoch in which it is read.
    """
    return mixing.mix_sources(docs, mixing.LEVELS, mixing.WEIGHTS).select(DOCUMENT_COLUMNS)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Digests of the token files written from the documents."""
    return token_files.write_and_digest(spark, docs)


STAGES = [("quality", keep_good_text), ("near duplicates", keep_one_of_each), ("decontamination", drop_benchmark_text),
          ("mixing", mix_to_weights), ("token files", write_token_files)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
