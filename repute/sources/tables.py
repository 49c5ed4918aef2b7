"""Scans of the stored tables of one table folder."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..session import configure


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one stored table with its explicit schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


@dataclass
class Tables:
    """Lazy handle on the tables of one folder; each table is scanned once per handle."""

    spark: SparkSession
    data_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        configure(self.spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def override(self, **frames: DataFrame) -> "Tables":
        """A handle where some tables are replaced by given DataFrames."""
        t = Tables(self.spark, self.data_dir, dict(self._cache))
        t._cache.update(frames)
        return t


def load_store_tables(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Messages with their author attached; unknown or NULL authors drop out.

    '' and NULL parent ids both mean top-level; the result keeps NULL only.
    """
    named = users.select("user_key", "username")
    return (messages.join(named, "user_key", "inner")
            .select("message_id",
                    F.when(F.col("parent_id") == "", F.lit(None)).otherwise(F.col("parent_id"))
                    .alias("parent_id"),
                    "user_key", "username", "thread_id", "body", "created", "raw_json"))
