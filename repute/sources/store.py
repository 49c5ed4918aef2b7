"""Published tables: versioned Parquet folders plus a manifest per batch.

Plain Parquet has no transactions, so a batch writes each changed table to a
fresh folder and then appends one manifest row naming the folder of every
table.  Readers follow the newest manifest, so they see all tables of a batch
or none of them; a folder is never overwritten while it may be read.  A batch
id already in the manifest is a no-op, which makes replays idempotent.  The
manifest is a small JSON table read and written with Spark like any other.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from .tables import table_path

MANIFEST_SCHEMA = "seq long, batch_id string, tables map<string,string>"


class TableStore:
    """A folder of published tables with an append-only manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def _manifests(self) -> list:
        try:
            rows = self.spark.read.schema(MANIFEST_SCHEMA).json(self.manifest_path)
            return rows.orderBy(F.col("seq").desc()).collect()
        except Exception as err:  # an empty store has no manifest folder yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return []
            raise

    def current(self) -> dict[str, str]:
        """Table name -> folder of the newest published version."""
        m = self._manifests()
        return dict(m[0]["tables"]) if m else {}

    def batches(self) -> set[str]:
        return {r["batch_id"] for r in self._manifests()}

    def has_batch(self, batch_id) -> bool:
        return str(batch_id) in self.batches()

    def read(self, name: str) -> DataFrame:
        path = self.current()[name]
        reader = self.spark.read
        if name in schemas.TABLES:
            reader = reader.schema(schemas.TABLES[name])
        return reader.parquet(path)

    def has(self, name: str) -> bool:
        return name in self.current()

    def seed(self, data_dir: str, names: list[str]) -> None:
        """First manifest: point at the given input tables without copying them."""
        if self.current():
            return
        self._append_manifest("seed", {n: table_path(data_dir, n) for n in names})

    def seed_paths(self, tables: Mapping[str, str]) -> None:
        """First manifest naming existing table folders or files, copied nowhere."""
        if self.current():
            return
        self._append_manifest("seed", dict(tables))

    def stage(self, batch_id, frames: Mapping[str, DataFrame]) -> dict[str, str]:
        """Write the frames as new, not yet published versions; returns their folders.

        A later ``publish`` of the same batch names them in its manifest.  A
        staged folder that is never published is never read.
        """
        tag = uuid.uuid4().hex[:12]
        paths = {}
        for name, df in frames.items():
            path = f"{self.root}/{name}/batch={_safe(batch_id)}-{tag}"
            df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
            paths[name] = path
        return paths

    def publish(self, batch_id, frames: Mapping[str, DataFrame],
                staged: Mapping[str, str] | None = None) -> bool:
        """Write the frames as new versions and publish them together.

        ``staged`` names versions written before by ``stage`` for this batch.
        Returns False, writing nothing, when the batch id was published before.
        """
        if self.has_batch(batch_id):
            return False
        tables = self.current()
        tables.update(self.stage(batch_id, frames))
        tables.update(staged or {})
        self._append_manifest(str(batch_id), tables)
        return True

    def _append_manifest(self, batch_id: str, tables: dict[str, str]) -> None:
        seq = len(self._manifests())
        row = self.spark.createDataFrame([(seq, batch_id, tables)], MANIFEST_SCHEMA)
        row.coalesce(1).write.mode("append").json(self.manifest_path)


def _safe(batch_id) -> str:
    """A batch id as a folder-name part."""
    return "".join(ch if ch.isalnum() or ch in "-_." else "_" for ch in str(batch_id))
