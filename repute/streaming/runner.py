"""Running a file stream through a merge function, with progress checkpoints.

Every stream here has the same shape: a file source over a landing folder
(``readStream``), a ``foreachBatch`` sink that merges the micro-batch into a
``TableStore`` and publishes the new table versions under the key
``<job>:<micro-batch id>``, and a checkpoint folder that records which files
each micro-batch read.  After a stop, a restart on the same checkpoint
resumes at the first micro-batch not yet committed; a micro-batch that was
published but not committed is replayed with the same id and the same files,
and its publish is a no-op.  So every landed file is applied exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..sources.store import TableStore
from ..sources.tables import table_path

AVAILABLE_NOW = "available_now"


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def landing_stream(spark: SparkSession, landing: str, schema: StructType,
                   files_per_batch: int | None = None, pattern: str | None = None,
                   recursive: bool = False) -> DataFrame:
    """Parquet files of a landing folder, read as they arrive, in micro-batches.

    With ``recursive`` files in sub-folders count too (one folder per
    arrival, as a Spark writer lands them).
    """
    reader = spark.readStream.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(landing)


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """The files of one table of a folder as a stream.

    A table is a folder ``<name>.parquet/`` of part files, or a single file
    ``<name>.parquet``; a file source needs a folder, so in the second case the
    table folder is watched for that one name.
    """
    path = table_path(data_dir, name)
    if is_directory(spark, path):
        return landing_stream(spark, path, schema, files_per_batch)
    return landing_stream(spark, data_dir, schema, files_per_batch, pattern=f"{name}.parquet")


def run_stream(stream: DataFrame, store: TableStore, job: str,
               merge: Callable[[TableStore, DataFrame, str], None], checkpoint: str,
               trigger: str = AVAILABLE_NOW, output_mode: str = "append") -> StreamingQuery:
    """Start ``stream`` into ``merge(store, batch, key)``; wait when catching up.

    ``trigger`` is ``available_now`` (process what has landed, then stop: the
    hourly worker's call) or a processing-time interval such as ``1 hour``.
    A stream that aggregates runs in ``update`` mode: each micro-batch then
    carries the keys whose aggregate changed.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        key = f"{job}:{batch_id}"
        if not store.has_batch(key):
            merge(store, batch, key)

    writer = (stream.writeStream.foreachBatch(handle).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).queryName(job))
    if trigger == AVAILABLE_NOW:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=trigger).start()
