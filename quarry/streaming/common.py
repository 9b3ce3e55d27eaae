"""Shared pieces of the streaming jobs.

Every job keeps its offsets and state in a checkpoint folder, so a stopped
job resumes where it left off; outputs are written so that replaying a
micro-batch after a failure overwrites, rather than duplicates, its rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep large keyed state (seen ids) in RocksDB unless the cluster chose a provider.

    De-duplication state holds every key ever seen; RocksDB keeps it on local
    disk with checkpointed snapshots instead of on the JVM heap.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    try:
        chosen = spark.sparkContext.getConf().contains(key)
    except Exception:
        return
    if not chosen:
        spark.conf.set(key, ROCKSDB_PROVIDER)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory, asked of the cluster's file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def table_stream(spark: SparkSession, folder: str, name: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table.

    With ``name``, the table is ``<folder>/<name>.parquet``: either one file
    (streamed from ``folder`` with a file-name filter) or a folder of part
    files.  Without it, every Parquet file in ``folder`` is streamed.  New
    files dropped into the streamed folder are picked up by later micro-batches.
    """
    if name and is_directory(spark, f"{folder.rstrip('/')}/{name}.parquet"):
        folder, name = f"{folder.rstrip('/')}/{name}.parquet", None
    pattern = f"{name}.parquet" if name else "*.parquet"
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_available(writer: DataStreamWriter) -> None:
    """Process everything available now, in one or more micro-batches, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def snapshot_writer(out: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink that publishes each micro-batch's rows: all results so far, or in update mode those that changed.

    Each batch goes to ``out/epoch=<batch_id>``, replacing that folder if the
    batch is replayed, so a restart never publishes a batch twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/epoch={batch_id}")

    return write


def latest_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The most recently published snapshot under ``out`` (reads only its folder)."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out)
    folders = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)
    last = max(int(f.getPath().getName().partition("=")[2]) for f in folders if f.getPath().getName().startswith("epoch="))
    return spark.read.parquet(f"{out}/epoch={last}")


def merged_changes(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The current row of every key, from all changes published under ``out``."""
    changes = spark.read.parquet(out)
    values = [c for c in changes.columns if c not in (*keys, "epoch")]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("_row"))
    return latest.select(*keys, "_row.*")
