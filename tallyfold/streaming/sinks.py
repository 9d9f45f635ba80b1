"""Idempotent micro-batch sinks and stream runners.

Each micro-batch writes its result to ``<sink>/batch_id=<id>`` with overwrite,
so a batch replayed after a failure or restart replaces its own output
instead of adding to it.  Readers merge the batch folders.
"""

from __future__ import annotations

import time
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def batch_writer(sink: str, per_batch: Callable[[DataFrame, int], DataFrame], partition_by: str | None = None,
                 success_marker: bool = True):
    """A foreachBatch function writing ``per_batch(batch, id)`` into the batch's own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        writer = per_batch(batch, batch_id).write.mode("overwrite")
        if not success_marker:  # the checkpoint tells which batches are complete
            writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(f"{sink}/batch_id={batch_id}")
    return write


#: For state on the executors' disks, of which a checkpoint writes only what a batch changed.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

#: For many small batches: each lists the log of files taken so far, which by default keeps all entries of the last ten
#: minutes.  Those that a restart needs stay in any case.
SMALL_BATCH_SETTINGS = {"spark.sql.streaming.fileSource.log.cleanupDelay": "0"}

#: On a local disk the usual way to write a checkpoint file starts about ten processes, mostly to look for links.
LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass":
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
}


def _is_local(spark: SparkSession, path: str) -> bool:
    store = spark._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    return store.getUri().getScheme() == "file"


def run_to_end(stream: DataFrame, sink: str, checkpoint: str,
               per_batch: Callable[[DataFrame, int], DataFrame], output_mode: str = "append",
               stop_after_batches: int | None = None, partition_by: str | None = None,
               disk_state: bool = False, small_batches: bool = False) -> None:
    """Run a stream over all available input, writing each batch idempotently.

    With ``stop_after_batches`` the query is stopped once that many batches
    have completed (a planned stop); starting again with the same checkpoint
    resumes from the first unfinished batch.  ``disk_state`` keeps the stream's
    state on the executors' disks, for state that grows with the input.
    ``small_batches`` lowers the fixed cost of a batch, for streams of many.
    """
    spark = stream.sparkSession
    settings = dict(STATE_SETTINGS) if disk_state else {}
    if small_batches:
        settings |= SMALL_BATCH_SETTINGS | (LOCAL_CHECKPOINT_SETTINGS if _is_local(spark, checkpoint) else {})
    before = {name: spark.conf.get(name, None) for name in settings}
    writer = batch_writer(sink, per_batch, partition_by, success_marker=not small_batches)
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        query = (stream.writeStream.outputMode(output_mode).foreachBatch(writer)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        _follow(query, stop_after_batches)
    finally:
        # Not before the end, as a stream opens its source's log only some time after its start.
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _follow(query: StreamingQuery, stop_after_batches: int | None) -> None:
    """Wait for a stream's end, or stop it after so many batches; raises if it failed."""
    try:
        if stop_after_batches is None:
            query.awaitTermination()
        else:
            while query.isActive:
                done = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
                if len(done) >= stop_after_batches:
                    break
                time.sleep(0.05)
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def read_batches(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """All batch outputs of a sink with their ``batch_id``; empty when nothing was written."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(sink)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise


def merge_counts(batches: DataFrame, keys: list[str], value: str = "count") -> DataFrame:
    """Sum per-batch partial counts into one row per key."""
    return batches.groupBy(*keys).agg(F.sum(value).cast("long").alias(value))


def latest_rows(batches: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest batch for each key (for update-mode outputs)."""
    last = batches.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return batches.join(last, keys + ["batch_id"]).drop("batch_id")
