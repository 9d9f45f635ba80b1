"""Stream sources over folders, files, sockets and brokers, and replay of recorded tables.

Sources of live records share the columns of MESSAGE_SCHEMA, so the same
counting code follows any of them.  A recorded table is streamed from its own
files; only where a job needs several batches, or one for each landed file, is
it first rewritten for that.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("shard", T.IntegerType()),
    T.StructField("sender_id", T.LongType()),
    T.StructField("value", T.BinaryType()),
])

POST_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("author_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("reply_to_id", T.LongType()),
    T.StructField("text", T.StringType()),
])

LANDED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def stage_replay(df: DataFrame, path: str, batches: int = 8, rows_per_file: int = 1_000_000) -> int:
    """Write a table's rows as consecutive batches in arrival order; returns the number of files in each batch.

    Arrival order is that of the table's files and the rows within them.
    Batches are written one after the other, since a file stream takes files by
    their time, but each as several files at once where it is large.
    """
    arrival = ["_metadata.file_path", "_metadata.row_index"]
    files = (df.select("_metadata.file_path").groupBy("file_path").agg(F.count(F.lit(1)).alias("n"))
             .orderBy("file_path").collect())
    before, rows = {}, 0
    for file in files:
        before[file["file_path"]] = rows
        rows += file["n"]
    starts = df.sparkSession.createDataFrame(list(before.items()), "path string, before long")
    placed = (df.select("*", F.col(arrival[0]).alias("_path"), F.col(arrival[1]).alias("_row"))
              .join(F.broadcast(starts), F.col("_path") == F.col("path")))
    size = max(1, -(-rows // batches))
    in_batch = -(-size // rows_per_file)
    batch = F.floor((F.col("before") + F.col("_row")) / size)
    for i in range(-(-rows // size)):
        placed.where(batch == i).select(*df.columns).repartition(in_batch).write.mode("append").parquet(path)
    return in_batch


def stage_landed_files(lines: DataFrame, path: str) -> None:
    """Write each landed file's lines as a file of its own in a watched folder, all in one job.

    A file stream takes files by their time.  They are written in parallel, so
    afterwards they get times in landing order, where the store can set them.
    """
    spark = lines.sparkSession
    landing = F.concat_ws("-", F.date_format("landed_at", "yyyyMMddHHmmssSSSSSS"), F.hex(F.xxhash64("file_name", "landed_at")))
    (lines.withColumn("landing", landing).repartitionByRange("landing").sortWithinPartitions("landing", "line_no")
     .write.partitionBy("landing").parquet(path))
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/landing=*/*.parquet")
    store = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    first = int(time.time() * 1000)
    # The listing is sorted by path, which begins with the landing time.
    for place, file in enumerate(store.globStatus(pattern)):
        store.setTimes(file.getPath(), first + place, -1)


def stage_shards(records: DataFrame, path: str) -> None:
    """Write records as one folder for each shard, as a broker keeps them, all in one job."""
    records.write.partitionBy("shard").parquet(path)


#: New input that a micro-batch takes at most, about what a thousand executors read in one wave of tasks.
BATCH_BYTES = 256 << 30


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder.

    A micro-batch takes ``BATCH_BYTES`` of new files, so that it fills a
    cluster, or ``files_per_batch`` files where a job needs them apart.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).option("recursiveFileLookup", "true").parquet(path)


def _as_records(frame: DataFrame, record_id: Column, ts: str, topic: Column, shard: Column, value: str) -> DataFrame:
    return frame.select(record_id.alias("msg_id"), F.col(ts).alias("ts"), topic.alias("topic"), shard.cast("int").alias("shard"),
                        F.lit(None).cast("long").alias("sender_id"), F.col(value).cast("binary").alias("value"))


def text_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Lines of text files newly placed in a folder, as records of the time their file landed; the file is the topic."""
    lines = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("landed_at"))
    # Lines of a text file carry no number, so a record's id is drawn anew whenever its file is read.
    return _as_records(lines, F.xxhash64(F.uuid()), "landed_at", F.col("file"), F.lit(0), "value")


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket at the time they arrive, for interactive use; it offers no replay or recovery."""
    lines = spark.readStream.format("socket").option("host", host).option("port", port).option("includeTimestamp", True).load()
    return _as_records(lines, F.xxhash64(F.uuid()), "timestamp", F.lit("socket"), F.lit(0), "value")


def broker_records(raw: DataFrame) -> DataFrame:
    """Rows of the Kafka connector as records; their id is a hash of topic, partition and offset."""
    return _as_records(raw, F.xxhash64("topic", "partition", "offset"), "timestamp", F.col("topic"), F.col("partition"), "value")


def kafka_stream(spark: SparkSession, servers: str, topics: str, pattern: bool = False) -> DataFrame:
    """Broker records; needs the Kafka connector on the classpath."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    return broker_records(reader.option("subscribePattern" if pattern else "subscribe", topics).load())
