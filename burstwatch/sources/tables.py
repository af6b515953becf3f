"""Batch and streaming readers of the log tables.

A topic is stored as a parquet table whose rows carry the transport
envelope (`seq`, `topic_partition`, `partition_offset`, `record_ts`,
`record_key`) and then either a `payload` (wire records) or typed log
columns.  Batch jobs read the whole table; streaming jobs read the same
folder incrementally, with one checkpoint per consumer, so a stopped job
resumes after the last record it committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    """Path of table `name` stored as `<folder>/<name>.parquet`."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder as a batch DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def read_topic_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    name: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Read a topic folder as a stream, from its earliest file.

    With `name`, the table `<name>.parquet` in the folder is read, a single
    file or a folder of part files.  The file
    source remembers in the query's checkpoint which files it has read: a
    restart continues with the files that arrived since, and the first run
    starts at the earliest file.  A per-trigger limit, in files or in bytes
    (one of the two), bounds the size of a micro-batch, which bounds every
    stateful group.
    """
    if max_files_per_trigger is not None and max_bytes_per_trigger is not None:
        raise ValueError("set max_files_per_trigger or max_bytes_per_trigger, not both")
    reader = spark.readStream.schema(schema).format("parquet")
    if name is not None:
        path = table_path(folder, name)
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        store = place.getFileSystem(spark._jsc.hadoopConfiguration())
        # A stream takes a single file only as a pattern.
        folder = path if store.exists(place) and store.getFileStatus(place).isDirectory() else f"{path[:-1]}[t]"
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", str(int(max_bytes_per_trigger)))
    return reader.load(folder)
