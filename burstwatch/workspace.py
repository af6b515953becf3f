"""Intermediate tables in the folder that all machines of the cluster share.

A table written here cuts the lineage of a long job: if an executor is lost,
later steps read the files again instead of starting over.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    A session on one machine (`local[...]`) that names none gets a new
    temporary folder; on a cluster a missing setting is an error, because
    executors can't see each other's local folders.
    """
    context = spark.sparkContext
    folder = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="burstwatch-")
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A path that no other run uses, in the shared folder."""
    return f"{shared_folder(spark)}/burstwatch/{label}-{uuid.uuid4().hex}"


def read_output(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """What a job wrote to `path`; a job that had nothing to write gives no rows."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def save_table(frame: DataFrame, label: str) -> DataFrame:
    """Write `frame` to the shared folder and return it as a table read from there."""
    path = new_folder(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A `save_table` for one block of code: its tables are deleted when the block ends.

    What the block returns must be written by then, since it can't be read again.
    """
    made: list[str] = []

    def save(frame: DataFrame, label: str) -> DataFrame:
        path = new_folder(spark, label)
        made.append(path)
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    try:
        yield save
    finally:
        for path in made:
            place = spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
