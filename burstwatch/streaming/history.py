"""Routed logs of finished days in few large files instead of many small ones.

Continuous routing leaves files for every micro-batch.  A merge copies the small
files of finished days into large ones and notes which files it has copied.
The routed table itself stays as it is, so readers that follow it as a stream
neither miss nor repeat a log.  Readers of the history take the large files, and
from the routed table only what no merge has covered.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from burstwatch.streaming import sinks

DIVIDED_BY = ("topic", "record_date")
_PLACE = re.compile(r"/topic=([^/]*)/record_date=([^/]*)/[^/]*$")


def _files(spark: SparkSession, routed: str, schema: StructType) -> dict[str, tuple[str, str]]:
    """The committed files of a routed table with their topic and date."""
    if not sinks.exists(spark, routed):
        return {}
    files = spark.read.schema(schema).parquet(routed).inputFiles()
    return {file: tuple(map(unquote, found.groups())) for file in files if (found := _PLACE.search(file))}


def _covered(spark: SparkSession, merged: str) -> set[str]:
    """The files whose logs are in a finished merge."""
    done = sinks.published_batches(spark, f"{merged}/logs")
    folders = [sinks.batch_path(f"{merged}/covered", merge) for merge in done]
    return {row.file for row in spark.read.schema("file string").parquet(*folders).collect()} if folders else set()


def merge_finished_days(spark: SparkSession, routed: str, merged: str, schema: StructType, topics: list[str]) -> int:
    """Copy the files of finished days that no merge has covered yet; returns their number.

    `routed` is divided by topic and by `record_date`.  A date is finished when a
    later one has logs.  A merge that stopped halfway is taken up again with the same files.
    """
    places = {file: place for file, place in _files(spark, routed, schema).items() if place[0] in topics}
    covered = _covered(spark, merged)
    latest = max((date for _, date in places.values()), default="")
    files = sorted(file for file, (_, date) in places.items() if date < latest and file not in covered)
    if not files:
        return 0
    merge = len(sinks.published_batches(spark, f"{merged}/logs"))
    sinks.publish_batch(spark.createDataFrame([(file,) for file in files], "file string").coalesce(1), f"{merged}/covered", merge)
    files = [row.file for row in spark.read.schema("file string").parquet(sinks.batch_path(f"{merged}/covered", merge)).collect()]
    logs = spark.read.schema(schema).option("basePath", routed).parquet(*files)
    # Spark sizes the files: it joins small partitions and splits those of busy days.
    sinks.publish_batch(logs.hint("rebalance", *DIVIDED_BY), f"{merged}/logs", merge, DIVIDED_BY)
    return len(files)


def read_history(spark: SparkSession, routed: str, merged: str, schema: StructType) -> DataFrame:
    """Every log of a routed table once, from merged files where there are any."""
    covered = _covered(spark, merged)
    rest = [file for file in _files(spark, routed, schema) if file not in covered]
    logs = spark.createDataFrame([], schema)
    if rest:
        logs = spark.read.schema(schema).option("basePath", routed).parquet(*rest)
    merges = [sinks.batch_path(f"{merged}/logs", merge) for merge in sinks.published_batches(spark, f"{merged}/logs")]
    if merges:
        large = spark.read.schema(schema).option("basePath", f"{merged}/logs").parquet(*merges)
        logs = logs.unionByName(large.select(*schema.names))
    return logs
