"""The exact alert stage on files that come in any order, late or never."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from burstwatch import jobs
from burstwatch.sources.tables import read_table
from burstwatch.streaming import jobs as streams
from tests.helpers import bag

FIXED = ["service", "window_start", "errorCount", "threshold"]


def _offsets(spark, *rows):
    return spark.createDataFrame(list(rows), "topic_partition int, partition_offset long")


def test_files_in_mixed_order_give_the_alerts_of_one_run(spark, sf0001, scratch):
    records = read_table(spark, sf0001, "error_log_records")
    cuts = [0, *(records.selectExpr("percentile(seq, array(0.25, 0.5, 0.75)) p").first().p), float("inf")]
    path, name = f"{scratch}/error_log_records.parquet", os.path.basename(scratch)
    counts = []
    for part in (2, 0, 3, 1):
        records.where((F.col("seq") >= cuts[part]) & (F.col("seq") < cuts[part + 1])).coalesce(1).write.mode("append").parquet(path)
        found = jobs.error_alerting_job(spark, scratch, run=name).select(*FIXED)
        counts.append(found.count())
    whole = jobs.error_alerting_job(spark, sf0001).select(*FIXED)
    assert bag(found.collect()) == bag(whole.collect())
    assert counts == sorted(counts) and counts[0] == 0  # the third quarter alone waits for the first two


def test_small_batches_give_the_alerts_of_one_run(spark, sf0001, scratch):
    records = read_table(spark, sf0001, "error_log_records")
    records.repartition(5).write.parquet(f"{scratch}/error_log_records.parquet")
    small = jobs.error_alerting_job(spark, scratch, max_bytes=1).select(*FIXED)
    assert bag(small.collect()) == bag(jobs.error_alerting_job(spark, sf0001).select(*FIXED).collect())


def _alerts(spark, scratch):
    return sorted(row.errorCount for row in streams.read_alerts(spark, f"{scratch}/alerts").collect())
