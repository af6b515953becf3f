"""Alerts that reach a subscriber once, although batches are replaced and sent again."""

from __future__ import annotations

import os

from burstwatch import jobs
from burstwatch.sources.tables import read_table
from tests.helpers import bag

FIXED = ["service", "errorCount", "threshold", "windowSizeSeconds"]


def test_notifications_follow_finished_batches(spark, sf0001):
    got = jobs.log_alert_service(spark, sf0001)
    assert bag(got.select(*FIXED).collect()) == bag(jobs.log_alert_topology(spark, sf0001).select(*FIXED).collect())
