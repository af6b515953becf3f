"""Batch jobs against the DuckDB statements of what they return."""

from __future__ import annotations

import duckdb
import pytest

from burstwatch import jobs, sql
from tests.helpers import bag

TABLES = ("app_logs", "raw_log_records", "error_log_records", "alert_records", "log_requests")

CASES = [
    (jobs.valid_logs, sql.VALID_LOGS),
    (jobs.route_by_level, sql.ROUTE_BY_LEVEL),
    (jobs.info_logs, sql.INFO_LOGS),
    (jobs.warn_logs, sql.WARN_LOGS),
    (jobs.error_logs, sql.ERROR_LOGS),
    (jobs.group_by_service, sql.ERRORS_PER_SERVICE),
    (jobs.tumbling_window, sql.TUMBLING_WINDOW),
    (jobs.error_window_counts, sql.ERROR_WINDOW_COUNTS),
    (jobs.threshold_filter, sql.BREACHED_WINDOWS),
    (jobs.breach_audit, sql.BREACH_LINES),
    (jobs.count_updates, sql.RUNNING_WINDOW_COUNTS),
    (jobs.drop_late, sql.KEPT_BY_PARTITION_CLOCK),
    (jobs.late_drop_audit, sql.DROPPED_BY_PARTITION_CLOCK),
    (jobs.alert_windows_strict_per_service, sql.FINAL_ALERTS_SERVICE_CLOCK),
    (jobs.resumable_counts, sql.ERROR_WINDOW_COUNTS),
    (jobs.alert_windows_final, sql.FINAL_ALERTS_PARTITION_CLOCK),
    (jobs.late_drop_summary, sql.LATE_DROP_SUMMARY),
    (jobs.service_error_rates, sql.SERVICE_ERROR_RATES),
    (jobs.redelivery_summary, sql.REDELIVERY_SUMMARY),
    (jobs.error_pattern_report, sql.ERROR_PATTERNS),
    (jobs.service_silence_report, sql.SILENCES),
    (jobs.threshold_backtest, sql.THRESHOLD_OUTCOMES),
    (jobs.alert_incident_job, sql.INCIDENTS),
    (jobs.error_blame_report, sql.NAMED_SERVICES),
    (jobs.incident_evidence_job, sql.INCIDENT_LOGS),
    (jobs.log_timeline_job, sql.UTC_TIMELINE),
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, folder, job, statement):
    path = request.getfixturevalue(folder)
    got = bag(job(spark, path).collect())
    want = bag(duck(path).execute(statement).fetchall())
    assert got == want
