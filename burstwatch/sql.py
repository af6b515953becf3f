"""DuckDB SQL stating what the deterministic jobs of `jobs` return.

Each constant is written over the tables registered as views under their
own names and is used to check the Spark jobs.  Window starts use epoch
arithmetic, so they match Spark's epoch-aligned tumbling windows.
"""

# Errors that the alert stage counts, with their 60-second window.
_COUNTED_ERRORS = """
    SELECT seq, topic_partition, service, record_ts,
           to_timestamp(floor(epoch_ms(record_ts) / 60000) * 60) AS window_start,
           to_timestamp(floor(epoch_ms(record_ts) / 60000) * 60 + 60) AS window_end
    FROM app_logs
    WHERE level = 'ERROR' AND service IS NOT NULL
"""

VALID_LOGS = "SELECT * FROM app_logs WHERE level IS NOT NULL"

ROUTE_BY_LEVEL = """
SELECT *, CASE level WHEN 'INFO' THEN 'info-logs' WHEN 'WARN' THEN 'warn-logs' WHEN 'ERROR' THEN 'error-logs' END AS topic
FROM app_logs
WHERE level IN ('INFO', 'WARN', 'ERROR')
"""

INFO_LOGS = "SELECT * FROM app_logs WHERE level = 'INFO'"
WARN_LOGS = "SELECT * FROM app_logs WHERE level = 'WARN'"
ERROR_LOGS = "SELECT * FROM app_logs WHERE level = 'ERROR'"

ERRORS_PER_SERVICE = """
SELECT service, count(*) AS errorCount
FROM app_logs
WHERE level = 'ERROR' AND service IS NOT NULL
GROUP BY service
"""

TUMBLING_WINDOW = """
SELECT seq, record_ts,
       to_timestamp(floor(epoch_ms(record_ts) / 60000) * 60) AS window_start,
       to_timestamp(floor(epoch_ms(record_ts) / 60000) * 60 + 60) AS window_end
FROM app_logs
"""

ERROR_WINDOW_COUNTS = f"""
SELECT service, window_start, window_end, count(*) AS errorCount
FROM ({_COUNTED_ERRORS}) e
GROUP BY service, window_start, window_end
"""

BREACHED_WINDOWS = f"""
SELECT service, window_start, window_end, count(*) AS errorCount
FROM ({_COUNTED_ERRORS}) e
GROUP BY service, window_start, window_end
HAVING count(*) >= 3
"""

BREACH_LINES = f"""
SELECT service, window_start, errorCount,
       printf('ALERT: service ''%s'' exceeded 3 errors in 60s window (count: %d)', service, errorCount) AS line
FROM ({BREACHED_WINDOWS}) b
"""

RUNNING_WINDOW_COUNTS = f"""
SELECT seq, service, window_start, window_end,
       row_number() OVER (PARTITION BY service, window_start ORDER BY seq) AS errorCount
FROM ({_COUNTED_ERRORS}) e
"""

_PARTITION_CLOCK = f"""
SELECT *, max(record_ts) OVER (PARTITION BY topic_partition ORDER BY seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
FROM ({_COUNTED_ERRORS}) e
"""

KEPT_BY_PARTITION_CLOCK = f"""
SELECT seq, topic_partition, service, record_ts, window_start, window_end
FROM ({_PARTITION_CLOCK}) c
WHERE clock IS NULL OR window_end > clock
"""

DROPPED_BY_PARTITION_CLOCK = f"""
SELECT seq, topic_partition, service, record_ts, window_start, window_end, clock
FROM ({_PARTITION_CLOCK}) c
WHERE window_end <= clock
"""

FINAL_ALERTS_SERVICE_CLOCK = f"""
SELECT service, window_start, window_end, count(*) AS errorCount, 3 AS threshold, '60s' AS windowSizeSeconds
FROM (
    SELECT *, max(record_ts) OVER (PARTITION BY topic_partition, service ORDER BY seq
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM ({_COUNTED_ERRORS}) e
) c
WHERE clock IS NULL OR window_end > clock
GROUP BY service, window_start, window_end
HAVING count(*) >= 3
"""

FINAL_ALERTS_PARTITION_CLOCK = f"""
SELECT service, window_start, window_end, count(*) AS errorCount, 3 AS threshold, '60s' AS windowSizeSeconds
FROM ({_PARTITION_CLOCK}) c
WHERE clock IS NULL OR window_end > clock
GROUP BY service, window_start, window_end
HAVING count(*) >= 3
"""

LATE_DROP_SUMMARY = f"""
SELECT service, topic_partition, count(*) AS dropped, max(epoch_ms(clock) - epoch_ms(record_ts)) AS max_lag_ms
FROM ({_PARTITION_CLOCK}) c
WHERE window_end <= clock
GROUP BY service, topic_partition
"""

SERVICE_ERROR_RATES = """
SELECT service, hour_start, count(*) AS logs,
       CAST(sum(CASE WHEN level = 'ERROR' THEN 1 ELSE 0 END) AS BIGINT) AS errors,
       sum(CASE WHEN level = 'ERROR' THEN 1 ELSE 0 END) / count(*) AS error_share
FROM (
    SELECT service, level, to_timestamp(floor(epoch_ms(record_ts) / 3600000) * 3600) AS hour_start
    FROM app_logs
    WHERE service IS NOT NULL
) h
GROUP BY service, hour_start
"""

REDELIVERY_SUMMARY = """
SELECT topic, CAST(sum(n) AS BIGINT) AS records, count(*) AS distinct_records, CAST(sum(n - 1) AS BIGINT) AS redelivered
FROM (
    SELECT topic, topic_partition, record_key, record_ts, payload, count(*) AS n
    FROM (
        SELECT 'raw-logs' AS topic, topic_partition, record_key, record_ts, payload FROM raw_log_records
        UNION ALL
        SELECT 'error-logs', topic_partition, record_key, record_ts, payload FROM error_log_records
        UNION ALL
        SELECT 'alerts', topic_partition, record_key, record_ts, payload FROM alert_records
    ) r
    GROUP BY topic, topic_partition, record_key, record_ts, payload
) c
GROUP BY topic
"""

ERROR_PATTERNS = """
SELECT service,
       regexp_replace(rtrim(regexp_extract(message, '^[^\\r\\n]*'), ' '), '[0-9]+', '#', 'g') AS pattern,
       count(*) AS errorCount, min(record_ts) AS first_seen, max(record_ts) AS last_seen
FROM app_logs
WHERE level = 'ERROR' AND service IS NOT NULL
GROUP BY ALL
"""

SILENCES = """
WITH times AS (SELECT DISTINCT service, record_ts FROM app_logs WHERE service IS NOT NULL),
gaps AS (
    SELECT service, record_ts AS gap_end, lag(record_ts) OVER (PARTITION BY service ORDER BY record_ts) AS gap_start
    FROM times
),
longest AS (
    SELECT * FROM gaps WHERE gap_start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY service ORDER BY gap_end - gap_start DESC, gap_start) = 1
)
SELECT service, last_seen, (epoch_us((SELECT max(record_ts) FROM app_logs)) - epoch_us(last_seen)) / 1e6 AS silentSeconds,
       gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gapSeconds
FROM (SELECT service, max(record_ts) AS last_seen FROM times GROUP BY service) s LEFT JOIN longest USING (service)
"""

THRESHOLD_OUTCOMES = f"""
WITH counts AS (SELECT service, window_start, count(*) AS n FROM ({KEPT_BY_PARTITION_CLOCK}) k GROUP BY ALL),
thresholds AS (SELECT service, unnest(range(1, max(n) + 1)) AS threshold FROM counts GROUP BY service)
SELECT service, threshold, count(*) AS breachedWindows, CAST(sum(n - threshold + 1) AS BIGINT) AS alerts
FROM thresholds JOIN counts USING (service)
WHERE n >= threshold
GROUP BY service, threshold
"""

INCIDENTS = """
WITH typed AS (
    SELECT seq, topic_partition, record_ts, json_extract_string(TRY_CAST(decode(payload) AS JSON), '$.service') AS service,
           to_timestamp(floor(epoch_ms(record_ts) / 60000) * 60) AS window_start
    FROM error_log_records
),
clocked AS (
    SELECT *, max(record_ts) OVER (PARTITION BY topic_partition ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM typed WHERE service IS NOT NULL
),
alerted AS (
    SELECT service, window_start, count(*) AS n
    FROM clocked WHERE clock IS NULL OR window_start + INTERVAL 60 SECOND > clock
    GROUP BY ALL HAVING count(*) >= 3
),
numbered AS (
    SELECT *, epoch_ms(window_start) // 60000 - row_number() OVER (PARTITION BY service ORDER BY window_start) AS incident FROM alerted
)
SELECT service, min(window_start) AS incident_start, max(window_start) + INTERVAL 60 SECOND AS incident_end,
       count(*) AS windows, CAST(sum(n) AS BIGINT) AS errorCount, max(n) AS peakCount
FROM numbered
GROUP BY service, incident
"""

NAMED_SERVICES = """
WITH said AS (
    SELECT service, record_ts, unnest(list_distinct(regexp_extract_all(message, '[A-Za-z0-9_-]+'))) AS named_service
    FROM app_logs
    WHERE level = 'ERROR' AND service IS NOT NULL
)
SELECT service, named_service, count(*) AS errorCount, min(record_ts) AS first_seen, max(record_ts) AS last_seen
FROM said
WHERE named_service != service AND named_service IN (SELECT service FROM app_logs WHERE service IS NOT NULL)
GROUP BY service, named_service
"""

INCIDENT_LOGS = f"""
WITH numbered AS (
    SELECT service, window_start, window_end,
           epoch_ms(window_start) // 60000 - row_number() OVER (PARTITION BY service ORDER BY window_start) AS incident
    FROM ({FINAL_ALERTS_PARTITION_CLOCK}) a
),
incidents AS (
    SELECT service, min(window_start) AS incident_start, max(window_end) AS incident_end FROM numbered GROUP BY service, incident
)
SELECT i.service, incident_start, incident_end, seq, record_ts, level, message
FROM incidents i JOIN app_logs l
  ON l.service = i.service AND record_ts >= incident_start - INTERVAL 5 MINUTE AND record_ts < incident_end
"""

UTC_TIMELINE = """
WITH days AS (SELECT *, epoch_us(record_ts) // 86400000000 AS day FROM app_logs),
zones AS (
    SELECT service, day, 15 * CAST(floor(quantile_disc(epoch_us(event_time) - epoch_us(record_ts), 0.5) / 9e8 + 0.5) AS INTEGER) AS zoneMinutes
    FROM days
    WHERE service IS NOT NULL AND event_time IS NOT NULL
    GROUP BY service, day
)
SELECT seq, service, record_ts, zoneMinutes, event_time - to_minutes(zoneMinutes) AS created_ts
FROM days LEFT JOIN zones USING (service, day)
"""
