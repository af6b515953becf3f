"""burstwatch: log routing and windowed error alerting on Apache Spark.

Application logs arrive as keyed wire records (JSON values with an envelope
of partition, offset and broker time).  The library decodes them, drops
level-less logs, routes each log to an info, warn or error destination,
counts errors per service in tumbling event-time windows with zero grace,
and raises an alert for every count that reaches a threshold.  The same
DataFrame operators serve historical tables and checkpointed Structured
Streaming jobs.
"""

from burstwatch import settings

__all__ = ["settings"]
