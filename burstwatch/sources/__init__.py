"""Readers of log tables and topic streams, and the Kafka column mapping."""

from burstwatch.sources.kafka import kafka_records, kafka_sink_columns, kafka_topic_stream
from burstwatch.sources.tables import read_table, read_topic_stream

__all__ = ["read_table", "read_topic_stream", "kafka_records", "kafka_sink_columns", "kafka_topic_stream"]
