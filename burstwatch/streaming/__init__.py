"""Checkpointed Structured Streaming jobs of the application."""
