"""Streaming and incremental maintenance of the event log and transaction aggregates."""
