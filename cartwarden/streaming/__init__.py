"""Structured Streaming jobs.

Redelivered and late-arriving rows must be processed regardless of delay, so no job sets a watermark. State is
kept in RocksDB or in persisted tables, never on the executor heap.
"""
