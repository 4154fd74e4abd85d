"""Structured Streaming jobs that incrementally update stored tables.

A ledger must never drop late-arriving rows, so no job uses a watermark. The jobs also avoid Spark's
state store, which would grow without bound in the absence of one. Instead, each micro-batch is merged
into stored tables. Only changed rows are written, and writes are idempotent so that replays are safe.
"""
