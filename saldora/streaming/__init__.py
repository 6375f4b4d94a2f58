"""Structured Streaming jobs that update tables as postings, feed files and log events arrive.

A ledger must always include back-dated rows, so no job uses a watermark. Per-account totals are stored in the
published tables themselves; only the two monitors use Spark's state store. Spark can replay the last micro-batch
after a restart, so every job is idempotent.
"""
