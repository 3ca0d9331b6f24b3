"""Structured Streaming versions of the incremental jobs.

Inputs are read as file streams with their declared schemas; stateful
aggregation lives in Spark's checkpointed state store, and results are
upserted into keyed tables whose per-batch writes are idempotent, so a query
restarted from its checkpoint neither loses nor double-counts rows.
"""
