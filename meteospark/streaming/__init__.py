"""Structured Streaming jobs over landing folders.

Each job reads newly landed files as a stream, keeps its progress in a
checkpoint location, and applies every micro-batch with ``foreachBatch`` as an
idempotent keyed upsert committed in one snapshot. A batch replayed after a
restart therefore rewrites the same keys with the same values: nothing is lost
or applied twice.
"""
