"""Continuous jobs on Structured Streaming.

Every job reads its source as a stream with a declared schema, keeps its progress in a
checkpoint folder, and writes through ``foreachBatch`` into sinks that are idempotent per batch
id, so a restart that replays a batch leaves the outputs unchanged. ``trigger`` defaults to a
3-second processing-time trigger; ``once=True`` processes what is available and stops
(for backfills and tests).
"""
