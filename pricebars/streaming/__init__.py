"""Structured Streaming jobs: trade bars, feed ingest and revision upserts.

Each stream reads files as they land in a folder, keeps its progress in a
checkpoint folder, and writes every micro-batch with ``foreachBatch`` so
that a batch run again after a restart leaves its outputs as they were.
"""
