"""Structured Streaming jobs that incrementally update hand-offs, the ledger and running totals.

Each job reads new files from a landing directory. If none is given, it replays the stored table, which backfills a
new deployment through the same code path. A job processes the available data and stops, unless ``poll_seconds`` keeps
it running. When restarted with the same ``output_dir``, it resumes without losing or duplicating rows.

No job sets a watermark, because late orders, logs and invoice lines must never be dropped.
"""
