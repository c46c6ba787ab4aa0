"""Structured Streaming jobs built from the batch operators.

Every stream reads a log from its first offset, keeps its state under a
checkpoint, and writes either appended rows (file sink) or, for keyed
tables, a changelog: each micro-batch's changed rows under ``batch_id=N``.
A retried batch overwrites its own folder, so changelogs are idempotent and
the current table is the latest row per key over the finished batches.
"""
