"""Structured Streaming versions of the loads and of page extraction.

Each stream reads a landing folder of Parquet files, runs the batch job on
every micro-batch through ``foreachBatch``, and keeps its progress in a
checkpoint location, so a restart resumes where it stopped. The batch jobs
are insert-only against the current table, which makes a replayed
micro-batch harmless.
"""
