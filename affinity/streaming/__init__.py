"""Structured Streaming jobs over the rating log, raw files, text and the change feed.

Every job keeps its progress in a checkpoint folder, so a restart resumes
where it stopped.  Per-key state (events seen, word totals) lives in Spark's
state store; results are merged into stored tables from ``foreachBatch``,
one version per micro-batch, so a replayed batch rewrites exactly its own
version and nothing is counted twice.
"""
