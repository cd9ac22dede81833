"""Structured Streaming versions of the ingestion jobs.

Each stream reads landed responses as files arrive, processes every
micro-batch with ``foreachBatch``, and keeps its results in snapshot tables
(``sources.targets``).  Every micro-batch is idempotent -- appends are
anti-joined on their key and replacements choose by a total order -- so a
batch replayed after a failure or restart changes nothing, and Spark's
checkpoint (under the shared checkpoint folder) records which files were
consumed.
"""
