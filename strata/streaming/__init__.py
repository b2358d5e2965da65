"""Structured Streaming versions of the snapshot, sync and graph jobs.

Every job reads a version log as an unbounded file stream, keeps what it must
remember in Spark's state store (or in committed per-epoch partitions written from
``foreachBatch``), and resumes from its checkpoint after a stop.  Writes are keyed
by the micro-batch id, so a replayed micro-batch overwrites rather than duplicates.
The state store's partition count is fixed when a checkpoint is created; size
``spark.sql.shuffle.partitions`` for the final scale before the first run.
"""
