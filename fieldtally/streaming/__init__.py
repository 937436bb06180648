"""Streaming jobs that incrementally update stored results as input files arrive.

Late contacts are always counted, so state cannot be evicted with a watermark. Per-voter state is
still bounded and is held in Spark's state store. Per-contact state grows with the log, so it is
stored in date-partitioned Parquet tables, and each batch reads only the partitions it needs.
Writes are keyed by batch ID, so replaying a batch after a restart is idempotent.
"""
