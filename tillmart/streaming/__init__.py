"""Incremental table updates from streams of records, including duplicates and late corrections.

Deduplicated records are held in Spark's state store by a built-in aggregation in update mode, so a
micro-batch reads and writes only the keys it contains. A correction can arrive months late and must
still replace that day's record, so there is no watermark and the state is kept in RocksDB, where it
can exceed available memory. All writes are idempotent, so batches can be safely replayed.
"""
