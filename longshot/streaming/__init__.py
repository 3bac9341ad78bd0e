"""Structured Streaming jobs.

Each job monitors a table in the source folder for new Parquet files and stores its output tables
and checkpoint under `target`. When restarted with the same target, it resumes from the checkpoint.
Corrections can arrive years late and must still be applied, so no job uses a watermark; on a
cluster, use the RocksDB state store.
"""
