"""Batch jobs.

Each job takes a SparkSession and `source`, the folder of its input tables, and returns a DataFrame. Jobs
that write output also take `target`, which defaults to a new folder under `spark.checkpoint.dir`.
The `.sql` files alongside the jobs define their results in plain SQL; see `longshot.definitions`.
"""
