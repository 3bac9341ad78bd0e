"""Fitted models of underdog games. Spark partitions the work, and tasks use NumPy on Arrow batches."""
