"""Longshot: Spark-based analysis of upsets in seeded knockout tournaments."""

__version__ = "0.1.0"
