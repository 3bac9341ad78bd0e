"""Data quality and team name reconciliation jobs for the raw and clean tables."""
