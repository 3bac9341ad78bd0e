"""Jobs that ingest landed API responses and delivered files into raw tables."""
