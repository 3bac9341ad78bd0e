"""I/O for table folders, raw API responses, delivered CSV files and the catalog."""
