"""I/O for input tables, CSV files, JSON feeds, download pages and persisted tables."""
