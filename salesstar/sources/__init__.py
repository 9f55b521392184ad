"""Source tables: declared schemas, readers, de-duplication and CSV files."""
