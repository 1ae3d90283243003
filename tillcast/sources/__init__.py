"""Data sources and sinks: Parquet, versioned tables, CSV files, message topics and databases."""
