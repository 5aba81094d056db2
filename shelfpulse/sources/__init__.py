"""Readers and writers for Parquet directories, versioned tables, CDC topics and databases."""
