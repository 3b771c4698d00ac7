"""Data sources and sinks: review exports, Parquet tables and versioned outputs."""
