"""Storage utilities: Parquet and CSV sinks, versioned tables and shared scratch space."""
