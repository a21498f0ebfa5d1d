"""Storage layer: Parquet tables, append-only logs and the warehouse layout."""
