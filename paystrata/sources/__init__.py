"""Source readers for CSV files, a database, paginated JSON and Parquet exports."""
