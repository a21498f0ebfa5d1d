"""An incremental payments warehouse on Spark: landing, staging, SCD history, star schema, marts and quality checks."""

__version__ = "0.1.0"
