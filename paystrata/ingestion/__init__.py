"""Exactly-once ingestion from the sources into the landing tables, with row count reconciliation."""
