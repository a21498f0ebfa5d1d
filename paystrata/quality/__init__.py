"""Declarative data quality checks and diagnostic reports."""
