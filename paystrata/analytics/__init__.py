"""Reports, approximate aggregates and ML models built on the warehouse."""
