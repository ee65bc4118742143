"""Operational rollups, place enrichment and traffic analytics for an API service, on PySpark."""
