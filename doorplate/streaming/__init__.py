"""Structured Streaming jobs for geocoding, record linkage and label ingestion."""
