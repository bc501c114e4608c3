"""Warehouse ingestion: full loads from CSV files and upserts from change events."""
