"""Ingestion of CSV feeds into the detail layer: reading, type casting, validation, overwrites and upserts."""
