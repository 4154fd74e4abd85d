"""Ingestion of delivered files into the detail layer: parse, validate, then upsert or overwrite."""
