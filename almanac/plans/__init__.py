"""Composite jobs: ingest the raw layer, rebuild the curated layer, publish, and the full load."""
