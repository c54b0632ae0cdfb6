"""Continuous and incremental ingestion of landed rating lines."""
