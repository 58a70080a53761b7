"""Data maintenance pipelines: extracts, ingestion, merges, audits and backfills."""
