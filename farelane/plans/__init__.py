"""Batch jobs for ingestion, staging, reports, backfills, maintenance and the player tables."""
