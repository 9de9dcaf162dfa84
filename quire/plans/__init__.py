"""Batch jobs of the lake: ingestion, curation, features, analytics and audits."""
