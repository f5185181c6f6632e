"""The client register: ingestion, deduplication and client value."""
