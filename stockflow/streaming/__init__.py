"""Structured Streaming versions of the warehouse jobs that keep stored tables up to date."""
