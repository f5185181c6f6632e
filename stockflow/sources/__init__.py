"""Data sources and sinks: declared schemas, stored tables, scratch storage and streaming feeds."""
