"""Sinks for tables, document indexes and bulk indexing."""
