"""Declared schemas, validated ingest of the raw tables, quarantine and sinks."""
