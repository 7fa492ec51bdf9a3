"""Incremental maintenance of the monthly tables from streamed raw records."""
