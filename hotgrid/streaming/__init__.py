"""Structured Streaming ingest, streaming cell tables, de-duplication, windowed
counts and incremental hot-spot lists, each exactly once across restarts."""
