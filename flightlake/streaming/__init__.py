"""Structured Streaming ingestion and continuously maintained aggregates."""
