"""Structured Streaming ingest of monthly trip files as they land."""

from fareway.streaming.ingest import stream_trip_files_to_fact

__all__ = ["stream_trip_files_to_fact"]
