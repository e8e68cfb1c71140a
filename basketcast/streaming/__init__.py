"""Structured Streaming versions of the ingest and refresh jobs."""
