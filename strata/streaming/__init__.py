"""Streaming jobs: file-arrival ingest, quarantine split, running summaries."""
