"""Structured Streaming jobs: ingest, arrival counts, cohort and rule upkeep."""
