"""Structured Streaming jobs: continuous ingest, profiles, popularity and
serving, each restartable from its checkpoint."""
