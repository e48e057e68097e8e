"""Ingest raw exports and manually maintained lists into typed tables."""
