"""Tests for climatally."""
