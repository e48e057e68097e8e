"""Hierarchy and text processing for the agreement register."""
