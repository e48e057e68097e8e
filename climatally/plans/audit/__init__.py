"""Data quality checks for inputs before a build and for output tables before publication."""
