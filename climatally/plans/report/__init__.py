"""The chart series and key figures of the public report."""
