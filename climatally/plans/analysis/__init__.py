"""Breakdowns of the accounts by agreement, partner, recipient and method."""
