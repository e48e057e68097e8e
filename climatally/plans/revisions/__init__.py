"""Corrections, share releases and late-arriving entries, and their impact on stored figures."""
