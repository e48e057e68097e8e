"""Climate accounting for development-aid ledgers, on Apache Spark."""

from climatally.policy import STANDARD_POLICY, Policy
from climatally.session import get_session

__all__ = ["STANDARD_POLICY", "Policy", "get_session"]
