"""Streaming jobs that update stored tables as rows arrive.

Results are independent of arrival order, micro-batch boundaries and restarts. No watermarks are
used, because a payment booked years late must still be counted.
"""

from climatally.streaming.accounts import ClimateAidChannels, ClimateTotals
from climatally.streaming.bookings import MonthlyBookings
from climatally.streaming.intake import CorrectionsMerge, ExportIngest
from climatally.streaming.job import StreamJob

__all__ = [
    "ClimateAidChannels",
    "ClimateTotals",
    "CorrectionsMerge",
    "ExportIngest",
    "MonthlyBookings",
    "StreamJob",
]
