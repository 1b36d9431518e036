"""Streaming jobs. Each resumes from its checkpoint when restarted with the same ``output_dir``."""

from claimbook.streaming.feed import Pace
from claimbook.streaming.files import stream_archive_expenses, stream_ledger_files
from claimbook.streaming.ledger import (
    stream_distinct_lines,
    stream_insurer_report,
    stream_late_arrivals,
    stream_quarterly_expenses,
    stream_restatement_alerts,
)
from claimbook.streaming.registry import stream_registry_latest

__all__ = [
    "Pace",
    "stream_archive_expenses",
    "stream_distinct_lines",
    "stream_insurer_report",
    "stream_late_arrivals",
    "stream_ledger_files",
    "stream_quarterly_expenses",
    "stream_registry_latest",
    "stream_restatement_alerts",
]
