"""Structured Streaming forms of counting, tagging and the end-to-end jobs."""

from clickguard.streaming.counts import latest_updates, stream_window_counts, write_counts
from clickguard.streaming.late import start_late_report
from clickguard.streaming.tagging import history_tagged_stream, start_store_tagging

__all__ = [
    "latest_updates",
    "stream_window_counts",
    "write_counts",
    "start_late_report",
    "history_tagged_stream",
    "start_store_tagging",
]
