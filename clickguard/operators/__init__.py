"""Batch operators of the bot-detection job.

All of them are plain ``DataFrame -> DataFrame`` functions built from Spark
expressions, so they also apply to streaming frames where Spark allows it.
"""

from clickguard.operators.detection import detections, window_counts
from clickguard.operators.tagging import tag_with_bans, tag_with_history
from clickguard.operators.expiry import ban_entries, live_entries
from clickguard.operators.reconcile import earliest, extra_rows, extra_rows_counted
from clickguard.operators.quality import decode_error_counts, split_rejects
from clickguard.operators.latest import last_seen

__all__ = [
    "detections",
    "window_counts",
    "tag_with_bans",
    "tag_with_history",
    "ban_entries",
    "live_entries",
    "earliest",
    "extra_rows",
    "extra_rows_counted",
    "decode_error_counts",
    "split_rejects",
    "last_seen",
]
