"""Readers for click messages, JSON-lines click files and the stores."""

from clickguard.sources.messages import (
    decode_messages,
    message_envelope,
    message_stream,
    read_messages,
)
from clickguard.sources.json_files import (
    decode_lines,
    read_click_files,
    read_click_lines,
    click_file_stream,
)
from clickguard.sources.tables import read_table

__all__ = [
    "decode_messages",
    "message_envelope",
    "message_stream",
    "read_messages",
    "decode_lines",
    "read_click_files",
    "read_click_lines",
    "click_file_stream",
    "read_table",
]
