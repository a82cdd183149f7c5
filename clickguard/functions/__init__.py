"""Column expressions used by the decoders and the tagging operators."""

from clickguard.functions.payload import (
    clean_key,
    explode_click,
    lenient_payload,
    parse_click,
    strict_click,
    wire_to_event_columns,
)
from clickguard.functions.bans import ban_covers, epoch_second

__all__ = [
    "clean_key",
    "explode_click",
    "lenient_payload",
    "parse_click",
    "strict_click",
    "wire_to_event_columns",
    "ban_covers",
    "epoch_second",
]
