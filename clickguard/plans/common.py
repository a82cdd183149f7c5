"""Shared defaults of the ready-made jobs."""

from __future__ import annotations

import datetime as dt

# The instant at which the ban list is inspected unless the caller says otherwise.
DEFAULT_AS_OF = dt.datetime(2026, 3, 2, 12, 0, 0, tzinfo=dt.timezone.utc)

# Since when a lookup counts clicks as recent unless the caller says otherwise.
SECOND_DAY = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)
