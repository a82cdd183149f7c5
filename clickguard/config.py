"""Parameters of the detection rule.

The defaults follow the production rule: more than 20 requests from one
address inside a 10-second tumbling window is a bot, the ban starts when that
window ends and lasts 600 seconds, streams allow one minute of lateness and
ban-list entries live 10 minutes from their creation.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class DetectionRule:
    """How windows are counted and how a flagged window turns into a ban.

    threshold: a window is flagged when its request count is strictly above it.
    window: tumbling window length, as a Spark duration string.
    slide: window slide; equal to ``window`` so one burst is punished once.
    anchor: ``"end"`` starts the ban at the window end, ``"start"`` at its start.
    ban_seconds: how long a ban covers events after its start.
    watermark: allowed event-time lateness on streams.
    ttl_seconds: life of a ban-list entry, counted from its creation.
    """

    threshold: int = 20
    window: str = "10 seconds"
    slide: str | None = None
    anchor: str = "end"
    ban_seconds: int = 600
    watermark: str = "1 minute"
    ttl_seconds: int = 600

    @property
    def window_seconds(self) -> int:
        """The window's length, for analyses that need windows of whole seconds that don't overlap."""
        number, unit = self.window.split()
        if unit not in ("second", "seconds") or self.slide not in (None, self.window):
            raise ValueError(f"needs tumbling windows of whole seconds, not {self.window!r} every {self.slide!r}")
        return int(number)

    def with_(self, **changes) -> "DetectionRule":
        return replace(self, **changes)


DEFAULT_RULE = DetectionRule()

# A stricter rule: 20 requests already make a bot, and the ban starts with
# the window that triggered it, so the burst itself is covered.
STRICT_RULE = DetectionRule(threshold=19, anchor="start")
