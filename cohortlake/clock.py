"""The current time for jobs run without ``as_of``: the system clock, unless it has been frozen."""

from datetime import datetime

_pinned: datetime | None = None


def freeze_time(timestamp: datetime | None) -> None:
    """Freeze this process's clock at ``timestamp``, e.g. to match a warehouse snapshot. Pass None to unfreeze it."""
    global _pinned
    _pinned = timestamp


def now(as_of: datetime | None = None) -> datetime:
    return as_of or _pinned or datetime.now()
