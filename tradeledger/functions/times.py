"""Arithmetic on UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from heapq import nlargest
from itertools import pairwise

from tradeledger.functions.expressions import literal

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MICROSECOND = timedelta(microseconds=1)


def micros(duration: timedelta) -> str:
    """Convert ``duration`` to a bigint literal in microseconds."""
    return f"{duration // _MICROSECOND}L"


def interval(duration: timedelta) -> str:
    """Convert ``duration`` to a SQL interval that can be added to a timestamp."""
    return f"(INTERVAL '0.000001' SECOND * {micros(duration)})"


def micros_between(start: str, end: str) -> str:
    """Return the number of microseconds from ``start`` to ``end``."""
    return f"(({end} - {start}) DIV INTERVAL '0.000001' SECOND)"


def periods_between(start: str, end: str, period: timedelta) -> str:
    """Return the number of whole periods from ``start`` to ``end``, rounded down even when negative."""
    elapsed = micros_between(start, end)
    return f"(({elapsed} - pmod({elapsed}, {micros(period)})) DIV {micros(period)})"


def seconds_between(start: str, end: str) -> str:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return periods_between(start, end, timedelta(seconds=1))


def epoch_seconds(ts: str) -> str:
    """Convert ``ts`` to whole seconds since the Unix epoch."""
    return seconds_between(_EPOCH, ts)


def period_number(ts: str, period: timedelta) -> str:
    """Return the index of the fixed-length period containing ``ts``, counted from the Unix epoch."""
    return periods_between(_EPOCH, ts, period)


def period_offset(ts: str, period: timedelta) -> str:
    """Return the offset of ``ts`` within its epoch-aligned period, in microseconds."""
    return f"pmod({micros_between(_EPOCH, ts)}, {micros(period)})"


def period_start(ts: str, period: timedelta) -> str:
    """Truncate ``ts`` to the start of its epoch-aligned period."""
    return f"({_EPOCH} + {interval(period)} * {period_number(ts, period)})"


def month_start(ts: str) -> str:
    """Truncate ``ts`` to the first day of its month."""
    return f"trunc(date({ts}), 'month')"


def month_label(ts: str) -> str:
    """Format ``ts`` as ``yyyy-MM``."""
    return f"left(string(date({ts})), 7)"


def as_utc(ts: str) -> str:
    """Convert a timezone-aware timestamp to a UTC ``TIMESTAMP_NTZ``."""
    return f"({_EPOCH} + INTERVAL '0.000001' SECOND * unix_micros({ts}))"


def date_range_predicate(
    date_expr: str, dates: Iterable[date], max_ranges: int = 16
) -> str:
    """Build a range filter on ``date_expr`` that covers all ``dates`` and supports predicate pushdown.

    To keep the predicate short, only the largest gaps are excluded, so other dates may also match.
    """
    dates = sorted(set(dates))
    gaps = sorted(
        nlargest(max_ranges - 1, pairwise(dates), key=lambda gap: gap[1] - gap[0])
    )
    starts = [*dates[:1], *(gap_end for _, gap_end in gaps)]
    ends = [*(gap_start for gap_start, _ in gaps), *dates[-1:]]
    ranges = (
        f"{date_expr} >= {literal(start)} AND {date_expr} <= {literal(end)}"
        for start, end in zip(starts, ends)
    )
    return f"({' OR '.join(ranges) or 'false'})"
