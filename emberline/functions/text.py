"""Text expressions over ISO-like timestamps and time-of-day labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _period_bounds() -> list[tuple[str, str]]:
    # Twelve two-hour periods of the day: ("00:00", "01:59") ... ("22:00", "23:59").
    return [(f"{h:02d}:00", f"{h + 1:02d}:59") for h in range(0, 24, 2)]


PERIOD_LABELS: list[str] = [f"{lo} - {hi}" for lo, hi in _period_bounds()]
UNKNOWN_PERIOD = "Unknown"


def iso_date_part(c: Column) -> Column:
    """Text before the first 'T'; the whole text when there is none."""
    return F.substring_index(c, "T", 1)


def iso_time_part(c: Column) -> Column:
    """First five characters after the first 'T' (up to a second 'T').

    Seconds are cut off, never rounded. Null when there is no 'T'.
    """
    after = F.split_part(c, F.lit("T"), F.lit(2))
    return F.when(F.instr(c, "T") > 0, F.substring(after, 1, 5))


def iso_instant(c: Column) -> Column:
    """Microseconds of a real date and time written yyyy-MM-ddTHH:mm:ss, with or without milliseconds, else null.

    Readings count as UTC, so that no session time zone and no daylight saving shifts them.
    """
    pattern = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?\z"
    return F.when(c.rlike(pattern), F.unix_micros(F.concat(c, F.lit("Z")).try_cast("timestamp")))


def period_bucket(t: Column) -> Column:
    """Two-hour period label of an 'HH:MM' text, by binary text comparison.

    Text order means '00:75' falls into the first period while '9:30',
    '24:00', empty and null texts fall into none and give 'Unknown'.
    """
    expr = None
    for (lo, hi), label in zip(_period_bounds(), PERIOD_LABELS):
        cond = t.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(UNKNOWN_PERIOD)
