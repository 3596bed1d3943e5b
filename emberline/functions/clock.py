"""Clock readings 'H:M:S.F' without a date, as delivered by the LA feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hour to 23, minute and second to 59, each of one or two digits, then a
# fraction of one to six digits, and nothing before or after, no line break either.
CLOCK_TEXT = r"^([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\.[0-9]{1,6}\z"
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def clock_micros(c: Column) -> Column:
    """Microseconds after midnight of a valid reading, else null.

    One pattern match validates the reading; one split yields the fields.
    """
    p = F.split(c, r"[:.]")
    h, m, sec = (F.get(p, i).try_cast("long") for i in range(3))
    frac = F.rpad(F.get(p, 3), 6, "0").try_cast("long")
    return F.when(c.rlike(CLOCK_TEXT), ((h * 60 + m) * 60 + sec) * 1_000_000 + frac)


def format_clock(c: Column) -> Column:
    """Zero-padded 'HH:MM' of a valid reading, else null; seconds dropped."""
    return micros_to_hhmm(clock_micros(c))


def micros_to_hhmm(us: Column) -> Column:
    """'HH:MM' of microseconds after midnight (null stays null)."""
    minutes = F.floor(us / MICROS_PER_MINUTE)
    hh = F.lpad(F.floor(minutes / 60).cast("string"), 2, "0")
    mm = F.lpad((minutes % 60).cast("string"), 2, "0")
    return F.concat(hh, F.lit(":"), mm)


def clock_diff_minutes(start: Column, end: Column, wrap_midnight: bool = False) -> Column:
    """Signed minutes from start to end, both read on the same day.

    With wrap_midnight a negative difference is read as crossing into the
    next day and gets one day added.
    """
    return micros_diff_minutes(clock_micros(start), clock_micros(end), wrap_midnight)


def micros_diff_minutes(start_us: Column, end_us: Column, wrap_midnight: bool = False) -> Column:
    """clock_diff_minutes over readings already parsed to microseconds."""
    d = end_us - start_us
    if wrap_midnight:
        d = F.when(d < 0, d + MICROS_PER_DAY).otherwise(d)
    return d / F.lit(float(MICROS_PER_MINUTE))
