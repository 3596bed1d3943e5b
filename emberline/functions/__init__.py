"""Column -> Column expressions used by the loaders and reports."""

from emberline.functions.clock import clock_diff_minutes, clock_micros, format_clock
from emberline.functions.numbers import decimal_value, minutes_text, round2
from emberline.functions.text import PERIOD_LABELS, iso_date_part, iso_time_part, period_bucket

__all__ = [
    "PERIOD_LABELS",
    "clock_diff_minutes",
    "clock_micros",
    "decimal_value",
    "format_clock",
    "iso_date_part",
    "iso_time_part",
    "minutes_text",
    "period_bucket",
    "round2",
]
