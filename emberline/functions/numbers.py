"""Numeric parsing and the two-decimal rounding used for stored minutes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent,
# surrounded by optional white space. Anything else (empty, 'NaN', 'abc',
# '300d', hex floats) is not a number here even if a cast would accept it.
DECIMAL_TEXT = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def decimal_value(c: Column) -> Column:
    """Parse decimal text to a finite double, else null."""
    v = F.regexp_extract(c, DECIMAL_TEXT, 1).try_cast("double")
    return F.when(c.rlike(DECIMAL_TEXT) & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def round2(c: Column) -> Column:
    """Round to two decimals on the exact binary value, exact ties to even.

    Spark's round() and bround() first take the shortest decimal text of the
    double (so 2.675 would become 2.68); DecimalFormat works on the exact
    binary value and so gives 2.67, as does the rest of this project.
    """
    return F.call_function("format_number", c, F.lit("0.00")).try_cast("double")


def minutes_text(c: Column) -> Column:
    """Two-decimal text of a number: '4.10', '-1435.00', no grouping."""
    return F.call_function("format_number", c, F.lit("0.00"))


#: Minutes up to here are summed exactly; feeds carry absurd values beyond it, which are summed as doubles.
EXACT_MINUTES = 1e9


def hundredths(c: Column) -> Column:
    """Exact integer hundredths of a value already rounded to two decimals, null from EXACT_MINUTES on."""
    return F.when(F.abs(c) < EXACT_MINUTES, F.round(c * 100).cast("long"))


def beyond(c: Column) -> Column:
    """The values that `hundredths` leaves out."""
    return F.when(F.abs(c) >= EXACT_MINUTES, c)


def total_hundredths(hundredths_sum: Column, beyond_sum: Column) -> Column:
    """All values' sum in hundredths, from the sums of their hundredths and of those beyond."""
    return F.coalesce(hundredths_sum, F.lit(0)).cast("double") + F.coalesce(beyond_sum, F.lit(0.0)) * 100


def mean_of_sums(hundredths_sum: Column, beyond_sum: Column, n: Column) -> Column:
    """Mean of `n` values from the same sums; null for none."""
    return F.try_divide(total_hundredths(hundredths_sum, beyond_sum), n * F.lit(100.0))


def mean_of_rounded(c: Column) -> Column:
    """Aggregate: mean of values already rounded to two decimals.

    Sums exact integer hundredths, so the result does not depend on how rows
    are split over partitions or batches, then divides once.
    """
    return mean_of_sums(F.sum(hundredths(c)), F.sum(beyond(c)), F.count(c))
