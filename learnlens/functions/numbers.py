"""Numeric helpers that give null, not an error, on bad input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_SHAPE = r"^[+-]?[0-9]+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_white_space(col: Column | str) -> Column:
    """Remove leading and trailing white space of every kind, not just spaces."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def integer_text(col: Column | str, dtype: str = "int") -> Column:
    """The integer a text holds once trimmed (optional sign, digits); else null."""
    trimmed = strip_white_space(col)
    return F.when(trimmed.rlike(INTEGER_SHAPE), trimmed.try_cast(dtype))


def safe_cast(col: Column | str, dtype: T.DataType | str) -> Column:
    """Cast giving null where the value does not fit (binary to text, text to number)."""
    return _c(col).try_cast(dtype)


def square_root(col: Column | str) -> Column:
    """Square root; NaN for a negative number."""
    return F.sqrt(_c(col).cast("double"))


def ratio(num: Column | str, den: Column | str) -> Column:
    """Floating-point division; null when the denominator is 0 or null."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def scale(col: Column | str, factor: float = 100) -> Column:
    """A proportion as a percentage (or any other constant factor)."""
    return _c(col) * F.lit(factor)


def round_to(col: Column | str, places: int = 2) -> Column:
    """Round half away from zero."""
    return F.round(_c(col), places)
