"""Parsing text times and labelling them by month or year.

Text times are accepted only in their exported shapes; everything else
(stray white space, three-digit months, impossible dates) parses to null
instead of failing the job. Times are read in the session zone, which the
library runs in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names in calendar order.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]

# year-month-day hour:minute:second; month, day and hour of one or two digits.
LOG_DATETIME_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$"
# The same with a space, or with a T separator and a trailing Z.
VIEW_DATETIME_SHAPE = (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{2}:[0-9]{2}"
                       r"|T[0-9]{1,2}:[0-9]{2}:[0-9]{2}Z)$")
DATETIME_PATTERN = "yyyy-M-d H:mm:ss"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_log_datetime(col: Column | str) -> Column:
    """Timestamp of ``yyyy-M-d H:mm:ss`` text; null when absent or invalid."""
    c = _c(col)
    return F.when(c.rlike(LOG_DATETIME_SHAPE),
                  F.try_to_timestamp(c, F.lit(DATETIME_PATTERN)))


def parse_view_datetime(col: Column | str) -> Column:
    """Timestamp of a viewing time, space- or ``T…Z``-separated; null otherwise."""
    c = _c(col)
    # Once the shape is checked, T can only be the separator and Z the suffix.
    spaced = F.translate(c, "TZ", " ")
    return F.when(c.rlike(VIEW_DATETIME_SHAPE),
                  F.try_to_timestamp(spaced, F.lit(DATETIME_PATTERN)))


def month_name(ts: Column | str) -> Column:
    """English month name of a timestamp."""
    return F.date_format(_c(ts), "MMMM")


def date_label(ts: Column | str, pattern: str) -> Column:
    """Month name (``MMMM``), month number (``M``) or year (``yyyy``) of a timestamp."""
    return F.date_format(_c(ts), pattern)


def month_number(name: Column | str) -> Column:
    """Calendar number of an English month name; other text gives 12, null stays null."""
    c = _c(name)
    position = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), c).cast("int")
    return F.when(c.isNull(), F.lit(None).cast("int")) \
        .when(position > 0, position).otherwise(F.lit(12))
