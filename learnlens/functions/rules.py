"""Business rules of the platform as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Share-of-course thresholds (strictly above) and the points they earn.
DEFAULT_TIERS = ((0.9, 10), (0.5, 4), (0.25, 2))
# The subject that passes only on an A grade, and the grades that pass elsewhere.
STRICT_SUBJECT = "Biology"
STRICT_GRADES = ("A",)
GENERAL_GRADES = ("A", "B", "C")

# Trial countries reported under their own code.
TOP_COUNTRIES = ["GB", "US", "IN", "UNKNOWN"]
# Trial countries reported together as EUROPE (the export writes Greece as EL).
EUROPEAN_COUNTRIES = ["BE", "BG", "CZ", "DK", "DE", "EE", "IE", "EL", "ES", "FR", "HR", "IT",
                      "CY", "LV", "LT", "LU", "HU", "MT", "NL", "AT", "PL", "PT", "RO", "SI",
                      "SK", "FI", "SE", "CH", "IS", "NO", "LI", "EU"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def tier_points(share: Column | str, tiers: Sequence[tuple[float, int]] = DEFAULT_TIERS,
                default: int = 0) -> Column:
    """Points for the share of a course seen; thresholds are strict (exactly 0.5 gives 2)."""
    s = _c(share)
    expr = None
    for threshold, points in tiers:
        expr = (F.when(s > threshold, F.lit(points)) if expr is None
                else expr.when(s > threshold, F.lit(points)))
    return expr.otherwise(F.lit(default)).cast("int")


def has_passed(grade: Column | str, subject: Column | str, strict_subject: str = STRICT_SUBJECT,
               strict_grades: Sequence[str] = STRICT_GRADES,
               general_grades: Sequence[str] = GENERAL_GRADES) -> Column:
    """Pass mark: the strict subject needs an A grade, any other subject A, B or C.

    Matching is case-sensitive with no trimming; null in either input gives null.
    """
    g, s = _c(grade), _c(subject)

    def starts(prefixes):
        cond = None
        for p in prefixes:
            cond = g.startswith(p) if cond is None else (cond | g.startswith(p))
        return cond

    return F.when(g.isNull() | s.isNull(), F.lit(None).cast("boolean")) \
        .when(s == strict_subject, starts(strict_grades)) \
        .otherwise(starts(general_grades))


def is_top_grade(grade: Column | str, top: str = "A+") -> Column:
    """True when the grade is exactly the top grade; null for null."""
    return _c(grade) == F.lit(top)


def country_group(code: Column | str, top: Sequence[str] = TOP_COUNTRIES,
                  europe: Sequence[str] = EUROPEAN_COUNTRIES) -> Column:
    """Keep the top countries, fold the European list into EUROPE, the rest is OTHER.

    Matching is exact, so lower-case or padded codes and null are OTHER.
    """
    c = _c(code)
    return F.when(c.isin(*top), c).when(c.isin(*europe), F.lit("EUROPE")).otherwise(F.lit("OTHER"))


def binary_label(condition: Column, then: int = 1, otherwise: int = 0) -> Column:
    """1 where the condition holds, else 0; a null condition counts as not holding."""
    return F.when(condition, F.lit(then)).otherwise(F.lit(otherwise)).cast("int")
