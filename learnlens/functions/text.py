"""Text normalisation and tokenising for keyword counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Java regular expressions know it: space, tab, newline,
# vertical tab, form feed and carriage return.
WHITE_SPACE = " \\t\\n\\x0B\\f\\r"


def normalize_text(col: Column | str) -> Column:
    """Delete every character but ASCII letters and white space, then lower-case.

    Punctuation, digits and accented or non-Latin letters vanish, so
    ``Don't re-run café`` becomes ``dont rerun caf``.
    """
    return F.lower(F.regexp_replace(F.col(col) if isinstance(col, str) else col,
                                    f"[^A-Za-z{WHITE_SPACE}]", ""))


def has_content(col: Column | str) -> Column:
    """True when the text holds anything but white space."""
    return (F.col(col) if isinstance(col, str) else col).rlike(f"[^{WHITE_SPACE}]")


def token_array(col: Column | str) -> Column:
    """Tokens of a normalised line: split on single spaces, empty pieces dropped.

    Only the space character separates tokens, so tabs and newlines stay
    inside them.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(c, " "), lambda token: token != "")


def tokenize(col: Column | str) -> Column:
    """One row per token of a normalised line (a generator for ``select``)."""
    return F.explode(token_array(col))


def split_field(col: Column | str, sep: str, index: int) -> Column:
    """Field ``index`` (0-based) of text split on a literal separator; null if absent."""
    c = F.col(col) if isinstance(col, str) else col
    return F.get(F.split(c, _regex_quote(sep)), index)


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if ch in ".^$*+?()[]{}|\\" else ch for ch in text)
