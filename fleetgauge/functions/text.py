"""Predicates and helpers for string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, lit, when


def is_blank(col_name: str) -> Column:
    """Return true for null, empty and whitespace-only strings. Non-breaking spaces don't count as whitespace."""
    text = col(col_name)
    # Fast path: this character range contains no whitespace, so most rows skip the regex.
    starts_with_non_whitespace = (text >= "!") & (text < "\N{OGHAM SPACE MARK}")
    return text.isNull() | ~(
        starts_with_non_whitespace | text.rlike(r"\P{javaWhitespace}")
    )


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def full_match_or_null(text: Column, pattern: str) -> Column:
    """Return ``text`` if it fully matches ``pattern``, otherwise null."""
    return when(matches(text, pattern), text)


def strip(text: Column) -> Column:
    """Trim leading and trailing spaces and control characters."""
    return btrim(text, lit("".join(map(chr, range(ord(" ") + 1)))))
