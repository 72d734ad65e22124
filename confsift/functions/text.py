"""Line splitting and stripping with the white-space rules of Python's ``str``.

Python counts U+001C..U+001F as white space, Java's Unicode ``\\s`` does not, so the
class below adds them. Everything here is a JVM expression: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() and str.isspace() see it.
WS_CLASS = r"[\s\x{1c}-\x{1f}]"
STRIP_PATTERN = rf"(?U)^{WS_CLASS}+|{WS_CLASS}+$"
BLANK_PATTERN = rf"(?U)^{WS_CLASS}*$"
NON_BLANK_PATTERN = rf"(?U)[^\s\x{{1c}}-\x{{1f}}]"

# Line boundaries of Python's str.splitlines().
SPLITLINES_PATTERN = r"\r\n|[\n\r\x{0b}\x{0c}\x{1c}\x{1d}\x{1e}\x{85}\x{2028}\x{2029}]"

FENCE = "```"


def strip(c: Column) -> Column:
    return F.regexp_replace(c, F.lit(STRIP_PATTERN), F.lit(""))


def is_blank(c: Column) -> Column:
    """True for NULL, empty or all-white-space text."""
    return F.coalesce(c, F.lit("")).rlike(BLANK_PATTERN)


def has_text(c: Column) -> Column:
    """True when the text has a non-white-space character."""
    return F.coalesce(c.rlike(NON_BLANK_PATTERN), F.lit(False))


def checker_lines(text: Column) -> Column:
    """Lines the output checker examines: split on LF only, stripped, with empty lines
    and lines containing a code fence anywhere removed. Returns array<string>."""
    parts = F.split(F.coalesce(text, F.lit("")), F.lit("\n"))
    stripped = F.transform(parts, strip)
    return F.filter(stripped, lambda l: (F.length(l) > 0) & ~l.contains(FENCE))


def reader_lines(text: Column) -> Column:
    """Lines the example reader sees: split at every line boundary, stripped, with empty
    lines and lines starting with a code fence removed. Returns array<string>."""
    parts = F.split(F.coalesce(text, F.lit("")), F.lit(SPLITLINES_PATTERN))
    stripped = F.transform(parts, strip)
    return F.filter(stripped, lambda l: (F.length(l) > 0) & ~l.startswith(FENCE))
