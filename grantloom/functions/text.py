"""Text column functions: escaping, newline flattening, blank tests, tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when stripping or testing for blank
# text: the ASCII controls TAB..CR, the separators 0x1C-0x1F, NEL and every
# Unicode separator (spaces including no-break space, line and paragraph).
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]"

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# Texts shorter than this (counted before trimming) are not annotated.
MIN_ANNOTATABLE_CHARS = 10


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing white space (see ``WHITESPACE_CLASS``)."""
    return F.regexp_replace(_c(col), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def is_blank(col: Column | str) -> Column:
    """True when the text consists only of white space (empty included)."""
    return _c(col).rlike(f"^{WHITESPACE_CLASS}*$")


def clean_text(col: Column | str) -> Column:
    """Escape LF, CR and single quotes with a backslash, then strip.

    Backslashes already present are left alone, and stripping happens after
    escaping, so a trailing line feed survives as the two characters ``\\n``.
    """
    c = _c(col)
    escaped = F.replace(F.replace(F.replace(c, F.lit("\n"), F.lit("\\n")),
                                  F.lit("\r"), F.lit("\\r")),
                        F.lit("'"), F.lit("\\'"))
    return strip_whitespace(escaped)


def newline_escape(col: Column | str) -> Column:
    """Replace each line feed with a backslash and ``n``; nothing else changes."""
    return F.replace(_c(col), F.lit("\n"), F.lit("\\n"))


def flatten_newlines(col: Column | str) -> Column:
    """Each LF and each CR becomes one space (so CR LF becomes two)."""
    return F.translate(_c(col), "\r\n", "  ")


def annotatable(col: Column | str) -> Column:
    """The abstract gate: present, not blank, and at least 10 characters long.

    Length is counted before trimming, so ``'ab'`` plus eight spaces passes
    while twelve tabs do not.  Never NULL.
    """
    c = _c(col)
    return F.coalesce(c.isNotNull() & ~is_blank(c) & (F.length(c) >= MIN_ANNOTATABLE_CHARS), F.lit(False))


def tokens(col: Column | str) -> Column:
    """Lower-cased tokens of the text, in order (empty array for NULL)."""
    return F.coalesce(F.regexp_extract_all(F.lower(_c(col)), F.lit(TOKEN_PATTERN), 0),
                      F.array().cast("array<string>"))
