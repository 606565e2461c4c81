"""Text expressions: white-space tokens and strict integer text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than space, tab, CR, LF,
# vertical tab and form feed.  Extracting runs (rather than splitting on
# white space) never yields empty tokens at the ends of a line.
TOKEN_PATTERN = r"[^ \t\r\n\x0B\f]+"

# An optionally signed decimal integer, white space around it allowed.
INTEGER_PATTERN = r"^[ \t\r\n\x0B\f]*([+-]?[0-9]+)[ \t\r\n\x0B\f]*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(c) -> Column:
    """Tokens of a text column in order, repeats kept; NULL for NULL text."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def tokens_or_empty(c) -> Column:
    """As :func:`tokens`, with an empty array for NULL text."""
    return F.coalesce(tokens(c), F.array().cast("array<string>"))


def distinct_tokens(c) -> Column:
    """The set of tokens of a text column (first-seen order), empty for NULL."""
    return F.array_distinct(tokens_or_empty(c))


def integer_text(c) -> Column:
    """64-bit value of text that is an optionally signed decimal integer.

    Empty, NULL, out-of-range or any other text (such as ``NA``) gives NULL.
    """
    digits = F.regexp_extract(_col(c), INTEGER_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def is_present_text(c) -> Column:
    """True when a text value is neither NULL nor empty."""
    col = _col(c)
    return col.isNotNull() & (col != "")
