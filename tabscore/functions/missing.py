"""Missing-value handling for string and numeric columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    expr,
    ifnull,
    lit,
    nanvl,
    nullif,
    rlike,
    substring,
    when,
)

# Characters with the Unicode White_Space property, which excludes zero-width spaces.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

MISSING_CATEGORY = "missing"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace.

    Trimming by a character set is slow, so it is skipped for strings that start and end with
    visible ASCII characters.
    """
    text = col(text) if isinstance(text, str) else text
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITESPACE)))


def is_blank(text: Column | str) -> Column:
    """Check for empty or whitespace-only text, stopping at the first non-whitespace character."""
    return ~rlike(text, lit(r"\P{IsWhite_Space}"))


def text_or_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return nullif(trimmed(text), lit(""))


def number_or_null(number: Column | str) -> Column:
    """Cast to double and replace NaN with null, since Spark sorts NaN above every number."""
    return nanvl(number, expr("CAST(NULL AS DOUBLE)"))


def filled_category(text: Column | str) -> Column:
    """Trim the text and fill null or blank values with ``MISSING_CATEGORY``."""
    return ifnull(text_or_null(text), lit(MISSING_CATEGORY))
