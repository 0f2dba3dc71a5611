"""Column expressions for splitting CSV lines and parsing field values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from tabscore.functions.missing import trimmed

# Null markers commonly written by spreadsheets and export tools. Matching is case-sensitive.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

# Column types, ordered from narrowest to widest.
FIELD_TYPES = ("bigint", "double", "string")

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_AND_COMMA_PATTERN = rf"\G({_QUOTED_FIELD_PATTERN}|[^,]*+),"
_INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_fields(line: Column) -> Column:
    """Split an RFC 4180 line into unquoted fields. Fields with malformed quoting are kept as is."""
    fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the last field of the line has an unterminated quote."""
    return line.rlike(
        rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}|(?!")[^,]*+),)*+"(?:[^"]++|"")*+\z'
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted).otherwise(field)


def normalize_fields(fields: Column) -> Column:
    """Trim each field in the array and replace ``NULL_TOKENS`` with null."""
    return transform(
        transform(fields, trimmed), lambda text: when(~text.isin(*NULL_TOKENS), text)
    )


def plain_number(text: Column) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would also accept ``3d``."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def infer_type_index(text: Column) -> Column:
    """Return the ``FIELD_TYPES`` index of the narrowest matching type, or null for null input."""
    return (
        when(text.rlike(_INTEGER_PATTERN), 0)
        .when(plain_number(text).isNotNull(), 1)
        .when(text.isNotNull(), 2)
    )
