"""Strict parsing of a CSV record and its date and numeric fields.

Spark's CSV reader repairs misplaced quotes and pads short records. A statement line with either
defect may contain a wrong amount, so these expressions reject it instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

# Matches one RFC 4180 field and its comma, anchored at the end of the previous match. Possessive
# quantifiers match a field of any length in linear time and without recursion.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+),'
_DATE_PATTERN = r"\A *(\d{4})(?:/(\d\d?)/(\d\d?)|(\d\d)(\d\d)) *\z"
_INTEGER_PATTERN = r"\A *-?(?:\d{1,3}(?:,\d{3})++|\d++) *\z"


def split_record(line: Column) -> Column:
    """Split a line into fields, preserving quotes and stopping before the first malformed field."""
    return regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)


def is_complete_record(fields: Column, line: Column) -> Column:
    """Check whether ``split_record`` consumed the entire line."""
    return array_join(fields, ",") == line


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy/M/d`` or ``yyyyMMdd`` date, returning null if it is invalid."""
    return when(
        text.rlike(_DATE_PATTERN),
        regexp_replace(text, _DATE_PATTERN, "$1-$2$4-$3$5").try_cast("date"),
    )


def parse_integer(text: Column) -> Column:
    """Parse an ASCII integer with optional thousands commas as a double, or null if invalid."""
    return when(
        text.rlike(_INTEGER_PATTERN), replace(text, lit(",")).try_cast("double")
    )
