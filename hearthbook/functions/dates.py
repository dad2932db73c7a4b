"""Date string parsing and calendar-month arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from hearthbook.functions.reuse import built_once

# Matches yyyy, yyyy-M or yyyy-M-d. A full date may be followed by a space or T and any text.
DATE_PATTERN = r"(?s)\A\s*\d{4}(?:-\d\d?(?:-\d\d?(?:[ T].*)?)?)?\s*\z"


@built_once
def has_date_form(column: str) -> Column:
    """Check the date format. Stricter than Spark's cast, which accepts signs and longer years."""
    return col(column).rlike(DATE_PATTERN)


@built_once
def read_date(column: str) -> Column:
    """Parse a Silver date string. Invalid values become null instead of failing the job."""
    return when(has_date_form(column), col(column).try_cast("date"))


@built_once
def may_be_from(column: str, year_month: str) -> Column:
    """Build a raw-string prefilter that keeps all valid dates in or after the given ``yyyy-MM``.

    Plain comparisons are pushed down to the Parquet scan, unlike predicates on the parsed date.
    Date strings that sort before the digits have leading whitespace and must be parsed to compare.
    """
    raw_date = col(column)
    return (raw_date >= year_month.removesuffix("-01")) | (raw_date < "0")


def to_year_month(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM``, independent of the session time zone."""
    return date_col.cast("string").substr(1, 7)


@built_once
def month_number(column: str) -> Column:
    """Convert ``yyyy-MM`` to a month index, so that consecutive months differ by one."""
    year_month = col(column)
    return year_month.substr(1, 4).cast("int") * 12 + year_month.substr(6, 2).cast(
        "int"
    )
