"""Aggregates and ratios with consistent null handling across all reports."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when, zeroifnull

from hearthbook.functions.reuse import built_once


@built_once
def row_count() -> Column:
    """Return a row count aggregate."""
    return count(lit(1))


def total(amount: Column | str = "amount_abs", where: Column | None = None) -> Column:
    """Sum ``amount`` over rows matching ``where``. Nulls and empty input count as 0."""
    if where is not None:
        amount = when(where, col(amount) if isinstance(amount, str) else amount)
    return zeroifnull(F.sum(amount))


def sums(column_names: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in column_names]


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if the denominator is zero or either operand is null."""
    return zeroifnull(try_divide(numerator, denominator))


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]
