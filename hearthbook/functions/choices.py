"""Builders for CASE WHEN expressions and small literal map lookups."""

from collections.abc import Iterable, Mapping
from itertools import chain
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, try_element_at, when


def first_match(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Return the result of the first matching case. Null conditions are treated as false."""
    case_expr = None
    for condition, result in cases:
        case_expr = (
            when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def map_lookup(key: Column | str, mapping: Mapping) -> Column:
    """Look up ``key`` in a literal map, returning null if it is missing."""
    return try_element_at(create_map(*map(lit, chain(*mapping.items()))), key)
