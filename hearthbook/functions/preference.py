"""Row ranking shared by sorting and pairwise comparison."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, isnull, struct

from hearthbook.functions.reuse import built_once


@dataclass(frozen=True)
class RowOrdering:
    """Rank rows by the ``highest`` columns descending, then ``lowest`` ascending, nulls last."""

    highest: tuple[str, ...]
    lowest: tuple[str, ...] = ()

    @built_once
    def best_first(self) -> tuple[Column, ...]:
        """Return the sort expressions that put the top-ranked row first."""
        return (*map(desc_nulls_last, self.highest), *map(asc_nulls_last, self.lowest))

    @built_once
    def beats(self, other_prefix: str) -> Column:
        """Check whether the row strictly outranks the one in columns prefixed ``other_prefix``."""

        # Structs compare field by field, ascending, nulls first. Swapping a field between the rows
        # makes it descending, and a preceding is-null flag sorts its nulls last.
        def build_sort_key(row_prefix: str, swapped_prefix: str) -> Column:
            fields = [col(swapped_prefix + name).alias(name) for name in self.highest]
            for name in self.lowest:
                fields += [
                    isnull(row_prefix + name),
                    col(row_prefix + name).alias(name),
                ]
            return struct(*fields)

        return build_sort_key("", other_prefix) < build_sort_key(other_prefix, "")
