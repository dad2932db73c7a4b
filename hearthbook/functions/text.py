"""Literal keyword matching, Unicode normalisation and text hashing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    pandas_udf,
    regexp_replace,
    sha2,
    trim,
    unhex,
)
from pyspark.sql.types import StringType

from hearthbook.functions import in_task

_WHITESPACE_PATTERN = r"(?U)\s+"


def matches_keywords(
    column: str, keywords: Sequence[str], prefixes: Sequence[str] = ()
) -> Column:
    """Check whether the text contains any keyword or starts with any prefix, matched literally.

    Uses a single regex rather than one ``contains`` per keyword. Dozens of those make Spark
    generate a method too large for the JVM to compile, and the whole stage runs at half speed.
    """
    patterns = [
        *map(_escape_regex, keywords),
        *(rf"\A{_escape_regex(prefix)}" for prefix in prefixes),
    ]
    return col(column).rlike("|".join(patterns)) if patterns else lit(False)


def folded(column: str, separator: str) -> Column:
    """Normalise case and character width, replacing each run of whitespace with ``separator``.

    Spark has no Unicode normalisation, so that step runs in a pandas UDF. Apply this to distinct
    values rather than to every row.
    """
    # Marked non-deterministic so that a downstream filter does not evaluate the UDF twice.
    nfkc_udf = pandas_udf(in_task.nfkc, StringType()).asNondeterministic()
    return trim(regexp_replace(lower(nfkc_udf(column)), _WHITESPACE_PATTERN, separator))


def sha256_digest(text: Column) -> Column:
    """Return a 32-byte SHA-256 digest for equality checks on long text, or empty bytes for null."""
    return coalesce(unhex(sha2(text, 256)), lit(b""))


def _escape_regex(word: str) -> str:
    return "".join(char if char.isalnum() else rf"\x{{{ord(char):x}}}" for char in word)
