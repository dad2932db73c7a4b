"""Column expressions for word counts, text normalisation and document keys."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    named_struct,
    regexp_count,
    sha2,
    translate,
    try_add,
    xxhash64,
)

# Words are delimited by ASCII whitespace, consistent with the ``bytes.split`` used inside tasks.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words in the text, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters. Unlike ``lower``, this preserves offsets and ignores the locale."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def content_digest(text: Column | str) -> Column:
    """Return the SHA-256 digest of the text, ignoring ASCII case."""
    return sha2(ascii_lower(null_to_empty(text)), 256)


def document_key(id_col: Column | str, *content_cols: Column | str) -> Column:
    """Build a compact join key that distinguishes documents even with null or duplicate ids."""
    # Make the hash nullable like a stored key, or Spark casts it in joins and reshuffles the texts.
    digest = try_add(xxhash64(*content_cols), lit(0))
    return named_struct(lit("id"), id_col, lit("content"), digest)
