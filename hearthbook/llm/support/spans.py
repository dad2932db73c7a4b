"""Helpers for arrays of (kind, start, end) spans. Offsets are in code points, end exclusive."""

from codecs import BOM_UTF32_BE

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    length,
    lit,
    size,
    sort_array,
    substring,
    transform,
    when,
    zip_with,
)

# The decoder strips a leading BOM, so one is prepended to each segment to preserve any in the text.
_FIXED_WIDTH_ENCODING = "UTF-32"
_BYTES_PER_CHAR = 4


def redaction_tag(kind: Column) -> Column:
    """Return the placeholder for a redacted span of the given kind, such as ``<email>``."""
    return concat(lit("<"), kind, lit(">"))


def filter_by_kind(spans: Column | str, *kinds: str) -> Column:
    """Keep only spans of the given kinds, preserving order."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def listed(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its ``replacement``. Spans must be sorted by start.

    Overlapping spans are merged and use the first span's replacement. With the end offsets sorted
    independently, the retained text is exactly the gaps between each end and the next start. The
    text is sliced in a fixed-width encoding to avoid scanning it once per span.
    """

    def apply_replacements(encoded: Column) -> Column:
        def build_segment(prev_end: Column, span: Column) -> Column:
            start = _BYTES_PER_CHAR * prev_end
            end = coalesce(_BYTES_PER_CHAR * span["start"], length(encoded))
            with_bom = concat(
                lit(BOM_UTF32_BE), substring(encoded, start + 1, end - start)
            )
            segment = concat_ws(
                "", decode(with_bom, _FIXED_WIDTH_ENCODING), span["replacement"]
            )
            return when(start <= end, segment)

        prev_ends = array_prepend(sort_array(spans["end"]), 0)
        return array_join(zip_with(prev_ends, spans, build_segment), "")

    # Bind the encoded text to a lambda argument so it is evaluated only once.
    replaced = transform(
        array(encode(text, _FIXED_WIDTH_ENCODING)), apply_replacements
    )[0]
    return when(size(spans) > 0, replaced).otherwise(text)
