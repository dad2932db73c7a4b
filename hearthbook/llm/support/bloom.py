"""Blocked Bloom filters as DataFrames of (word, bits), built and probed by built-in functions.

A value sets one bit in each of four 16-bit lanes of a single 64-bit word, so a probe is one look-up
in a broadcast join. Only words that have bits set are stored.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from hearthbook.functions.reuse import built_once
from hearthbook.sources.folders import materialize

_LANES = 4
_LANE_BITS = 64 // _LANES

# No filter has more words, which bounds its broadcast at 64 MB of values. It lets 2 % of absent
# values pass when it holds 30 million. More than that costs shuffling, but never a wrong result.
MAX_WORDS = 2**22


def build_filter(rows: DataFrame, value: str, max_words: int = MAX_WORDS) -> DataFrame:
    """A filter that holds every value of the column."""
    entries = _with_hash(rows, value).select(
        _word(max_words).alias("word"), _bit_mask().alias("bits")
    )
    return _merge_words(entries)


def build_duplicate_filter(
    rows: DataFrame, value: str, count: int, max_words: int = MAX_WORDS
) -> DataFrame:
    """A filter that holds every value which occurs more than once among ``count`` rows.

    The rows go into a counting filter of about one word per row, which stays spread over the
    cluster. Its bits that were set twice are folded into at most ``max_words``, a power of two.
    """
    words = max(max_words, 1 << count.bit_length())
    twice = (
        _with_hash(rows, value)
        .select(_word(words).alias("word"), explode(array(_bits())).alias("bit"))
        .groupBy("word", "bit")
        .count()
        .filter("count > 1")
        .groupBy("word")
        .agg(bit_or("bit").alias("bits"))
        .filter(bit_count("bits") >= _LANES)
    )
    return _merge_words(twice.withColumn("word", col("word") % max_words))


def split(
    rows: DataFrame, value: str, bloom: DataFrame, max_words: int = MAX_WORDS
) -> tuple[DataFrame, DataFrame]:
    """The rows whose value is surely not in the filter, and the rest. Neither is shuffled."""
    stored = broadcast(bloom.toDF("_word", "_bits"))
    probed = _with_hash(rows, value).join(
        stored, _word(max_words) == col("_word"), "left"
    )
    found = bitwise_not("_bits").bitwiseAND(_bit_mask()).eqNullSafe(0)
    return probed.filter(~found).select(rows.columns), probed.filter(found).select(
        rows.columns
    )


def _merge_words(words: DataFrame) -> DataFrame:
    return materialize(words.groupBy("word").agg(bit_or("bits").alias("bits")))


def _with_hash(rows: DataFrame, value: str) -> DataFrame:
    return rows.withColumn("_hash", xxhash64(value))


def _word(words: int) -> Column:
    if words.bit_count() != 1:
        raise ValueError(
            f"A filter's number of words must be a power of two, not {words}."
        )
    return pmod("_hash", lit(words))


@built_once
def _bits() -> list[Column]:
    """The places come from the top of the hash, which ``_word`` does not use."""

    def bit(lane: int) -> Column:
        place = (
            shiftrightunsigned("_hash", 48 + 4 * lane) % _LANE_BITS + lane * _LANE_BITS
        )
        return call_function("shiftleft", lit(1).cast("long"), place.cast("int"))

    return list(map(bit, range(_LANES)))


def _bit_mask() -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), _bits())
