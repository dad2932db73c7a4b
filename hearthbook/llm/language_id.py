"""Language identification using bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are
stored transposed, with one language bitmask per slot, so ANDing a few slots finds every language
that contains an n-gram. Hits are counted per text and language, then corrected for the filter's
false positive rate to avoid favouring languages with fuller filters. The language with the highest
fraction of known n-grams is predicted.

Texts that are null or contain no letters are labelled ``und`` with score 0, as are all texts if the
model has no languages. Long texts are not truncated. Ties go to the first language in code point
order. Rows are classified independently, without a shuffle and regardless of their other columns.
Empty input produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    isnotnull,
    xxhash64,
)

from hearthbook.functions.choices import map_lookup
from hearthbook.llm.support.ngrams import (
    BITS_OF_BYTE,
    RaggedArray,
    byte_ngrams,
    chunk_texts,
    hash_to_slots,
)
from hearthbook.llm.support.sampling import is_sampled
from hearthbook.llm.support.sharing import BroadcastValue
from hearthbook.operators.groups import top_per_group

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
DOCS_PER_LANGUAGE = 1000

_NGRAM_LENGTHS = (3, 5)
_NUM_HASHES = 2

# N-grams per filter are not capped. At 250,000 n-grams, the false positive rate is about 5%.
_SLOT_BITS = 21

# The broadcast uses one bit per slot and language, so this caps it at 256 MB.
_MAX_LANGUAGES = 1024

# Exclude an n-gram from a language if its rate is below this fraction of its highest rate in any
# language. This keeps quotations and mislabelled documents from contaminating other filters.
_MIN_RELATIVE_RATE = 0.15

# Map ASCII non-letters to spaces. All other characters are preserved as UTF-8 bytes.
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: bit ``i`` of ``masks[g, slot]`` is for language ``8 * g + i``."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def known_shares(self, texts: list[bytes]) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that occur in each language."""
        hits = np.zeros((len(texts), len(self.masks), 8))
        totals = np.zeros((len(texts), 1))
        for ngrams in _extract_ngrams(texts):
            probes = [
                hash_to_slots(ngrams.values, _SLOT_BITS, hash_idx)
                for hash_idx in range(_NUM_HASHES)
            ]
            totals[:, 0] += ngrams.counts
            for group, masks in enumerate(self.masks):
                hit_masks = np.bitwise_and.reduce(
                    [masks.take(probe) for probe in probes]
                )
                masks_by_text = RaggedArray(hit_masks, ngrams.counts).split()
                histograms = [
                    np.bincount(text_masks, minlength=256)
                    for text_masks in masks_by_text
                ]
                hits[:, group] += histograms @ BITS_OF_BYTE.astype(float)
        hit_rates = hits.reshape(len(texts), -1)[:, : len(self.languages)] / np.maximum(
            totals, 1
        )
        return np.clip(
            (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates),
            0,
            1,
        )


def fit(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    docs_per_language: int = DOCS_PER_LANGUAGE,
) -> LanguageFilters:
    """Fit the filters on up to ``docs_per_language`` full texts per language, sampled by hash.

    Rows with a null language or no letters are ignored.
    """
    labelled_df = docs.select(
        col(language).alias("lang"), col(text).alias("text")
    ).filter(isnotnull("lang") & col("text").rlike(LETTER_PATTERN))
    text_counts_df = labelled_df.groupBy("lang").agg(approx_count_distinct("text"))
    text_counts = dict(text_counts_df.take(_MAX_LANGUAGES + 1))
    if len(text_counts) > _MAX_LANGUAGES:
        raise ValueError(
            f"{language} has over {_MAX_LANGUAGES} values, too many for languages."
        )
    if not text_counts:
        return LanguageFilters((), np.empty((0, 2**_SLOT_BITS), np.uint8), np.empty(0))

    sample_hash = xxhash64("text")
    candidates_df = labelled_df.filter(
        is_sampled(sample_hash, docs_per_language, map_lookup("lang", text_counts))
    ).distinct()
    sample_df = top_per_group(
        candidates_df, ["lang"], [sample_hash], docs_per_language, "rank"
    )
    filters = dict(_build_filters(sample_df).collect())
    languages = tuple(sorted(filters))
    bits = np.array(
        [np.unpackbits(np.frombuffer(filters[name], np.uint8)) for name in languages]
    )
    masks = np.packbits(bits, axis=0, bitorder="little")
    return LanguageFilters(languages, masks, bits.mean(axis=1) ** _NUM_HASHES)


def identify_language(
    docs: DataFrame, filters: LanguageFilters, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, replacing any existing columns with those names.

    The score, from 0 to 1, is the fraction of the text's n-grams found in the predicted language.
    """
    prediction = _predict_language(docs, filters, text)
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "lang_score": prediction["score"]}
    )


def filter_recognised(
    docs: DataFrame,
    filters: LanguageFilters,
    text: str = "text",
    min_score: float = 0.25,
) -> DataFrame:
    """Keep rows whose text contains letters and scores at least ``min_score`` in a known language.

    Rows are returned unchanged. If the model has no languages, all texts with letters are kept.
    """
    if not filters.languages:
        return docs.filter(col(text).rlike(LETTER_PATTERN))
    prediction = _predict_language(docs, filters, text)
    return docs.filter(
        col(text).rlike(LETTER_PATTERN) & (prediction["score"] >= min_score)
    )


def _predict_language(docs: DataFrame, filters: LanguageFilters, text: str) -> Column:
    shared = BroadcastValue(docs.sparkSession, filters)

    def predict_batch(texts: pa.Array) -> pa.Array:
        labels = np.array([*shared.value.languages, UNDETERMINED])
        best_idx = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        if shared.value.languages:
            hit_rates = np.vstack(
                [shared.value.known_shares(chunk) for chunk in _normalise_texts(texts)]
            )
            has_letter = (
                pc.match_substring_regex(texts, LETTER_PATTERN)
                .fill_null(False)
                .to_numpy(False)
            )
            best_idx = np.where(has_letter, hit_rates.argmax(axis=1), best_idx)
            scores = np.where(has_letter, hit_rates.max(axis=1), scores)
        return pa.StructArray.from_arrays([labels[best_idx], scores], ["lang", "score"])

    return arrow_udf(predict_batch, "lang string, score double")(text)


def _build_filters(sample_df: DataFrame) -> DataFrame:
    """Return one row per language with its bit-packed Bloom filter."""
    rates_df = (
        sample_df.mapInArrow(_count_ngrams, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "rate", col("count") / F.sum("count").over(Window.partitionBy("lang"))
        )
        .withColumn("top_rate", F.max("rate").over(Window.partitionBy("gram")))
        .filter(col("rate") >= _MIN_RELATIVE_RATE * col("top_rate"))
    )
    return rates_df.groupBy("lang").applyInArrow(
        _build_filter_bits, "lang string, bits binary"
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for texts in _normalise_texts(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                all_ngrams = np.concatenate(
                    [ngrams.values for ngrams in _extract_ngrams(texts)]
                )
                ngrams, counts = np.unique(
                    all_ngrams.view(np.int64), return_counts=True
                )
                languages = pa.repeat(language, len(ngrams))
                yield pa.record_batch(
                    {"lang": languages, "gram": ngrams, "count": counts}
                )


def _build_filter_bits(ngrams: pa.Table) -> pa.Table:
    bits = np.zeros(2**_SLOT_BITS, bool)
    for hash_idx in range(_NUM_HASHES):
        bits[
            hash_to_slots(
                ngrams["gram"].to_numpy().view(np.uint64), _SLOT_BITS, hash_idx
            )
        ] = True
    return pa.table({"lang": ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]})


def _normalise_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield chunks of lower-cased texts with words separated by single spaces."""
    for chunk in chunk_texts(pc.utf8_lower(texts)):
        yield [b" ".join(text.translate(_LETTERS_ONLY).split()) for text in chunk]


def _extract_ngrams(texts: list[bytes]) -> Iterator[RaggedArray]:
    return map(partial(byte_ngrams, texts), _NGRAM_LENGTHS)
