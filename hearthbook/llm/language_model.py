"""Text scoring with a bigram language model stored in sharded Elias-Fano tries.

Tokens are ASCII-lower-cased words, identified by a 62-bit hash, plus one end token per text, which
also serves as the context of the first word. With N training tokens, V of them distinct::

    P(w)     = (c(w) + 1) / (N + V + 1)
    P(w | v) = max(c(v w) - D, 0) / c(v)  +  D * successors(v) / c(v) * P(w)

The model is not pruned, so it grows with the corpus and is never loaded in full on one machine. It
is sharded by context, with one file per shard in the shared folder. Scoring routes each bigram to
the task that has memory-mapped its shard, then sums the partial results per document. Frequent
contexts are split across several shards by the second word.

Null text is treated as empty and has only the end token. Long texts are not truncated. Duplicate
rows all count in training. Each row is scored on its own text, even if ids are null or duplicated.
Empty input produces empty output, and a model fitted on empty input gives every text probability 1.
Other columns are ignored, regardless of their names.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, xxhash64

from hearthbook.llm.support import bloom, packets
from hearthbook.llm.support.ngram_trie import (
    STEPS_PER_DECADE,
    Trie,
    quantise_probabilities,
)
from hearthbook.llm.support.ngrams import (
    RaggedArray,
    chunk_texts,
    hash_to_slots,
    hash_words,
)
from hearthbook.llm.support.packets import Columns, ShardRouter
from hearthbook.llm.support.sharing import BroadcastValue
from hearthbook.operators.joins import join_dimension
from hearthbook.sizes import partitions_for
from hearthbook.sources.folders import materialize, new_scratch_folder

DISCOUNT = 0.87

# Building a shard takes about 100 bytes of memory per token.
TOKENS_PER_SHARD = 2**21

_CHUNK_BYTES = 6 * 2**20
_LOOKUP_BATCH_SIZE = 2**14

# This is the highest set bit of every hash, so hashes never collide with frequent-word ranks.
_HASH_OFFSET = 2**62
_END_TOKEN = _HASH_OFFSET

# A word is frequent if its count exceeds the total token count divided by this value, which
# therefore also bounds the number of frequent words.
_MAX_FREQUENT_WORDS = 2**22

# Sum logarithms in fixed point so that the result does not depend on summation order.
_FIXED_POINT_SCALE = 2**32

_NULL_ID = -(2**63)

# The index of the document id column in a lookup request, and the columns of a lookup response.
_IDS = 2
_DOCUMENT_KEY = ["id", "variant"]
_SUM_COLUMNS = [*_DOCUMENT_KEY, "tokens", "unknown", "log_counts", "cost"]


@dataclass(frozen=True)
class Lexicon:
    """Corpus totals and the ``hashes`` and ``counts`` of frequent words, broadcast to all tasks.

    Frequent words are encoded by rank instead of hash. This does not affect results, but makes
    packets much smaller and identifies the words that must be split across shards.
    """

    tokens: int
    distinct: int
    shards: int
    hashes: np.ndarray
    counts: np.ndarray

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return add-one smoothed unigram probabilities for the given word counts."""
        return (counts + 1) / (self.tokens + self.distinct + 1)

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Encode frequent words by rank and all other words by hash."""
        ranks = pd.Index(self.hashes).get_indexer(hashes)
        return np.where(ranks >= 0, ranks, hashes)

    def known_counts(self, codes: np.ndarray) -> np.ndarray:
        """Return the count of each frequent word, and 0 for all other words."""
        return np.r_[self.counts, 0].take(codes, mode="clip")

    def slices(self, codes: np.ndarray) -> np.ndarray:
        """Return how many shards each word spans, so that it fills at most a quarter of any."""
        required_shards = self.known_counts(codes) * (
            4 * self.shards / max(self.tokens, 1)
        )
        return np.ceil(required_shards).clip(1, self.shards).astype(np.int64)

    def route(self, encoded_column: int | None = None) -> ShardRouter:
        """Return a router for the model's shards."""
        return ShardRouter(self.shards, encoded_column)

    def dealt(self, rows: Columns, encoded_column: int | None = None) -> pa.RecordBatch:
        """Partition rows into per-shard packets by the word in the first column.

        The second column holds the bigram's other word, which is used to salt frequent words.
        """
        codes, paired_codes = rows[:2]
        shard_ids = (
            hash_to_slots(codes.view(np.uint64), 32) + paired_codes % self.slices(codes)
        ) % self.shards
        return self.route(encoded_column).dealt(shard_ids, rows)


@dataclass(frozen=True)
class BigramModel:
    """A fitted model: the lexicon, the trie folder, and a mask of shards that contain bigrams."""

    lexicon: Lexicon
    folder: str
    is_filled: np.ndarray


def fit(
    docs: DataFrame,
    text: str = "text",
    discount: float = DISCOUNT,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> BigramModel:
    """Count all words and bigrams, and write the tries to the shared folder.

    Bigrams are shuffled twice: first by second word, to attach that word's count, and then by
    context. Shard writes are idempotent, so tasks can safely be retried.
    """
    spark = docs.sparkSession
    texts_df = docs.select(col(text).alias("text"))
    lexicon = _build_lexicon(texts_df, tokens_per_shard)
    shared = BroadcastValue(spark, lexicon)
    folder = new_scratch_folder(spark, "language_model").qualified().path

    by_next_word_df = texts_df.mapInArrow(
        partial(_count_bigrams, shared), packets.SCHEMA
    )
    by_context_df = lexicon.route().gather(
        by_next_word_df, partial(_reshard_by_context, shared)
    )
    build_shard = partial(_build_shard, shared, discount, folder)
    built_shards = (
        lexicon.route().gather(by_context_df, build_shard, "shard long").toArrow()
    )
    return BigramModel(
        lexicon, folder, np.isin(np.arange(lexicon.shards), built_shards["shard"])
    )


def score(
    docs: DataFrame, model: BigramModel, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each row's integer id, ``n_tokens``, ``n_known``, ``unigram_score`` and ``score``.

    A token is known if it occurred in the training data. The scores are log10 probabilities of the
    text under the exact unigram model and the quantised bigram model, respectively.
    """
    input_df = docs.select(
        col(doc_id).cast("long").alias("given_id"), col(text).alias("text")
    )
    unique_df, candidates_df = _split_by_id_uniqueness(
        input_df.withColumn("id", coalesce("given_id", lit(_NULL_ID)))
    )
    texts_df = unique_df.union(candidates_df.distinct()).select(*_DOCUMENT_KEY, "text")
    join_key = struct(*_DOCUMENT_KEY).alias("key")
    sums_df = materialize(
        _compute_document_sums(
            texts_df, model, ShardRouter(partitions_for(docs))
        ).select(join_key, "*")
    )
    scored_df = join_dimension(
        unique_df.union(candidates_df).select("given_id", join_key),
        sums_df,
        "key",
        "inner",
    )

    num_tokens = col("tokens")
    normaliser = log10(model.lexicon.tokens + model.lexicon.distinct + 1)
    return scored_df.select(
        col("given_id").alias(doc_id),
        num_tokens.alias("n_tokens"),
        (num_tokens - col("unknown")).alias("n_known"),
        (col("log_counts") / _FIXED_POINT_SCALE - num_tokens * normaliser).alias(
            "unigram_score"
        ),
        (-col("cost") / STEPS_PER_DECADE).alias("score"),
    )


def _split_by_id_uniqueness(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a guaranteed unique ``id`` and duplicate candidates.

    Both get a ``variant`` column. Only candidates need a content hash to distinguish their texts.
    Unique rows get zero, which takes no space in a packet.
    """
    unique_df, candidates_df = bloom.split(
        df, "id", bloom.build_duplicate_filter(df, "id", df.count())
    )
    content_hash = xxhash64("given_id", "text")
    return unique_df.withColumn("variant", lit(0)), candidates_df.withColumn(
        "variant", content_hash
    )


def _compute_document_sums(
    texts_df: DataFrame, model: BigramModel, by_document: ShardRouter
) -> DataFrame:
    """Return ``_SUM_COLUMNS`` for each document, aggregated over all shards' lookup responses."""
    shared = BroadcastValue(texts_df.sparkSession, model)
    requests_df = texts_df.mapInArrow(
        partial(_emit_lookup_requests, shared), packets.SCHEMA
    )
    process_requests = partial(_process_lookup_requests, shared, by_document)
    responses_df = model.lexicon.route(_IDS).gather(
        requests_df, process_requests, whole=False
    )
    return by_document.gather(
        responses_df,
        _merge_partial_sums,
        ", ".join(f"{name} long" for name in _SUM_COLUMNS),
    )


def _build_lexicon(texts_df: DataFrame, tokens_per_shard: int) -> Lexicon:
    word_counts_df = materialize(
        texts_df.mapInArrow(_count_words, "hash long, count long")
        .groupBy("hash")
        .agg(F.sum("count").alias("count"))
    )
    num_tokens, vocab_size = word_counts_df.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    frequent_words = word_counts_df.where(
        col("count") > max(1, num_tokens / _MAX_FREQUENT_WORDS)
    ).toArrow()
    ranked = frequent_words.sort_by([("count", "descending"), ("hash", "ascending")])
    num_shards = max(1, ceil(num_tokens / tokens_per_shard))
    return Lexicon(
        num_tokens,
        vocab_size,
        num_shards,
        ranked["hash"].to_numpy(),
        ranked["count"].to_numpy(),
    )


def _tokens(texts: list[bytes]) -> RaggedArray:
    """Return each text's token hashes, end token first, so each is the context of the next."""
    words = hash_words([text.lower() for text in texts])
    hashes = (words.values >> np.uint64(2)).view(np.int64) | _HASH_OFFSET
    return RaggedArray(np.insert(hashes, words.starts(), _END_TOKEN), words.counts + 1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in chunk_texts(batch["text"], _CHUNK_BYTES):
            hashes, counts = np.unique(_tokens(texts).values, return_counts=True)
            yield pa.record_batch({"hash": hashes, "count": counts})


def _count_bigrams(
    shared: BroadcastValue, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield (second word, context, count) rows, sharded by second word."""
    lexicon = shared.value
    for batch in batches:
        for texts in chunk_texts(batch["text"], _CHUNK_BYTES):
            contexts = lexicon.codes(_tokens(texts).values)
            rows = packets.sum_by_key(
                [np.roll(contexts, -1), contexts, np.ones_like(contexts)], keys=2
            )
            yield lexicon.dealt(rows)


def _reshard_by_context(
    shared: BroadcastValue, _: int, received: Iterator[Columns]
) -> list[pa.RecordBatch]:
    """Return (context, second word, count, second word's count if rare) rows, sharded by context.

    When a context is split across shards, no slice sees all its successors. Each slice therefore
    also gets a metadata row, marked by a negative second word, whose count is the number of
    successors seen in this shard.
    """
    lexicon = shared.value
    next_words, contexts, counts = packets.sum_stream_by_key(received, keys=2)
    _, starts, lengths = np.unique(next_words, return_index=True, return_counts=True)
    rare_counts = np.repeat(np.add.reduceat(counts, starts), lengths) * (
        next_words >= _HASH_OFFSET
    )

    split_contexts, successor_counts = np.unique(
        contexts[lexicon.slices(contexts) > 1], return_counts=True
    )
    num_slices = lexicon.slices(split_contexts)
    sentinels = -1 - np.arange(num_slices.sum())
    metadata_rows = (
        np.repeat(split_contexts, num_slices),
        sentinels,
        np.repeat(successor_counts, num_slices),
        0 * sentinels,
    )
    rows = packets.sum_stream_by_key(
        [[contexts, next_words, counts, rare_counts], metadata_rows], keys=2
    )
    return [lexicon.dealt(rows)]


def _build_shard(
    shared: BroadcastValue,
    discount: float,
    folder: str,
    shard: int,
    received: Iterator[Columns],
) -> list[pa.RecordBatch]:
    lexicon = shared.value
    contexts, next_words, counts, rare_counts = packets.sum_stream_by_key(
        received, keys=2
    )
    is_bigram = next_words >= 0
    positions, words = pd.factorize(np.r_[contexts, next_words[is_bigram]], sort=True)
    context_idx, next_idx = np.split(positions, [len(contexts)])
    global_successor_counts = np.bincount(
        context_idx[~is_bigram], counts[~is_bigram], len(words)
    )
    context_idx = context_idx[is_bigram]
    counts = counts[is_bigram]
    successor_counts = np.maximum(
        global_successor_counts, np.bincount(context_idx, minlength=len(words))
    )

    # Every token has a successor, so a rare context's bigram counts sum to its unigram count.
    word_counts = np.bincount(context_idx, counts, len(words)).astype(np.int64)
    word_counts[next_idx] = rare_counts[is_bigram]
    word_counts = np.maximum(word_counts, lexicon.known_counts(words))

    unigram_probs = lexicon.probabilities(word_counts)
    backoffs = np.where(
        successor_counts > 0, discount * successor_counts / word_counts, 1
    )
    bigram_probs = (counts - discount) / word_counts[context_idx] + backoffs[
        context_idx
    ] * unigram_probs[next_idx]
    trie = Trie.build(
        words,
        word_counts,
        unigram_probs,
        backoffs,
        (context_idx, next_idx, bigram_probs),
    )
    trie.save(_shard_path(folder, shard))
    return [pa.record_batch({"shard": [shard]})]


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard}.arrow"


def _emit_lookup_requests(
    shared: BroadcastValue, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield (context, second word, id, variant, occurrences) rows, sharded by context."""
    lexicon = shared.value.lexicon
    for batch in batches:
        doc_keys = np.array([batch[name].to_numpy() for name in _DOCUMENT_KEY])
        for texts in chunk_texts(batch["text"], _CHUNK_BYTES):
            tokens = _tokens(texts)
            contexts = lexicon.codes(tokens.values)
            rows = [
                contexts,
                np.roll(contexts, -1),
                tokens.owners(),
                np.ones_like(contexts),
            ]
            *bigrams, doc_idx, occurrences = packets.sum_by_key(rows, keys=3)
            yield lexicon.dealt(
                [*bigrams, *doc_keys.take(doc_idx, axis=1), occurrences], _IDS
            )
            doc_keys = doc_keys[:, len(texts) :]


def _process_lookup_requests(
    shared: BroadcastValue,
    by_document: ShardRouter,
    shard: int,
    received: Iterator[Columns],
) -> list[pa.RecordBatch]:
    """Return partial ``_SUM_COLUMNS`` for this shard's bigram lookups, partitioned by document."""
    model = shared.value
    trie = (
        Trie.open(_shard_path(model.folder, shard)) if model.is_filled[shard] else None
    )
    unknown_cost = int(quantise_probabilities(model.lexicon.probabilities(0)))

    def compute_partial_sums(requests: Columns) -> Columns:
        contexts, next_words, ids, variants, occurrences = requests
        doc_idx, doc_keys = pd.factorize(ids ^ variants)
        representative_idx = np.empty_like(doc_keys)
        representative_idx[doc_idx] = np.arange(len(doc_idx))
        counts, costs = (
            _look_up_bigrams(trie, contexts, next_words)
            if trie
            else (0 * occurrences, 0 * occurrences)
        )
        log_counts = np.rint(np.log10(counts + 1) * _FIXED_POINT_SCALE).astype(np.int64)
        totals = np.zeros((4, len(doc_keys)), np.int64)
        measures = (
            1,
            counts == 0,
            log_counts,
            np.where(counts == 0, unknown_cost, costs),
        )
        for total, measure in zip(totals, measures):
            np.add.at(total, doc_idx, measure * occurrences)
        return [ids[representative_idx], variants[representative_idx], *totals]

    rows = packets.sum_stream_by_key(
        map(compute_partial_sums, packets.rebatch(received, _LOOKUP_BATCH_SIZE)), keys=2
    )
    shard_ids = (
        hash_to_slots((rows[0] ^ rows[1]).view(np.uint64), 32) % by_document.shards
    )
    return [by_document.dealt(shard_ids, rows)]


def _look_up_bigrams(
    trie: Trie, contexts: np.ndarray, next_words: np.ndarray
) -> Columns:
    """Return each bigram's context count and cost contribution. Input must be sorted by context.

    Every token appears once as a context, where its unigram cost is counted. On top of that, a
    bigram adds only an adjustment for its second word: the back-off cost if the bigram is unseen,
    or otherwise the bigram cost minus that word's unigram cost.
    """
    starts = np.flatnonzero(np.diff(contexts, prepend=-1))
    context_idx = trie.find(contexts[starts])
    run_lengths = np.diff(starts, append=len(contexts))
    is_known = np.repeat(context_idx >= 0, run_lengths)
    context_idx, run_lengths = (
        context_idx[context_idx >= 0],
        run_lengths[context_idx >= 0],
    )

    next_idx = trie.find(next_words[is_known])
    bigram_idx = trie.find_bigrams(context_idx, run_lengths, next_idx)
    has_bigram = bigram_idx >= 0
    cost_deltas = np.repeat(trie.backoff_costs[context_idx], run_lengths).astype(
        np.int64
    )
    cost_deltas[has_bigram] = trie.bigram_costs[bigram_idx[has_bigram]]
    cost_deltas[has_bigram] -= trie.word_costs[next_idx[has_bigram]]

    counts, costs = np.zeros((2, len(contexts)), np.int64)
    counts[is_known] = np.repeat(trie.count(context_idx), run_lengths)
    costs[is_known] = np.repeat(trie.word_costs[context_idx], run_lengths) + cost_deltas
    return counts, costs


def _merge_partial_sums(_: int, received: Iterator[Columns]) -> list[pa.RecordBatch]:
    return [pa.record_batch(packets.sum_stream_by_key(received, keys=2), _SUM_COLUMNS)]
