"""A fastText-style supervised text classifier using subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed to rows of an embedding table. A document is
represented by the average of its embeddings, which a softmax layer maps to the probability of label
1. Both layers are trained with stochastic gradient descent (SGD): in each epoch, a fixed number of
tasks each train on one shard of the sample, and their models are averaged. Scoring is a row-wise
map with no shuffle.

Null text is treated as empty. Every text, even an empty one, has an end-of-sequence (EOS) feature,
so every row gets a score. Long texts are not truncated. Identical texts get identical scores,
regardless of other columns, and empty input gives empty output. A model trained without any
labelled rows scores 0.5.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from hearthbook.llm.support.ngrams import (
    RaggedArray,
    byte_ngrams,
    chunk_texts,
    hash_to_slots,
    hash_words,
)
from hearthbook.llm.support.sampling import bounded_sample
from hearthbook.llm.support.sharing import BroadcastValue
from hearthbook.llm.support.text import null_to_empty
from hearthbook.operators.groups import first_per_group
from hearthbook.sources.folders import materialize

_BUCKET_BITS = 17
_EMBEDDING_DIM = 8
_NGRAM_LENGTHS = (2, 4)

# Weight of each feature group in the average. A text has about six times as many character n-grams
# as words or word bigrams, so the n-grams would otherwise dominate.
_FEATURE_WEIGHTS = np.array([1.0, 6.0, 6.0, 1.0, 1.0])


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_rows`` labelled rows are used, sampled by hash."""

    max_rows: int = 10_000
    epochs: int = 3
    workers: int = 4
    min_steps: int = 1000
    learning_rate: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class Classifier:
    """Model weights: one embedding per hash bucket and one output row per label (0 and 1)."""

    embeddings: np.ndarray
    output: np.ndarray

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Return the softmax probability of label 1 for each text.

        Averaging and the output layer are both linear, so each bucket is projected once instead of
        gathering the embeddings for every text.
        """
        bucket_margins = self.embeddings @ (self.output[1] - self.output[0])
        margins = []
        for feature_groups in map(_extract_features, chunk_texts(texts)):
            sums = [
                RaggedArray(bucket_margins.take(buckets), counts).sums()
                for buckets, counts in feature_groups
            ]
            margins.append(
                _FEATURE_WEIGHTS
                @ sums
                / (_FEATURE_WEIGHTS @ [group.counts for group in feature_groups])
            )
        return 0.5 + 0.5 * np.tanh(np.concatenate(margins) / 2)

    def step(
        self, buckets: np.ndarray, weights: np.ndarray, label: int, learning_rate: float
    ) -> None:
        """Run one SGD step on a document's cross-entropy loss, given its buckets and weights."""
        bucket_embeddings = self.embeddings.take(buckets, axis=0)
        hidden = weights @ bucket_embeddings
        logits = self.output @ hidden
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[label] -= 1
        self.embeddings[buckets] = bucket_embeddings - np.outer(
            weights, learning_rate * error @ self.output
        )
        self.output[:] -= np.outer(learning_rate * error, hidden)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    doc_id: str = "doc_id",
    text: str = "text",
    training: TrainingConfig = TrainingConfig(),
) -> Classifier:
    """Train a classifier on the full text of at most ``training.max_rows`` labelled documents.

    Null ids and labels other than 0 and 1 are ignored. Rows are deduplicated by id, keeping the
    lowest label and one of the texts.
    """
    valid_labels = (
        labels.select(col(doc_id).alias("id"), col(label).cast("int").alias("label"))
        .where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"))
    )
    sample_hash = xxhash64("id", lit(training.seed))
    sampled_labels = broadcast(
        bounded_sample(valid_labels, sample_hash, training.max_rows)
    )
    texts = docs.select(col(doc_id).alias("id"), null_to_empty(text).alias("text"))
    sample = materialize(
        first_per_group(texts.join(sampled_labels, "id"), ["id"], ["text"]).select(
            pmod(F.hash(sample_hash), lit(training.workers)).alias("worker"),
            "id",
            "text",
            "label",
        )
    )

    model = _init_classifier(training.seed)
    for epoch in range(training.epochs):
        broadcast_model = BroadcastValue(docs.sparkSession, model)
        worker_models = (
            sample.repartitionByRange(training.workers, "worker")
            .groupBy("worker")
            .applyInArrow(
                _make_train_fn(broadcast_model, training, epoch),
                "embeddings binary, output binary",
            )
            .collect()
        )
        if worker_models:
            model = Classifier(
                *(_average_layers(layers) for layers in zip(*worker_models))
            )
    return model


def score(docs: DataFrame, model: Classifier, text: str = "text") -> DataFrame:
    """Add or overwrite the ``score`` column with the predicted probability of label 1."""
    broadcast_model = BroadcastValue(docs.sparkSession, model)

    def predict_proba(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.chances(texts))

    return docs.withColumn("score", arrow_udf(predict_proba, "double")(text))


def _init_classifier(seed: int) -> Classifier:
    """Create a model with zero embeddings, so buckets unseen in training carry no signal."""
    output = np.random.default_rng(seed).standard_normal(
        (2, _EMBEDDING_DIM), np.float32
    )
    return Classifier(np.zeros((2**_BUCKET_BITS, _EMBEDDING_DIM), np.float32), output)


def _average_layers(layers: tuple[bytes, ...]) -> np.ndarray:
    """Average a layer across workers, sorting first so float sums do not depend on task order."""
    weights = [np.frombuffer(layer, np.float32) for layer in sorted(layers)]
    return np.mean(weights, axis=0).reshape(-1, _EMBEDDING_DIM)


def _make_train_fn(
    broadcast_model: BroadcastValue, training: TrainingConfig, epoch: int
) -> Callable[[pa.Table], pa.Table]:
    def train(shard: pa.Table) -> pa.Table:
        model = Classifier(
            broadcast_model.value.embeddings.copy(), broadcast_model.value.output.copy()
        )
        # Make multiple passes over a small shard, since one pass would barely update the model.
        steps = max(len(shard), training.min_steps)
        row_indices = np.random.default_rng([training.seed, epoch]).permutation(
            steps
        ) % len(shard)
        progress = (epoch + np.arange(steps) / steps) / training.epochs
        shard = shard.sort_by("id")
        bags = [
            bag
            for texts in chunk_texts(shard["text"].combine_chunks())
            for bag in _iter_feature_bags(texts)
        ]
        labels = shard["label"].to_numpy()
        for index, learning_rate in zip(
            row_indices, (training.learning_rate * (1 - progress)).tolist()
        ):
            model.step(*bags[index], labels[index], learning_rate)
        return pa.table(
            {name: [layer.tobytes()] for name, layer in vars(model).items()}
        )

    return train


def _iter_feature_bags(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct hash buckets and their normalised feature weights."""
    for feature_groups in zip(*(group.split() for group in _extract_features(texts))):
        codes, buckets = pd.factorize(np.concatenate(feature_groups, dtype=np.int32))
        weights = np.bincount(
            codes, np.repeat(_FEATURE_WEIGHTS, list(map(len, feature_groups)))
        )
        yield buckets, (weights / weights.sum()).astype(np.float32)


def _extract_features(texts: list[bytes]) -> list[RaggedArray]:
    """Return the hash buckets for the EOS token, words, word bigrams and each n-gram length."""
    eos_tokens = RaggedArray(
        np.ones(len(texts), np.uint64), np.ones(len(texts), np.int64)
    )
    words = hash_words(texts)
    # Hash each bigram as the difference of its word hashes, so all repeated-word bigrams such as
    # "buy buy" share one embedding and are recognised even for out-of-vocabulary words.
    is_same_text = np.diff(words.owners()) == 0
    bigrams = RaggedArray(
        np.diff(words.values)[is_same_text], np.maximum(words.counts - 1, 0)
    )
    feature_groups = [
        eos_tokens,
        words,
        bigrams,
        *map(partial(byte_ngrams, texts), _NGRAM_LENGTHS),
    ]
    return [
        RaggedArray(hash_to_slots(values, _BUCKET_BITS), counts)
        for values, counts in feature_groups
    ]
