"""Mixing sources to target weights, in shards that each look like the whole mix.

The mix's words are shared among the sources by weight, up to a number of epochs of each. A source's
documents are put in a seeded order, repeated as needed, and cut into blocks of equal word count
until its target is reached. A splitting tree divides those exact block quotas among the shards;
each shard draws its own permuted blocks and shuffles them locally. Everything runs on built-in
functions.

Documents are taken whole, however long. Short ones make up for what the long ones miss, so a source
usually comes within half a short document of its target, and always within one document. A null
text has no words, and a document without words is never taken. A null source is a source of its
own, ranked last. Rows equal in id, text and source count as one document; ids may otherwise be null
or repeated. An empty table gives an empty mix. Other columns are carried along whatever their
names. Reruns agree, however the input is partitioned.

One row per source, but nothing per document, passes through a single task.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from hearthbook.functions.choices import map_lookup
from hearthbook.functions.measures import total
from hearthbook.llm.support.splitting_tree import assign_blocks_to_shards
from hearthbook.llm.support.text import document_key, word_count
from hearthbook.operators.groups import first_per_group
from hearthbook.operators.joins import join_dimension
from hearthbook.sources.folders import materialize

# A source's order is cut into this power of two of stretches, so no task sorts a whole source.
_RANGE_BITS = 12


@dataclass(frozen=True)
class MixConfig:
    """The mix holds ``share`` times the corpus's words, and no source over ``max_epochs`` times."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    blocks_per_shard: int = 512
    seed: int = 0


def round_robin_weights(*weights: float) -> Column:
    """These weights in turn, for the sources in code point order."""
    return get(array(*map(lit, weights)), col("rank") % len(weights))


def weights_by_source(weights: Mapping[str, float], otherwise: float = 0) -> Column:
    """Weights by the name of the source."""
    return coalesce(map_lookup("source.name", weights), lit(otherwise))


def mix(
    docs: DataFrame,
    weights: Column,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    recipe: MixConfig = MixConfig(),
    shard_column: str | None = None,
) -> DataFrame:
    """Each document's unchanged row as often as it is taken, and its shard if a column is named.

    A shard lies in one partition, in its shuffled order, ready to be written.
    """
    draws = _sample_documents(docs, weights, doc_id, text, source, recipe).filter(
        "shard IS NOT NULL"
    )
    keyed = docs.select(
        struct("*").alias("row"), document_key(doc_id, text, source).alias("key")
    )
    row = (
        col("row").withField(shard_column, col("shard")) if shard_column else col("row")
    )
    return (
        first_per_group(keyed, ["key"], [to_json(col("row").dropFields(text))])
        .join(draws, "key")
        .repartition("shard")
        .sortWithinPartitions("shard", xxhash64("epoch", "key", lit(recipe.seed)))
        .select(row.alias("row"))
        .select("row.*")
    )


def compute_document_usage(
    docs: DataFrame,
    weights: Column,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    recipe: MixConfig = MixConfig(),
) -> DataFrame:
    """What ``mix`` does with each document, without moving any text.

    Gives the id, the ``size`` in words, the ``source_size`` and ``target`` of its source, the words
    ``taken`` with repeats counted, and the ``shards`` that its copies go to.
    """
    return (
        _sample_documents(docs, weights, doc_id, text, source, recipe)
        .groupBy("key", "size", "source_size", "target")
        .agg(sort_array(collect_list("shard")).alias("shards"))
        .withColumn("taken", col("size") * F.size("shards"))
        .select(
            col("key.id").alias(doc_id),
            "size",
            "source_size",
            "target",
            "taken",
            "shards",
        )
    )


def _sample_documents(
    docs: DataFrame,
    weights: Column,
    doc_id: str,
    text: str,
    source: str,
    recipe: MixConfig,
) -> DataFrame:
    """Each document once without a ``shard``, and with one for each ``epoch`` that takes it."""
    sized = materialize(
        docs.select(
            document_key(doc_id, text, source).alias("key"),
            # Inside a struct, a null source joins like any other.
            struct(col(source).alias("name")).alias("source"),
            word_count(text).alias("size"),
        ).distinct()
    )
    sources = materialize(_compute_source_targets(sized, weights, recipe))
    blocks, words = sources.agg(total("quota"), total("source_size")).first()
    shards = max(1, ceil(blocks / recipe.blocks_per_shard))

    classed = sized.withColumn("is_long", col("size") > words / max(sized.count(), 1))
    placed = materialize(_with_shuffled_offsets(classed, sources, recipe.seed))
    block = least(floor(col("position") / recipe.block_words), col("quota") - 1)
    dealt = (
        _explode_epochs(placed)
        .withColumn("block", block)
        .join(
            assign_blocks_to_shards(sources, blocks, shards, recipe.seed),
            ["rank", "block"],
        )
    )
    return dealt.unionByName(placed, allowMissingColumns=True)


def _explode_epochs(placed: DataFrame) -> DataFrame:
    """Each document once per ``epoch`` that takes it, with its ``position`` in the source's words.

    The last epoch takes about the same share of the long documents and of the short ones. The short
    ones make up for what the long ones miss, which err to the side where that is easier.
    """
    offset = col("offset")
    size = col("size")
    is_long = col("is_long")
    whole_epochs = floor(try_divide("target", "source_size"))
    rest = col("target") - whole_epochs * col("source_size")
    share = try_divide(rest, "source_size")
    middle = offset + size / 2

    long_aim = share * col("class_size")
    is_long_and_taken = is_long & (offset + size * (1 - share) < long_aim)
    short_aim = F.max(rest) - total("size", where=is_long_and_taken)
    aims = materialize(placed.groupBy("rank").agg(short_aim.alias("short_aim")))
    aim = when(is_long, long_aim).otherwise(col("short_aim"))
    epochs = whole_epochs + (is_long_and_taken | (~is_long & (middle < aim))).cast(
        "int"
    )

    # Both classes are spread over the whole epoch, so that its blocks are alike.
    in_epoch = when(col("epoch") == whole_epochs, middle * rest / aim).otherwise(
        middle * col("source_size") / col("class_size")
    )
    return (
        join_dimension(placed, aims, "rank", "inner")
        .filter((size > 0) & (epochs > 0))
        .withColumn("epoch", explode(sequence(lit(0), epochs - 1)))
        .withColumn("position", col("epoch") * col("source_size") + in_epoch)
    )


def _compute_source_targets(
    sized: DataFrame, weights: Column, recipe: MixConfig
) -> DataFrame:
    """Each source's ``target`` in words and ``quota`` in blocks.

    Sources reach their cap in order of cap over weight. For each source, suppose that all before it
    are capped and the rest share what is left; the most words per weight that this gives is right.
    """
    by_name = Window.orderBy(asc_nulls_last("source.name"))
    by_filling = Window.orderBy(try_divide("cap", "weight").asc_nulls_last(), "rank")
    so_far = by_filling.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    cap, weight = col("cap"), col("weight")
    words = F.sum("source_size").over(everything) * recipe.share
    words_left = words - (F.sum(cap).over(so_far) - cap)
    weight_left = F.sum(weight).over(everything) - (F.sum(weight).over(so_far) - weight)
    return (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("rank", row_number().over(by_name) - 1)
        .withColumns({"weight": weights, "cap": col("source_size") * recipe.max_epochs})
        .withColumn("level", when(weight > 0, words_left / weight_left).otherwise(0))
        .withColumn("target", least(cap, weight * F.max("level").over(everything)))
        .withColumn("quota", F.ceil(col("target") / recipe.block_words))
        .select("source", "rank", "source_size", "target", "quota")
    )


def _with_shuffled_offsets(
    sized: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add the source's figures, and the ``offset`` in words among its documents of the same class.

    The classes are the long and the short documents, and hold ``class_size`` words.
    """

    def words_before(group: list[str], *order: str) -> Column:
        in_order = Window.partitionBy(*group).orderBy(*order)
        earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
        return zeroifnull(F.sum("size").over(earlier))

    same_class = ["source", "is_long"]
    stretch = [*same_class, "stretch"]
    class_size = F.sum("size").over(Window.partitionBy(*same_class)).alias("class_size")
    ordered = sized.withColumn("lot", xxhash64("key", lit(seed))).withColumn(
        "stretch", shiftright("lot", 64 - _RANGE_BITS)
    )
    starts = (
        ordered.groupBy(*stretch)
        .agg(F.sum("size").alias("size"))
        .select(
            *stretch, words_before(same_class, "stretch").alias("start"), class_size
        )
        .join(sources, "source")
    )
    offset = col("start") + words_before(stretch, "lot", "key")
    return ordered.join(starts, stretch).withColumn("offset", offset)
