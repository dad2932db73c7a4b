"""Connected-component grouping of duplicates, linked accounts and merchant aliases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    explode,
    left,
    length,
    lit,
    min_by,
    octet_length,
    overlay,
    sequence,
    sha2,
    struct,
    substr,
    to_json,
    when,
    xxhash64,
)

from hearthbook.functions.measures import row_count
from hearthbook.functions.text import sha256_digest, folded
from hearthbook.functions.transactions import PRINTED_FIELDS
from hearthbook.operators.components import (
    connected_components,
    build_shared_key_edges,
    with_component,
)
from hearthbook.operators.groups import union_by_name, with_group_summary
from hearthbook.operators.households import with_household
from hearthbook.sizes import shuffle_partitions
from hearthbook.sources.folders import materialize
from hearthbook.vocabulary import HOUSEHOLD, DEDUP_KEY

# Number of characters per block in the wildcard patterns used for typo matching.
_BLOCK_SIZE = 64


def find_duplicate_chains(keyed_df: DataFrame) -> DataFrame:
    """Return dedup keys that identify the same transaction as another key, with their group."""
    components = connected_components(
        build_shared_key_edges(_candidate_fingerprints(keyed_df), DEDUP_KEY, "look")
    )
    aggregations = {"group_key": F.min("node"), "group_size": row_count()}
    groups = with_group_summary(components, ["component"], "node", aggregations)
    return groups.select(col("node").alias(DEDUP_KEY), *aggregations)


def group_linked_accounts(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Assign each account to a group of accounts linked by matched settlements and transfers."""
    account_links = materialize(
        ledger.filter("source_name IS NOT NULL")
        .select("source_name", "matched_group_id")
        .distinct()
    )
    edges = build_shared_key_edges(
        account_links.filter("matched_group_id != ''"),
        "source_name",
        "matched_group_id",
    )
    members = materialize(
        with_component(
            account_links.select("source_name").distinct(), "source_name", edges
        )
    )
    households = (
        with_household(members, accounts).select("component", HOUSEHOLD).distinct()
    )
    aggregations = {
        "group_name": F.min("source_name"),
        "group_size": count("source_name"),
        "household_count": count(HOUSEHOLD),
    }
    return (
        with_group_summary(
            union_by_name([members, households]),
            ["component"],
            "source_name",
            aggregations,
        )
        .filter("source_name IS NOT NULL")
        .select("source_name", *aggregations)
    )


def resolve_merchant_aliases(ledger: DataFrame, min_typo_length: int = 6) -> DataFrame:
    """Map each merchant spelling to the most frequent spelling in its alias group.

    Spellings are grouped if they differ only in case, character width and whitespace. Normalized
    names of at least ``min_typo_length`` characters are also linked if their edit distance is 1.
    """
    spellings = materialize(
        ledger.filter("merchant_raw IS NOT NULL")
        .groupBy("merchant_raw")
        .agg(row_count().alias("txn_count"))
        .withColumn("form", folded("merchant_raw", separator=""))
        .filter("form != ''")
        .withColumn("node", _hash_if_long(col("form")))
    )
    normalized_names = (
        spellings.filter(length("form") >= min_typo_length)
        .select("node", "form")
        .distinct()
    )
    members = with_component(spellings, "node", _one_edit_edges(normalized_names))
    most_frequent_first = struct(-col("txn_count"), "merchant_raw")
    aggregations = {
        "canonical_merchant": min_by("merchant_raw", most_frequent_first),
        "alias_count": row_count(),
    }
    groups = with_group_summary(members, ["component"], "merchant_raw", aggregations)
    return groups.select("merchant_raw", "txn_count", *aggregations)


def _candidate_fingerprints(keyed_df: DataFrame) -> DataFrame:
    """Return the dedup key and a digest of ``PRINTED_FIELDS`` for each potential duplicate.

    Few transactions have more than one key. Prefiltering on a 64-bit hash avoids shuffling the
    text columns of all the others. A hash collision only adds a false-positive candidate.
    """
    hashed_df = keyed_df.withColumn("fingerprint", xxhash64(*PRINTED_FIELDS))
    shared_fingerprints = materialize(
        hashed_df.groupBy("fingerprint")
        .agg((F.min(DEDUP_KEY) != F.max(DEDUP_KEY)).alias("is_shared"))
        .filter("is_shared")
    )
    digest = sha256_digest(to_json(struct(*PRINTED_FIELDS)))
    candidates = hashed_df.join(shared_fingerprints, "fingerprint", "left_semi").select(
        DEDUP_KEY, digest.alias("look")
    )
    return materialize(candidates.distinct())


def _one_edit_edges(normalized_names: DataFrame) -> DataFrame:
    """Build edges connecting names that differ by one insertion, deletion or substitution.

    Each name is expanded into wildcard patterns, with a space either replacing each character
    (``added`` = 0) or inserted at each position (``added`` = 1). Two names share a pattern if and
    only if their edit distance is 1, so no pairwise comparison is needed. A pattern matches at
    most one name per character of the alphabet.

    Only the block containing the wildcard is expanded. Long prefixes and suffixes are hashed once
    per block, which keeps very long names cheap to process.
    """
    added, start = col("added"), col("start")

    def explode_positions(col_name: str, step: int) -> Column:
        return explode(sequence(lit(1), length(col_name) + added, lit(step)))

    prefix = left("form", start - 1)
    suffix = substr("form", start + _BLOCK_SIZE - added)
    pattern_window = Window.partitionBy("block", "around")
    return (
        # Repartition first: Spark would size tasks by the input rows, not the exploded patterns.
        normalized_names.repartition(
            shuffle_partitions(normalized_names.sparkSession), "node"
        )
        .withColumn("added", explode(lit([0, 1])))
        .withColumn("start", explode_positions("form", _BLOCK_SIZE))
        .withColumn(
            "around", concat_ws(" ", _hash_if_long(prefix), _hash_if_long(suffix))
        )
        .withColumn("block", substr("form", start, _BLOCK_SIZE - added))
        .withColumn("gap", explode_positions("block", 1))
        .withColumn("block", overlay("block", lit(" "), "gap", 1 - added))
        .select("node", F.min("node").over(pattern_window).alias("neighbour"))
        .filter("node != neighbour")
    )


def _hash_if_long(text: Column) -> Column:
    """Replace long text with a tab-prefixed hash. Normalized names never contain whitespace."""
    hashed = concat(lit("\t"), sha2(text, 256))
    return when(octet_length(text) > 128, hashed).otherwise(text)
