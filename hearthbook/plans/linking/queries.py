"""Group linked transactions, accounts and merchants into connected components."""

from pyspark.sql import DataFrame, SparkSession

from hearthbook.operators import linking
from hearthbook.plans.books import DRY_RUN_CONFIG, PipelineContext, JobConfig


def duplicate_chains(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Find duplicates missed by deduplication as their ID, kind or sign changed between runs."""
    return linking.find_duplicate_chains(PipelineContext(spark, data_dir, setup).keyed)


def linked_account_groups(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Group accounts linked by settlements and transfers, and report the households they span."""
    ctx = PipelineContext(spark, data_dir, setup)
    return linking.group_linked_accounts(ctx.ledger, ctx.accounts)


def merchant_alias_groups(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Group each merchant's name variants so a single category rule can cover them all.

    Matching ignores case, character width and whitespace. Names of six or more characters may also
    differ by a typo, and matches are transitive. The most frequent variant is the canonical name.
    """
    return linking.resolve_merchant_aliases(
        PipelineContext(spark, data_dir, setup).ledger_values("merchant_raw")
    )
