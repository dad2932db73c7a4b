"""Write a stream to a stored table in micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hearthbook.sources.warehouse import Warehouse


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. By default, the stream processes all available data and then stops.

    With an ``interval`` such as ``"1 minute"`` it keeps running. ``files_per_batch`` splits a large
    backlog into several micro-batches.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    warehouse: Warehouse,
    checkpoint_name: str,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch, with a label that is stable across replays.

    The label includes the query ID stored in the checkpoint. If the checkpoint is lost, the stream
    restarts with new labels, so its first batches are not mistaken for already committed ones.
    """

    def process_with_label(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{query_id}-{batch_id}")

    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode(output_mode)
        .option(
            "checkpointLocation",
            warehouse.root.child(f"_checkpoints/{checkpoint_name}").path,
        )
        .foreachBatch(process_with_label)
        .trigger(**trigger_options)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
