"""Run streaming queries with the ``availableNow`` trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.plans.warehouse import Warehouse

Sink = Callable[[DataFrame, str], None]


def run_available_now(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    sink: Sink,
    mode: str = "append",
) -> None:
    """Pass all data that has arrived since the last run to ``sink``, then stop.

    After a crash, Spark replays the uncommitted micro-batch under the same batch name. Stored tables
    deduplicate on that name, which gives exactly-once delivery.
    """
    query = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(
            lambda batch_df, batch_id: sink(batch_df, f"{name}-{batch_id:06d}")
        )
        .option("checkpointLocation", (warehouse.root / "checkpoints" / name).uri)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
