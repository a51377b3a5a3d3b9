"""Raw purchase and sign-up batches ingested as streams.

Each micro-batch is applied with the batch ingestion of ``tiffin.sources.ingest``: the stored
tables are their own ledger of applied ``(batch_id, row_no)`` lines, so a line re-delivered in a
later micro-batch, or a micro-batch replayed after a restart, is not applied twice. The stream's
checkpoint records which input files were consumed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from tiffin.sources.ingest import (
    appended_member_lines,
    appended_purchase_lines,
    apply_member_lines,
    apply_purchase_lines,
)
from tiffin.sources.store import TableStore
from tiffin.streaming.sinks import run_available


def _apply_stream(
    store: TableStore, lines: DataFrame, checkpoint: str, apply: Callable[[TableStore, DataFrame], None]
) -> None:
    query = (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, epoch_id: apply(replace(store, spark=batch.sparkSession), batch))
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def stream_purchase_batches(store: TableStore, purchase_inserts: DataFrame, checkpoint: str) -> DataFrame:
    """Apply streamed raw purchase lines once each; return every line applied so far."""
    _apply_stream(store, purchase_inserts, checkpoint, apply_purchase_lines)
    return appended_purchase_lines(store)


def stream_member_batches(store: TableStore, member_inserts: DataFrame, checkpoint: str) -> DataFrame:
    """Apply streamed sign-ups with one membership per user; return every line accepted so far.

    Users accepted in earlier micro-batches stay blocked, as the stored table has them.
    """
    _apply_stream(store, member_inserts, checkpoint, apply_member_lines)
    return appended_member_lines(store)
