"""Streaming ingestion from the feed.

Rows are deduplicated against the stored table rather than streaming state, so arbitrarily late
readings are accepted and replaying a micro-batch after a crash is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set
from pyspark.sql.streaming import DataStreamWriter

from obsmart.model import FIRST_RESPONSES
from obsmart.operators.payloads import decode_payloads, deduplicate_readings
from obsmart.operators.relational import filter_new_rows
from obsmart.plans.ingest import OnError, load_responses
from obsmart.sources.scratch import cached
from obsmart.sources.warehouse import Warehouse, partition_date
from obsmart.streaming.feed import is_answer


def into_core(
    responses: DataFrame,
    warehouse: Warehouse,
    on_error: OnError = "quarantine",
    strict: bool = False,
) -> DataStreamWriter:
    """Create a writer that loads each micro-batch through staging into the core layer with `load_responses`."""

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        load_responses(warehouse, batch_df.filter(is_answer()), on_error, strict)

    return responses.writeStream.foreachBatch(load_batch)


def create_deduplicating_writer(
    responses: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Create a writer that appends only the first response for each reading, with all its staging columns."""

    def append_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(
            deduplicate_readings(decode_payloads(batch_df.filter(is_answer())))
        ) as deduplicated_df:
            stored_df = warehouse.read(
                FIRST_RESPONSES,
                days=deduplicated_df.agg(
                    collect_set(partition_date(FIRST_RESPONSES))
                ).first()[0],
            )
            warehouse.append(
                FIRST_RESPONSES,
                filter_new_rows(
                    deduplicated_df, stored_df, FIRST_RESPONSES.natural_key
                ),
                many_days=True,
            )

    return responses.writeStream.foreachBatch(append_batch)
