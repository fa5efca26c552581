"""Deduplicate redelivered messages across flushes and restarts."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit

from rowyard.functions.clock import to_interval_string


def deduplicate_locally(messages: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id`` within each Arrow batch, without a shuffle or state.

    Streaming ``dropDuplicates`` does no map-side aggregation, so without this step a burst of
    redeliveries of one message would all be shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["message_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return messages.mapInArrow(deduplicate_batches, messages.schema)


def with_arrival_watermark(
    stream: DataFrame, column_name: str, delay: timedelta
) -> DataFrame:
    """Add a watermarked processing-time column, which expires state without dropping late rows."""
    timestamped = stream.withColumn(column_name, current_timestamp())
    return timestamped.withWatermark(column_name, to_interval_string(delay))


def deduplicate_messages(
    messages: DataFrame, remember_for: timedelta | None = None
) -> DataFrame:
    """Deduplicate a stream by ``message_id``. Select the required columns beforehand.

    By default ids are retained indefinitely, so the state grows by one id per message. With
    ``remember_for``, an id expires that long after arrival. Expiry uses processing time, so late
    rows are not dropped in either mode.
    """
    locally_deduplicated = deduplicate_locally(messages)
    if remember_for is None:
        return locally_deduplicated.dropDuplicates(["message_id"])
    watermarked = with_arrival_watermark(
        locally_deduplicated, "arrived_ts", remember_for
    )
    return watermarked.dropDuplicatesWithinWatermark(["message_id"]).drop("arrived_ts")


def count_deliveries(
    messages: DataFrame, remember_for: timedelta | None = None
) -> DataFrame:
    """Return a stream where ``deliveries`` sums to total rows and ``messages`` to distinct ids."""
    one = lit(1).cast("bigint")
    zero = lit(0).cast("bigint")
    deliveries = messages.withColumns({"deliveries": one, "messages": zero})
    deduplicated = deduplicate_messages(messages, remember_for)
    return deliveries.unionByName(
        deduplicated.withColumns({"deliveries": zero, "messages": one})
    )
