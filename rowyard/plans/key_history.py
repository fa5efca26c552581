"""Route messages by the key assigned to their publisher as of the publish time."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rowyard.operators.fanout import fan_out, build_rows_by_tag
from rowyard.operators.intermediate import materialize
from rowyard.operators.ordered import as_of_join
from rowyard.routes import NARROW
from rowyard.session import cached
from rowyard.sinks.router import Flush, write_flush
from rowyard.sinks.warehouse import Warehouse
from rowyard.sources.messages import attribute
from rowyard.sources.tables import read_table, stream_table
from rowyard.streaming.flushes import FLUSH_INTERVAL, start_flushes
from rowyard.streaming.redeliveries import deduplicate_messages


def with_assignment(messages: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Join each message to its key assignment as of publish time. The latest entry breaks ties."""
    history_df = assignments_df.select(
        "publisher_id", "valid_from", "assignment_id", "route_key"
    )
    return as_of_join(
        messages, history_df, ["publisher_id"], "publish_ts", "valid_from"
    )


def start_key_history_job(
    messages: DataFrame,
    read_assignments: Callable[[], DataFrame],
    warehouse: Warehouse,
    job: str = "key-history",
    flush_interval: timedelta | None = FLUSH_INTERVAL,
    remember_for: timedelta | None = None,
) -> StreamingQuery:
    """Append each deduplicated message to the table for its publisher's key, or reject it.

    Assignments are scanned once per micro-batch, so new ones take effect without a restart. They
    are filtered to the batch's publishers before the as-of join.
    """

    def write_batch(batch_df: DataFrame, flush: Flush) -> None:
        publishers_df = batch_df.select("publisher_id").distinct()
        assignments_df = materialize(
            read_assignments().join(publishers_df, "publisher_id", "left_semi")
        ).rows
        enriched_df = with_assignment(batch_df, assignments_df).selectExpr(
            "message_id AS id",
            "kind AS name",
            "route_key",
            "assignment_id AS _assignment_id",
        )
        with cached(enriched_df):
            write_flush(
                warehouse,
                fan_out(enriched_df, build_rows_by_tag([NARROW]), col("route_key")),
                flush,
            )

    projected_df = messages.select(
        "message_id", "publisher_id", "publish_ts", attribute("kind").alias("kind")
    )
    deduplicated_df = deduplicate_messages(projected_df, remember_for)
    return start_flushes(
        deduplicated_df, write_batch, warehouse.progress(job), flush_interval
    )


def route_by_key_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the key history job and return each message's destination dataset and assignment id."""
    warehouse = Warehouse.scratch(spark, [NARROW], lineage="_assignment_id bigint")
    start_key_history_job(
        stream_table(spark, data_dir, "inbound_messages"),
        partial(read_table, spark, data_dir, "key_assignments"),
        warehouse,
        flush_interval=None,
    ).awaitTermination()
    return warehouse.read_with_rejects(NARROW).selectExpr(
        "id", "name", "_dataset AS dataset", "_assignment_id AS assignment_id"
    )
