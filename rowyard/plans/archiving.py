"""Archive raw messages to daily text files so that a backfill can rebuild the tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    map_entries,
    monotonically_increasing_id,
    sort_array,
)
from pyspark.sql.streaming import StreamingQuery

from rowyard.functions import strict_json
from rowyard.functions.clock import utc_day
from rowyard.session import new_scratch_path
from rowyard.sinks.router import Flush
from rowyard.sinks.table import Table, file_path
from rowyard.sinks.warehouse import rebalance_for_write
from rowyard.sources.archive import serialize_archive_line, string_map
from rowyard.sources.tables import stream_table
from rowyard.streaming.flushes import FLUSH_INTERVAL, start_flushes


def message_archive(spark: SparkSession, location: str) -> Table:
    """Return the archive table: one JSON envelope per line, partitioned by UTC publish date."""
    return Table(
        spark, location, "line_text string, _day date", ["_day"], file_format="text"
    )


def start_archiving(
    messages: DataFrame,
    archive: Table,
    flush_interval: timedelta | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Archive each delivery exactly once. Late data adds a file to its publish date partition."""
    lines_df = messages.select(
        serialize_archive_line().alias("line_text"), utc_day("publish_ts").alias("_day")
    )

    def write_batch(batch_df: DataFrame, flush: Flush) -> None:
        archive.append(rebalance_for_write(batch_df), flush.commit)

    return start_flushes(
        lines_df, write_batch, archive.progress, flush_interval, cache=False
    )


def read_archive(archive: Table, day: date | None = None) -> DataFrame:
    """Read one or all daily partitions in ``load_archive``'s input schema, plus ``archive_day``."""
    return archive.read(archive.partition_folders(_day=day) if day else None).select(
        monotonically_increasing_id().alias("line_id"),
        file_path().alias("file_name"),
        "line_text",
        col("_day").alias("archive_day"),
    )


def archive_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the inbound messages and return the parsed JSON fields of each archived line."""
    archive = message_archive(spark, new_scratch_path(spark, "archive"))
    messages = stream_table(spark, data_dir, "inbound_messages")
    start_archiving(messages, archive, flush_interval=None).awaitTermination()

    members = col("members")
    parsed_df = strict_json.with_json_object(
        read_archive(archive), "members", col("line_text")
    )
    attributes = sort_array(map_entries(string_map(members["attributes"])))
    return parsed_df.withColumn("attributes", attributes).select(
        "archive_day",
        *(
            strict_json.as_integer(members[name], allow_quoted=False).alias(name)
            for name in ("message_id", "publish_ms", "publisher_id")
        ),
        strict_json.as_string(members["data"]).alias("data"),
        col("attributes.key").alias("attribute_names"),
        col("attributes.value").alias("attribute_values"),
    )
