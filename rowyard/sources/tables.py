"""Input table schemas, with batch and streaming readers.

A data folder stores each table as ``<name>.parquet``, either a single file or a folder of files.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rowyard.files import Folder
from rowyard.session import new_scratch_path, task_count

# Session config key for the maximum input bytes per micro-batch, and its per-task default.
MAX_FLUSH_BYTES = "spark.rowyard.maxFlushBytes"
_DEFAULT_FLUSH_BYTES_PER_TASK = 64 << 20

_MIN_REPARTITION_BYTES = 1 << 20
_ROW_GROUP_BYTES = 128 << 20
_FIELD_LIST_TYPE = "array<struct<field_name string, field_type string>>"

SCHEMAS = {
    "inbound_messages": (
        "message_id bigint, publish_ts timestamp, publisher_id bigint, connection_id bigint, "
        "seq_no bigint, event_ts timestamp, payload binary, attributes map<string,string>"
    ),
    "archive_lines": "line_id bigint, file_name string, line_text string",
    "tick_schedules": (
        "schedule_id bigint, start_ts timestamp, interval_ms bigint, duration_ms bigint"
    ),
    "events": "event_id bigint, event_type string, props string",
    "keyed_rows": (
        "row_id bigint, element_id bigint, tag string, route_key string, emitted_ts timestamp, "
        "row_fields map<string,string>"
    ),
    "stored_wide": (
        "id bigint, name string, extra_field string, flush_id bigint, committed_ts timestamp"
    ),
    "stored_narrow": (
        "dataset string, id bigint, name string, flush_id bigint, committed_ts timestamp"
    ),
    "key_assignments": (
        "assignment_id bigint, publisher_id bigint, route_key string, valid_from timestamp"
    ),
    "dead_letters": (
        "letter_id bigint, parent_id bigint, failed_ts timestamp, tag string, route_key string, "
        "row_fields map<string,string>, error_text string, cause string"
    ),
    "write_attempts": (
        "request_id bigint, attempt_no int, run_id bigint, destination string, dataset string, "
        "started_ts timestamp, duration_ms int, rows_sent int, bytes_sent int, field_count int, "
        "status string"
    ),
    "route_defs": (
        "route_name string, source_tag string, dataset_stem string, per_key boolean, "
        f"table_name string, declared_fields {_FIELD_LIST_TYPE}"
    ),
    "catalog_tables": (
        f"dataset string, table_name string, created_ts timestamp, table_fields {_FIELD_LIST_TYPE}"
    ),
}


def read_at(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read Parquet from any location using the named table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(location)


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread_by: str | None = None
) -> DataFrame:
    """Read a table from ``data_dir``. Set ``spread_by`` to repartition for costly per-row work."""
    df = read_at(spark, f"{data_dir}/{name}.parquet", name)
    return repartition_if_small(df, data_dir, name, spread_by) if spread_by else df


def repartition_if_small(
    df: DataFrame, data_dir: str, name: str, column: str
) -> DataFrame:
    """Repartition a table that is too small to use every core. Tiny tables are left unchanged."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= num_cores:
        return df
    size_bytes = Folder(spark, data_dir).size_bytes(f"{name}.parquet")
    should_repartition = (
        _MIN_REPARTITION_BYTES < size_bytes < num_cores * _ROW_GROUP_BYTES
    )
    return df.repartition(num_cores, column) if should_repartition else df


def read_stream(
    spark: SparkSession,
    location: str,
    name: str,
    source_format: str = "parquet",
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Stream files from a location using the named table's declared schema.

    ``options`` are passed to Spark's reader. If they set no per-trigger limit, ``MAX_FLUSH_BYTES``
    applies so that a backlog is split across micro-batches. Each batch reads at least one file.
    """
    options = dict(options or {})
    if not options.keys() & {"maxBytesPerTrigger", "maxFilesPerTrigger"}:
        default_max_bytes = _DEFAULT_FLUSH_BYTES_PER_TASK * task_count(spark)
        options["maxBytesPerTrigger"] = (
            spark.conf.get(MAX_FLUSH_BYTES, None) or default_max_bytes
        )
    reader = spark.readStream.format(source_format).schema(SCHEMAS[name])
    return reader.options(**options).load(location)


def stream_location(data_dir: str, name: str) -> str:
    """Return a table's path as a glob, which a file stream requires to read a single file."""
    return f"{data_dir}/{{{name}.parquet}}"


def stream_table(
    spark: SparkSession, data_dir: str, name: str, portions: int = 1
) -> DataFrame:
    """Replay a table as a stream of at least ``portions`` micro-batches, given enough rows.

    Micro-batches read whole files, so a table with too few files is first copied into smaller ones.
    """
    location = stream_location(data_dir, name)
    if portions == 1:
        return read_stream(spark, location, name)

    df = read_table(spark, data_dir, name)
    if len(df.inputFiles()) < portions:
        location = new_scratch_path(spark, name)
        rows_per_file = _chunk_size(df.count(), portions)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(location)
        df = read_at(spark, location, name)
    files_per_trigger = _chunk_size(len(df.inputFiles()), portions)
    return read_stream(
        spark, location, name, options={"maxFilesPerTrigger": files_per_trigger}
    )


def _chunk_size(total: int, portions: int) -> int:
    """Return the size that splits ``total`` evenly, reduced if the last chunk would be empty."""
    return max(1, min(math.ceil(total / portions), (total - 1) // (portions - 1)))
