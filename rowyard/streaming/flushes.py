"""Run a streaming query as a series of flushes (micro-batches)."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowyard.files import Folder
from rowyard.functions.clock import to_interval_string
from rowyard.session import cached, is_local, temporary_settings
from rowyard.sinks.merged import MergedTable
from rowyard.sinks.router import Flush, FlushWriter
from rowyard.sinks.warehouse import Warehouse

_LOG = logging.getLogger(__name__)

FLUSH_INTERVAL = timedelta(minutes=5)

_PARTITION_COUNT_UPPER_BOUND = 10_000_000
# State grows with the stream, so store it on disk in RocksDB unless the session overrides this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_FLUSH_SETTINGS = {
    # Spark disables AQE for stateful streams, but a flush needs it to split skewed destinations.
    "spark.sql.adaptive.enabled": "true",
    # A flush is cached too briefly to justify the cost of compression.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


def _state_settings(spark: SparkSession) -> dict[str, str]:
    defaults = dict(_STATE_DEFAULTS)
    if is_local(spark):
        # Each partition has its own RocksDB instance; the default 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        name: spark.conf.get(name, None) or value for name, value in defaults.items()
    }


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def start_flushes(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, Flush], object],
    checkpoint_path: str,
    flush_interval: timedelta | None = FLUSH_INTERVAL,
    *,
    output_mode: str = "append",
    cache: bool = True,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch`` at a fixed interval.

    With ``flush_interval=None`` the query processes the available data and then stops. A query
    restarted with the same ``checkpoint_path`` resumes where the last one stopped, and retries an
    incomplete flush under the same commit name.

    By default, each batch is cached and empty batches are skipped. Pass ``cache=False`` to disable
    both if ``write_batch`` always reads all rows exactly once.
    """
    spark = stream.sparkSession
    checkpoint_folder = Folder(spark, checkpoint_path)

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        # Batch ids restart with a new checkpoint, but the query id changes along with them.
        query_id = json.loads(checkpoint_folder.read_text("metadata"))["id"]
        with temporary_settings(rows.sparkSession, _FLUSH_SETTINGS):
            if not cache:
                write_batch(rows, Flush(query_id, batch_id))
                return
            with cached(rows) as row_count:
                if row_count:
                    write_batch(rows, Flush(query_id, batch_id, row_count))
                _LOG.info(
                    "Flush %d of %s had %d rows.", batch_id, checkpoint_path, row_count
                )

    if cache:
        # This merges no partitions, but clears the stream's output partitioning. With the
        # partitioning columns in its plan, a self-join on the batch would miss the cache.
        stream = stream.coalesce(_PARTITION_COUNT_UPPER_BOUND)
    writer = stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    if flush_interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=to_interval_string(flush_interval))
    with temporary_settings(spark, _state_settings(spark)):
        return writer.option("checkpointLocation", checkpoint_path).start()


def start_routing(
    stream: DataFrame,
    warehouse: Warehouse,
    job: str,
    flush_interval: timedelta | None = FLUSH_INTERVAL,
    make_keyed: Callable[[DataFrame], DataFrame] = _identity,
    valid_for: Collection[Route] = (),
) -> StreamingQuery:
    """Write each row of a stream exactly once. Jobs with different names append independently.

    The stream contains either keyed rows or elements that ``make_keyed`` fans out. The latter is
    cheaper because each element is cached once, before fan-out. If the rows already conform to
    certain routes, list them in ``valid_for``; when they equal the warehouse's routes, flushes
    skip the check for rejected rows.
    """
    all_valid = bool(valid_for) and tuple(valid_for) == warehouse.routes

    def write_batch(rows: DataFrame, flush: Flush) -> None:
        FlushWriter(warehouse, make_keyed(rows), flush, all_valid=all_valid).write()

    return start_flushes(stream, write_batch, warehouse.progress(job), flush_interval)


def start_merging(
    stream: DataFrame,
    table: MergedTable,
    flush_interval: timedelta | None = FLUSH_INTERVAL,
    aggregate_batch: Callable[[DataFrame], DataFrame] = _identity,
    *,
    output_mode: str = "append",
    cache: bool = False,
) -> StreamingQuery:
    """Aggregate each micro-batch and merge the result into a table exactly once.

    Set ``cache=True`` if ``aggregate_batch`` reads its input more than once.
    """

    def write_batch(rows: DataFrame, flush: Flush) -> None:
        if not table.add(aggregate_batch(rows), flush.commit):
            # Already committed, but the batch must still be evaluated to update the state store.
            rows.count()

    return start_flushes(
        stream,
        write_batch,
        table.progress,
        flush_interval,
        output_mode=output_mode,
        cache=cache,
    )
