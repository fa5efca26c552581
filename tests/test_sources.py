"""Tests for batch and streaming table reads."""

import pytest

from rowyard.sources.tables import read_table, stream_table
from rowyard.streaming.flushes import start_flushes
from tests.support import get_physical_plan


def write_events(spark, folder, rows, num_files):
    events_df = spark.range(0, rows, 1, num_files).selectExpr(
        "id AS event_id", "md5(string(id)) AS props"
    )
    events_df.write.parquet(f"{folder}/events.parquet")


@pytest.mark.parametrize(
    ("rows", "files"), [(3, 1), (4, 1), (100, 2), (100, 4), (100, 8)]
)
def test_stream_table_emits_all_rows_in_at_least_requested_batch_count(
    spark, tmp_path, rows, files
):
    write_events(spark, tmp_path, rows, files)
    batches = []
    start_flushes(
        stream_table(spark, str(tmp_path), "events", portions=3),
        lambda batch_df, flush: batches.append(
            [row.event_id for row in batch_df.collect()]
        ),
        str(tmp_path / "progress"),
        None,
    ).awaitTermination()
    assert len(batches) >= 3
    assert sorted(sum(batches, [])) == list(range(rows))


@pytest.mark.parametrize(
    ("rows", "one_file"), [(100, True), (100_000, True), (100_000, False)]
)
def test_read_table_repartitions_only_when_it_improves_parallelism(
    spark, tmp_path, rows, one_file
):
    cores = spark.sparkContext.defaultParallelism
    write_events(spark, tmp_path, rows, 1 if one_file else cores)
    events_df = read_table(spark, str(tmp_path), "events", spread_by="event_id")
    assert ("Exchange" in get_physical_plan(events_df)) == (
        rows > 100 and one_file and cores > 1
    )
