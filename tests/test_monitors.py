"""Monitor results are independent of micro-batch boundaries, arrival order and restarts."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from rowyard.cli.observe import MONITORS
from rowyard.sinks.merged import MergedTable
from rowyard.sources.tables import read_table
from rowyard.streaming import (
    branches,
    current_rows,
    heavy_senders,
    sent_records,
    sequences,
    sessions,
    windows,
)
from tests.awkward_tables import generate_edge_case_tables
from tests.support import FileStreamSource, to_multiset, keyed_row, message

SINGLE_FLUSH_MONITORS = {
    "records": sent_records.stream_dedup_publisher_retries,
    "throughput": windows.stream_throughput_windows,
    "faults": windows.stream_reject_rate_alerts,
    "sessions": sessions.stream_publisher_sessions,
    "sequences": sequences.stream_sequence_gaps,
    "branches": branches.stream_match_branches,
}


def feed_out_of_order_batches(spark, tmp_path, source_name, start_query, table):
    """Stream shuffled rows in four uneven batches, restarting the query after the second."""
    rows = generate_edge_case_tables()[source_name]
    source = FileStreamSource(spark, tmp_path, source_name)
    for batches in ((rows[:150], rows[150:160]), (rows[160:-5], rows[-5:])):
        for batch in batches:
            source.deliver(batch)
        start_query(source.stream, table, None).awaitTermination()


@pytest.mark.parametrize("name", SINGLE_FLUSH_MONITORS)
def test_multi_batch_result_matches_single_batch(spark, tmp_path, awkward_dir, name):
    monitor = MONITORS[name]
    query = SINGLE_FLUSH_MONITORS[name]
    location = str(tmp_path / "table")
    table = monitor.open_table(spark, location)
    feed_out_of_order_batches(spark, tmp_path, monitor.source, monitor.start, table)
    expected = to_multiset(query(spark, awkward_dir))
    assert expected
    assert to_multiset(monitor.result(monitor.open_table(spark, location))) == expected


def test_batch_merged_just_before_crash_is_counted_once(spark, tmp_path, monkeypatch):
    table = sent_records.sent_records_table(spark, str(tmp_path / "table"))
    source = FileStreamSource(spark, tmp_path, "inbound_messages")

    def add_and_crash(*args):
        MergedTable.add(table, *args)
        raise RuntimeError("stopped")

    source.deliver([message(1)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(table, "add", add_and_crash)
        sent_records.start_sent_records(source.stream, table, None).awaitTermination()
    source.deliver([message(1)])
    sent_records.start_sent_records(source.stream, table, None).awaitTermination()
    assert to_multiset(table.read().select("sends", "deliveries")) == {(1, 2): 1}


def test_current_rows_ignore_arrival_order_and_replays(spark, tmp_path, awkward_dir):
    table = current_rows.current_rows_table(spark, str(tmp_path / "table"))
    current_rows.seed_current_rows(read_table(spark, awkward_dir, "stored_wide"), table)
    for run_dir in (tmp_path / "first", tmp_path / "replayed"):
        run_dir.mkdir()
        table.progress = str(run_dir / "progress")
        feed_out_of_order_batches(
            spark, run_dir, "keyed_rows", current_rows.start_current_rows, table
        )
    expected_df = current_rows.stream_upsert_current_rows(spark, awkward_dir)
    assert to_multiset(current_rows.current_rows(table)) == to_multiset(expected_df)


@pytest.mark.parametrize(("seconds", "pairs"), [(3_600, 1), (0.001, 0)])
def test_stream_join_matches_rows_only_within_state_ttl(
    spark, tmp_path, seconds, pairs
):
    source = FileStreamSource(spark, tmp_path, "keyed_rows")
    table = branches.match_table(spark, str(tmp_path / "table"))
    unrelated_rows = [keyed_row(2, "wide"), keyed_row(3, "narrow")]
    matching_row = {**keyed_row(4, "narrow"), "element_id": 1}
    state_ttl = timedelta(seconds=seconds)
    evicted_count = 0
    for batch in ([keyed_row(1, "wide")], unrelated_rows, [matching_row]):
        source.deliver(batch)
        query = branches.start_matching_outputs(source.stream, table, None, state_ttl)
        query.awaitTermination()
        evicted_count += sum(
            progress.stateOperators[0].numRowsRemoved
            for progress in query.recentProgress
        )
    assert bool(evicted_count) == (not pairs)
    assert table.read().filter("same_key").count() == pairs
    assert table.read().count() == 4 - pairs


def test_alert_is_raised_in_same_batch_and_cleared_by_late_rows(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "keyed_rows")
    alert_counts = []
    table = windows.fault_table(spark, str(tmp_path / "table"))
    for row_id, count in (("bad", 10), ("1", 40)):
        source.deliver(keyed_row(i, id=row_id) for i in range(count))
        windows.start_fault_alerts(
            source.stream,
            table,
            None,
            on_alerts=lambda alerts: alert_counts.append(alerts.count()),
        ).awaitTermination()
    assert alert_counts == [3, 0]
    assert windows.find_alert_windows(table.read()).isEmpty()


def assert_heavy_hitters(estimates, true_counts, total):
    estimates = {
        (dimension, sender): count
        for dimension, sender, count in to_multiset(estimates)
    }
    assert {
        sender for sender, count in true_counts.items() if count >= 0.01 * total
    } <= set(estimates)
    for sender, count in estimates.items():
        assert true_counts[sender] >= 0.008 * total
        assert abs(count - true_counts[sender]) <= 0.002 * total


def test_heavy_senders_are_detected_within_error_bounds(spark, run_sql, data_dir):
    rows = run_sql(
        "SELECT publisher_id::VARCHAR AS publisher, attributes['tenant'] AS tenant "
        "FROM inbound_messages",
        data_dir,
    ).to_pylist()
    true_counts = Counter(
        item for row in rows for item in row.items() if item[1] is not None
    )
    assert_heavy_hitters(
        heavy_senders.approx_heavy_senders(spark, data_dir), true_counts, len(rows)
    )


def test_heavy_sender_is_detected_despite_low_frequency_in_large_batches(
    spark, tmp_path
):
    batches = [
        [1] * 4 + list(range(10, 5_000)),
        [1] * 4 + list(range(10, 4_920)),
        [1] * 92,
    ]
    source = FileStreamSource(spark, tmp_path, "inbound_messages")
    for publishers in batches:
        source.deliver(message(0, publisher_id=publisher) for publisher in publishers)
    table = heavy_senders.sender_table(spark, str(tmp_path / "table"))
    heavy_senders.start_sender_counts(source.stream, table, None).awaitTermination()

    true_counts = Counter(
        ("publisher", str(publisher)) for batch in batches for publisher in batch
    )
    assert true_counts["publisher", "1"] == 0.01 * true_counts.total()
    assert_heavy_hitters(
        heavy_senders.heavy_senders(table), true_counts, true_counts.total()
    )
    assert table.read().count() == 2
