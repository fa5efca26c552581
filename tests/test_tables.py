"""Tests for table commits, rewrites, retries and merge-on-read tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error
from pyspark.sql.types import StringType, StructField

from rowyard.sinks.merged import MergedTable, select_parts_to_merge
from rowyard.sinks.retry import RetryPolicy, is_transient
from rowyard.sinks.table import ConcurrentRewriteError, SchemaMismatchError, Table
from tests.support import to_multiset, create_df, get_parquet_mtimes

SCHEMA = "value int, part string"
NO_BACKOFF_POLICY = RetryPolicy(first_wait_seconds=0)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), SCHEMA, ["part"], NO_BACKOFF_POLICY)


def create_input_df(table, *rows):
    return create_df(table.spark, SCHEMA, rows).coalesce(1)


def read_table_rows(table):
    return to_multiset(table.read().select("value", "part"))


def folders(table, partition):
    return [
        row.folder
        for row in table.data_files().filter(col("part") == partition).collect()
    ]


def inject_failures(func, errors):
    """Wrap `func` to pop and raise one of `errors` per call, then run normally once none remain."""

    def wrapper(*args):
        if errors:
            raise errors.pop()
        return func(*args)

    return wrapper


def test_unwritten_table_is_empty_and_creates_no_files(table, tmp_path):
    assert not read_table_rows(table)
    assert table.data_files().isEmpty()
    assert not list(tmp_path.iterdir())


def test_append_is_idempotent_per_commit_and_preserves_duplicate_rows(table):
    df = create_input_df(table, (1, "a"), (1, "a"))
    assert [table.append(df, name) for name in ("x", "x", "x1")] == [True, False, True]
    assert read_table_rows(table) == {(1, "a"): 4}


@pytest.mark.parametrize("name", ["", "a*", "../a", "a~b", "rewrite-1"])
def test_append_rejects_ambiguous_commit_names(table, name):
    with pytest.raises(ValueError):
        table.append(create_input_df(table), name)


def test_uncommitted_files_are_invisible_and_reported_unused_after_retry(table):
    table.files.claim = inject_failures(table.files.claim, [RuntimeError("stopped")])
    with pytest.raises(RuntimeError):
        table.append(create_input_df(table, (1, "a")), "x")
    assert not read_table_rows(table)
    assert not table.unused_folders()
    table.append(create_input_df(table, (1, "a")), "x")
    assert read_table_rows(table) == {(1, "a"): 1}
    assert len(table.unused_folders()) == 1


def test_retried_append_commits_exactly_once(table):
    table.files.claim = inject_failures(
        table.files.claim, [TimeoutError(), ConnectionError()]
    )
    table.append(create_input_df(table, (1, "a")), "x")
    assert read_table_rows(table) == {(1, "a"): 1}


@pytest.mark.parametrize("step", ["find", "is_claimed", "claim", "read_claim"])
def test_rewrite_recovers_from_timeout_after_successful_step(table, step):
    table.append(create_input_df(table, (1, "a")), "x")
    replaced_folders = folders(table, "a")
    func = getattr(table.files, step)
    errors = [TimeoutError()]

    def call_then_time_out(*args):
        result = func(*args)
        if errors:
            raise errors.pop()
        return result

    setattr(table.files, step, call_then_time_out)
    table.rewrite(table.snapshot(), replaced_folders, create_input_df(table, (2, "a")))
    assert read_table_rows(table) == {(2, "a"): 1}


def test_partial_rewrite_preserves_snapshot_reads_and_concurrent_appends(
    table, tmp_path
):
    special_partition = "a b+c/%20"
    table.append(create_input_df(table, (1, special_partition), (2, "b")), "x")
    snapshot_df = table.read()
    snapshot = table.snapshot()
    replaced_folders = folders(table, special_partition)
    mtimes_before = get_parquet_mtimes(tmp_path)
    table.append(create_input_df(table, (3, special_partition)), "y")
    table.rewrite(
        snapshot, replaced_folders, create_input_df(table, (10, special_partition))
    )
    assert read_table_rows(table) == to_multiset(
        [(10, special_partition), (2, "b"), (3, special_partition)]
    )
    assert to_multiset(snapshot_df.select("value")) == to_multiset([(1,), (2,)])
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()
    assert table.unused_folders() == [f"{table.files.location}/{replaced_folders[0]}"]


def test_second_rewrite_of_same_snapshot_raises_conflict(table):
    table.append(create_input_df(table, (1, "a")), "x")
    snapshot = table.snapshot()
    replaced_folders = folders(table, "a")
    table.rewrite(snapshot, replaced_folders, create_input_df(table, (2, "a")))
    with pytest.raises(ConcurrentRewriteError):
        table.rewrite(snapshot, replaced_folders, create_input_df(table, (3, "a")))
    assert read_table_rows(table) == {(2, "a"): 1}


@pytest.mark.parametrize(
    "schema", ["value string, part string", "other int, part string"]
)
def test_append_enforces_existing_table_schema(spark, table, schema):
    table.append(create_input_df(table, (1, "a")), "x")
    reopened_table = Table(spark, table.files.location, schema, ["part"])
    with pytest.raises(SchemaMismatchError):
        reopened_table.append(create_df(spark, schema, [(None, "a")]), "y")
    assert read_table_rows(reopened_table) == {(1, "a"): 1}


def test_append_accepts_old_and_new_schemas_after_adding_columns(table):
    table.append(create_input_df(table, (1, "a")), "x")
    table.add_columns([StructField("note", StringType())])
    table.add_columns([StructField("note", StringType())])
    table.append(create_input_df(table, (2, "a")).withColumn("note", lit("new")), "y")
    table.append(create_input_df(table, (3, "a")), "z")
    assert to_multiset(table.read().select("value", "note")) == to_multiset(
        [(1, None), (2, "new"), (3, None)]
    )


def test_transient_error_is_retried_at_most_ten_times():
    assert (
        NO_BACKOFF_POLICY.run(inject_failures(lambda: "done", [TimeoutError()] * 10))
        == "done"
    )
    errors = [TimeoutError()] * 12
    with pytest.raises(TimeoutError):
        NO_BACKOFF_POLICY.run(inject_failures(lambda: "done", errors))
    assert len(errors) == 1


def test_permanent_error_is_not_retried():
    errors = [ValueError()] * 2
    with pytest.raises(ValueError):
        NO_BACKOFF_POLICY.run(inject_failures(lambda: "done", errors))
    assert len(errors) == 1


@pytest.mark.parametrize(
    ("message", "cause", "transient"),
    [
        ("Task failed", "java.net.SocketTimeoutException", True),
        ("Task failed", "java.io.FileNotFoundException", False),
        ("Task failed", "org.apache.hadoop.security.AccessControlException", False),
        ("Task failed", "java.lang.IllegalStateException", False),
        ("Lost task: ExecutorLostFailure", None, True),
    ],
)
def test_jvm_errors_are_classified_by_cause(spark, message, cause, transient):
    cause = cause and getattr(spark._jvm, cause)("made up")
    java_exception = spark._jvm.org.apache.spark.SparkException(message, cause)
    assert is_transient(Py4JJavaError("failed", java_exception)) == transient


def test_data_error_is_not_transient(spark):
    with pytest.raises(PySparkException) as exc_info:
        spark.range(1).select(raise_error("bad row")).collect()
    assert not is_transient(exc_info.value)


def test_merge_on_read_table_rewrites_base_only_when_deltas_are_large(spark, tmp_path):
    def sum_by_key(rows):
        return rows.groupBy("key").agg(F.sum("total").alias("total"))

    def create_totals_df(num_rows):
        return spark.range(num_rows, numPartitions=1).selectExpr(
            "xxhash64(id) AS key", "1L AS total"
        )

    table = MergedTable(spark, str(tmp_path), "key bigint, total bigint", sum_by_key)
    table.add(create_totals_df(10_000), "base")
    table.add(create_totals_df(2), "small")
    table.add(create_totals_df(2), "small")
    assert len(table.parts.snapshot().folders) == 2
    assert to_multiset(table.read().select("total")) == {(2,): 2, (1,): 9_998}
    table.add(create_totals_df(10_000), "large")
    assert len(table.parts.snapshot().folders) == 1
    table.add(create_totals_df(2), "small")
    assert to_multiset(table.read().select("total")) == {(3,): 2, (2,): 9_998}


def test_many_small_flushes_do_not_rewrite_large_base(spark, tmp_path):
    def create_keys_df(num_rows):
        return spark.range(num_rows, numPartitions=1).selectExpr("xxhash64(id) AS key")

    table = MergedTable(
        spark, str(tmp_path), "key bigint", lambda rows: rows.distinct()
    )
    table.add(create_keys_df(10_000), "base")
    (base_folder,) = table.parts.snapshot().folders
    for i in range(20):
        table.add(create_keys_df(2), f"small-{i}")
    assert base_folder in table.parts.snapshot().folders
    assert len(table.parts.snapshot().folders) <= 8
    assert table.read().count() == 10_000


def test_tiered_compaction_bounds_write_amplification():
    part_sizes = {"base": 1_000_000}
    rewritten_size = 0
    for i in range(10_000):
        part_sizes[f"flush {i}"] = 1
        if parts_to_merge := select_parts_to_merge(part_sizes):
            part_sizes[f"merge {i}"] = sum(map(part_sizes.pop, parts_to_merge))
            rewritten_size += part_sizes[f"merge {i}"]
        assert "base" in part_sizes and len(part_sizes) <= 16
    assert rewritten_size <= 20 * 10_000


def test_interleaved_rewrite_that_commits_last_raises_conflict(table):
    table.append(create_input_df(table, (1, "a")), "x")
    snapshot = table.snapshot()

    def commit_concurrent_rewrite(_):
        table.rewrite(snapshot, snapshot.folders, create_input_df(table, (2, "a")))

    with pytest.raises(ConcurrentRewriteError):
        table.rewrite(
            snapshot,
            snapshot.folders,
            create_input_df(table, (3, "a")),
            verify=commit_concurrent_rewrite,
        )
    assert read_table_rows(table) == {(2, "a"): 1}
    assert len(table.unused_folders()) == 2


def test_exactly_one_concurrent_claim_succeeds_per_name(table):
    def try_claim(attempt):
        name, text = f"name {attempt // 8}", str(attempt)
        table.files.claim(name, text)
        return table.files.read_claim(name) == text

    with ThreadPoolExecutor(8) as pool:
        assert sum(pool.map(try_claim, range(80))) == 10


def test_retry_completes_commit_interrupted_between_claim_and_log_write(table):
    original_claim = table.files.claim
    table.files.claim = lambda path, text: (
        original_claim(path, text) if "_claims" in path else 1 / 0
    )
    with pytest.raises(ZeroDivisionError):
        table.append(create_input_df(table, (1, "a")), "x")
    table.files.claim = original_claim
    assert not read_table_rows(table) and not table.has_commit("x")
    table.append(create_input_df(table, (1, "a")), "x")
    assert read_table_rows(table) == {(1, "a"): 1} and table.has_commit("x")


def test_metadata_call_count_does_not_grow_with_commit_history(spark, tmp_path):
    def count_metadata_calls(num_commits):
        for version in range(num_commits):
            log_entry = (
                tmp_path / str(num_commits) / "_log" / f"{version:010d}" / "claim.json"
            )
            log_entry.parent.mkdir(parents=True)
            log_entry.write_text(
                f'{{"write": "_write=rewrite-{version}~0", "basis": {version}}}'
            )
        table = Table(spark, str(tmp_path / str(num_commits)), SCHEMA, ["part"])
        call_counts = Counter()

        def with_call_counter(name, func):
            return lambda path: call_counts.update([name]) or func(path)

        for name in ("find", "read_text"):
            setattr(
                table.files, name, with_call_counter(name, getattr(table.files, name))
            )
        table.append(create_input_df(table, (1, "a")), "x")
        assert read_table_rows(table) == {(1, "a"): 1}
        return call_counts

    assert count_metadata_calls(100) == count_metadata_calls(10_000)
