"""Test helpers for building small inputs, feeding streaming sources and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowyard.functions.keys import KEYS
from rowyard.operators.intermediate import MAX_BROADCAST_BYTES
from rowyard.operators.ordered import MIN_BLOCK_ROWS
from rowyard.sources.tables import SCHEMAS

BASE_TIMESTAMP = datetime(2025, 3, 3, tzinfo=timezone.utc)

# Force large-data code paths on small inputs: no broadcasts, split groups, no partition coalescing.
LARGE_DATA_CONF = {
    MAX_BROADCAST_BYTES: "0",
    MIN_BLOCK_ROWS: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def at(**offset: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(**offset)


def create_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Create an Arrow table from tuples or dicts, filling omitted columns with nulls."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame, where `schema` is an input table name or a DDL string."""
    return spark.createDataFrame(
        create_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def keyed_row(
    row_id: int, tag: str = "wide", key: str | None = "1", **fields: str | None
) -> dict:
    return {
        "row_id": row_id,
        "element_id": row_id,
        "tag": tag,
        "route_key": key,
        "emitted_ts": BASE_TIMESTAMP,
        "row_fields": fields,
    }


def message(message_id: int, **columns) -> dict:
    return {"message_id": message_id, "publish_ts": BASE_TIMESTAMP, **columns}


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return (
        tuple(map(_to_comparable, value)) if isinstance(value, (list, tuple)) else value
    )


def collect_records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def to_multiset(rows: DataFrame | pa.Table | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(map(_to_comparable, rows))


def assert_uniform_keys(keys: Iterable[str]) -> None:
    """Assert that each of the ten keys occurs n / 10 times in n samples, within 2 * sqrt(n)."""
    counts = Counter(keys)
    assert set(counts) <= set(KEYS)
    for key in KEYS:
        assert abs(counts[key] - counts.total() / 10) <= 2 * math.sqrt(counts.total())


def get_parquet_mtimes(folder: Path | str) -> dict[Path, int]:
    """Map each Parquet file under `folder` to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def with_read_counter(rows: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that counts each row read."""
    read_counter = rows.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            read_counter.add(len(batch))
            yield batch

    return rows.coalesce(1).mapInArrow(count_rows, rows.schema), read_counter


class FileStreamSource:
    """A streaming source that reads batches of an input table from a directory of Parquet files."""

    def __init__(self, spark: SparkSession, folder: Path, table: str) -> None:
        self.folder = folder / "inbox"
        self.folder.mkdir()
        self._table = table
        reader = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1)
        self.stream = reader.parquet(str(self.folder))

    def deliver(self, rows: Iterable[Mapping]) -> None:
        file_name = f"{len(list(self.folder.iterdir())):04d}.parquet"
        staging_path = self.folder / f".{file_name}"
        pq.write_table(create_arrow_table(self._table, rows), staging_path)
        staging_path.rename(self.folder / file_name)
