"""Materialization and size estimation of intermediate results."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rowyard.functions.text import byte_count
from rowyard.session import new_scratch_path

# Session config key and default for the broadcast size threshold.
MAX_BROADCAST_BYTES = "spark.rowyard.maxBroadcastBytes"
_DEFAULT_MAX_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 32


class MaterializedResult:
    """An intermediate result persisted to shared storage so that it survives executor loss."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows = rows

    def narrowed(self, *columns: str) -> MaterializedResult:
        """Select and optionally rename columns, reusing the size estimate of the full result."""
        projection = MaterializedResult(self.rows.selectExpr(*columns))
        projection.size_bytes = self.size_bytes
        return projection

    def can_be_broadcast(self) -> bool:
        threshold = self.rows.sparkSession.conf.get(MAX_BROADCAST_BYTES, None)
        return self.size_bytes <= int(threshold or _DEFAULT_MAX_BROADCAST_BYTES)

    @cached_property
    def size_bytes(self) -> int:
        """The estimated in-memory size of the rows. Nested columns are not supported."""
        row_size = lit(_ROW_OVERHEAD_BYTES + 8 * len(self.rows.columns))
        for name, column_type in self.rows.dtypes:
            if column_type.startswith(("array", "map", "struct")):
                raise TypeError(f"Cannot measure the nested column {name}.")
            if column_type in ("string", "binary"):
                row_size += byte_count(col(name))
        return self.rows.agg(F.sum(row_size)).first()[0] or 0


def materialize(rows: DataFrame, *partition_by: str) -> MaterializedResult:
    """Persist rows to Parquet to truncate their lineage. Partitions can be read independently."""
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark, "stored")
    rows.write.partitionBy(*partition_by).parquet(scratch_path)
    return MaterializedResult(spark.read.schema(rows.schema).parquet(scratch_path))
