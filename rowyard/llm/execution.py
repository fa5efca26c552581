"""Run array kernels in Spark tasks and materialise intermediate results to shared storage."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import rowyard
from rowyard.files import Folder
from rowyard.llm.kernels.arrays import bounded_slices
from rowyard.operators.intermediate import materialize
from rowyard.session import new_scratch_path, temporary_settings

SLICE_BYTES = 1 << 20

_MATERIALISE_SETTINGS = {
    # A step's shuffle files are no longer needed once its result is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every build-side partition fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def materialise(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and write it to shared storage, so it survives executor loss."""
    with temporary_settings(rows.sparkSession, _MATERIALISE_SETTINGS):
        return materialize(rows).rows


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors. If it runs from an archive, it is already shipped."""
    sc = spark.sparkContext
    package_dir = Path(rowyard.__file__).parent
    if sc in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    folder = Folder(spark, new_scratch_path(spark, "library"))
    folder.write_bytes("rowyard-sources.zip", buffer.getvalue())
    sc.addPyFile(f"{folder.location}/rowyard-sources.zip")
    _shipped_contexts.add(sc)


def release_memory() -> None:
    """Release unused Arrow memory after a task, since its worker may idle while others are busy."""
    pa.default_memory_pool().release_unused()


def apply_to_text(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    text: Column,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a kernel as an Arrow UDF that returns one value per text.

    The kernel receives valid UTF-8 in slices of about ``slice_bytes``.
    """
    ship_library(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in bounded_slices(texts, slice_bytes):
                yield kernel(texts[row_slice])
        release_memory()

    return arrow_udf(apply, result_type)(make_valid_utf8(text))


def map_texts(
    rows: DataFrame, kernel: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply a kernel that maps a slice of rows to columns, with any number of output rows per text.

    The optional ``extra_bytes`` column gives the memory a row needs in addition to its text.
    """
    ship_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            extra_bytes = (
                batch["extra_bytes"].to_numpy()
                if "extra_bytes" in batch.schema.names
                else 0
            )
            for row_slice in bounded_slices(batch["text"], SLICE_BYTES, extra_bytes):
                yield pa.record_batch(
                    list(kernel(batch[row_slice])), schema=arrow_schema
                )
        release_memory()

    return rows.mapInArrow(apply, schema)
