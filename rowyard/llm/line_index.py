"""An LSM-style index of the line hashes seen in a corpus, stored as levels of sorted runs.

A run is a Parquet table bucketed and sorted by hash, and no hash appears in two runs. Each batch is
shuffled once into the same buckets and sort-merge anti-joined to each run, so lookups never shuffle
the runs. The unmatched hashes become a new level 0 run. When a level is full, its runs are
compacted into one run at the next level. Read and write amplification are therefore logarithmic.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowyard.files import Folder
from rowyard.functions.text import quote_sql_string
from rowyard.session import task_count

_RUN_SCHEMA = "line_hash binary, keeper bigint"


class LineIndex:
    """A persistent index of which document retains each line. Reopen it at any time to resume."""

    def __init__(
        self, spark: SparkSession, location: str, runs_per_level: int = 3
    ) -> None:
        if runs_per_level < 2:
            raise ValueError("A level must take at least two runs.")
        self._spark = spark
        self._runs_per_level = runs_per_level
        self._folder = Folder(spark, location)
        self.batches = len(self._folder.find("batches/*.json"))
        last_manifest = self._record(self.batches - 1) if self.batches else {}
        self._buckets: int = last_manifest.get("buckets", task_count(spark))
        self.levels: list[list[str]] = last_manifest.get("levels", [])

    def add(self, batch_id: int, lines: DataFrame) -> DataFrame:
        """Index rows with line_hash and doc_id, returning those whose line another document retains.

        A new line is retained by the largest doc_id in the batch that contains it. Batch ids start
        at 0. A batch is committed only once its manifest is written, and adding it is idempotent,
        so an interrupted job can safely be rerun.
        """
        if batch_id > self.batches:
            raise ValueError(
                f"Batch {self.batches} must be added before batch {batch_id}."
            )
        if batch_id == self.batches:
            run = self._write_unseen(lines)
            levels = self._compacted(run)
            manifest = {"run": run, "levels": levels, "buckets": self._buckets}
            self._folder.write_text(
                f"batches/{batch_id:08d}.json", json.dumps(manifest)
            )
            self.batches, self.levels = batch_id + 1, levels
        retained_lines = self._read(self._record(batch_id)["run"]).withColumnRenamed(
            "keeper", "doc_id"
        )
        return lines.join(retained_lines, ["line_hash", "doc_id"], "anti")

    def _record(self, batch_id: int) -> dict:
        return json.loads(self._folder.read_text(f"batches/{batch_id:08d}.json"))

    def _write_unseen(self, lines: DataFrame) -> str:
        hashes = lines.groupBy("line_hash").agg(F.max("doc_id").alias("keeper"))
        with self.unseen(hashes) as new_hashes:
            return self._write(new_hashes)

    @contextmanager
    def unseen(self, hashes: DataFrame) -> Iterator[DataFrame]:
        """Yield the rows whose line_hash is not indexed, readable only inside the context."""
        unmatched = hashes.repartition(self._buckets, "line_hash")
        with ExitStack() as stack:
            for run in (run for level in self.levels for run in level):
                name = stack.enter_context(self._table_name())
                location = quote_sql_string(f"{self._folder.location}/{run}")
                self._spark.sql(
                    f"CREATE TABLE {name} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (line_hash) "
                    f"SORTED BY (line_hash) INTO {self._buckets} BUCKETS LOCATION {location}"
                )
                indexed_hashes = self._spark.table(name).hint("merge")
                unmatched = unmatched.join(indexed_hashes, "line_hash", "anti")
            yield unmatched

    def _compacted(self, run: str) -> list[list[str]]:
        """Return the levels after adding a run, compacting each full level into the next."""
        for depth, level in enumerate(self.levels):
            if len(level) + 1 < self._runs_per_level:
                return [*[[]] * depth, [*level, run], *self.levels[depth + 1 :]]
            run = self._write(
                self._read(*level, run).repartition(self._buckets, "line_hash")
            )
        return [*[[]] * len(self.levels), [run]]

    def _read(self, *runs: str) -> DataFrame:
        paths = (f"{self._folder.location}/{run}" for run in runs)
        return self._spark.read.schema(_RUN_SCHEMA).parquet(*paths)

    def _write(self, hashes: DataFrame) -> str:
        run = f"runs/{uuid.uuid4().hex}"
        writer = hashes.write.bucketBy(self._buckets, "line_hash").sortBy("line_hash")
        with self._table_name() as name:
            writer.saveAsTable(name, "parquet", path=f"{self._folder.location}/{run}")
        return run

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark supports bucketing only for catalog tables. Dropping an external table keeps its files.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")
