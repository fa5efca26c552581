"""Partitioned Parquet tables with atomic, idempotent writes.

Each write is staged in a new folder, then published by an entry in the table's commit log::

    _write=<commit>~<attempt>/<partition>=<value>/part-*.parquet
    _log/<number>         the published writes, in order
    _claims/<commit>      the only attempt allowed to publish under a commit name
    _columns/<attempt>    the columns added by each schema change

Readers only see published folders. Nothing is overwritten, so a failed or retried write cannot
corrupt existing data and a running query keeps the files it started with. Appends need no listing,
and readers only scan the log back to the last rewrite, so neither slows down as history grows.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    lit,
    regexp_extract,
    replace,
    url_decode,
)
from pyspark.sql.types import StringType, StructField, StructType

from rowyard.files import Folder
from rowyard.sinks.log import Entry, Log
from rowyard.sinks.retry import RetryPolicy

MAX_ROWS_PER_FILE = 1_000_000
WRITE_COLUMN = "_write"
COMMITTED_TS_COLUMN = "_committed_ts"

_REWRITE = "rewrite"


class SchemaMismatchError(Exception):
    """An input column is missing from the table's schema or has a different type."""


class ConcurrentRewriteError(Exception):
    """Another job rewrote the table first. Nothing was changed, so it is safe to retry."""


@dataclass(frozen=True)
class Snapshot:
    """A table's active folders and their commit times after ``position`` log entries."""

    published: Mapping[str, int]
    position: int

    @property
    def folders(self) -> tuple[str, ...]:
        return tuple(sorted(self.published))


class Table:
    """A table at a storage location. The first write creates it from ``schema`` if needed.

    Columns prefixed with an underscore are lineage columns, which a write adds automatically.
    Any other new column must be added explicitly. If the schema declares ``_committed_ts``, rows
    written without it are read back with their commit time.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        retry: RetryPolicy = RetryPolicy(),
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.files = Folder(spark, location)
        if retry.run(lambda: self.files.exists("_commits")):
            raise ValueError(
                f"{location} was written by version 0.1. Export it with that version."
            )
        # Checkpoint location for a stream that writes only to this table.
        self.progress = f"{self.files.location}/_progress"
        self._declared = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self.partition_by = list(partition_by)
        # Callbacks invoked whenever this instance may have published a write.
        self.listeners: list[Callable[[], object]] = []
        self._retry = retry
        self._format = file_format
        self._log = Log(self.files)

    def schema(self) -> StructType:
        """Return the stored schema, or the declared schema if the table does not exist yet."""
        return StructType(self._recorded_columns() or list(self._declared))

    def add_columns(self, columns: Iterable[StructField]) -> None:
        """Add columns to the schema. Existing rows are not rewritten and read them as null."""
        stored_fields = self._recorded_columns()
        initial_fields = [] if stored_fields else self._declared.fields
        new_fields = _missing_columns(
            stored_fields or initial_fields, columns, self.files.location
        )
        if initial_fields or new_fields:
            added_schema = StructType(initial_fields + new_fields).toNullable()
            self.files.write_text(f"_columns/{_new_attempt_id()}", added_schema.json())

    def append(
        self, rows: DataFrame, commit: str, max_rows_per_file: int | None = None
    ) -> bool:
        """Append rows under a commit name. If the name is taken, skip them and return False."""
        return self._retry.run(
            lambda: self.append_once(rows, commit, max_rows_per_file)
        )

    def append_once(
        self, rows: DataFrame, commit: str, max_rows_per_file: int | None = None
    ) -> bool:
        """Attempt ``append`` once, for callers that handle their own retries."""
        if not re.fullmatch(f"(?!{_REWRITE}-)[A-Za-z0-9_-]+", commit):
            raise ValueError(f"{commit!r} cannot name a commit.")
        claim_path = f"_claims/{commit}"
        write_folder = None
        if not self.files.is_claimed(claim_path):
            write_folder = self._stage(rows, commit, max_rows_per_file)
            self.files.claim(claim_path, json.dumps([write_folder, len(self._log)]))
        # The claim's owner may have failed before publishing, so any writer completes the commit.
        claimed_write, start_position = json.loads(self.files.read_claim(claim_path))
        self._log.add(Entry(claimed_write), start_position, conflicts=lambda _: False)
        self._notify()
        return claimed_write == write_folder

    def has_commit(self, commit: str) -> bool:
        """Return whether a write was ever published under this commit name."""
        if not self.files.is_claimed(f"_claims/{commit}"):
            return False
        claimed_write, start_position = json.loads(
            self.files.read_claim(f"_claims/{commit}")
        )
        return any(
            entry.write == claimed_write for entry in self.entries(start_position)
        )

    def entries(self, start_position: int = 0) -> Iterator[Entry]:
        """Iterate over the commit log entries in order, beginning at ``start_position``."""
        return map(self._log.__getitem__, range(start_position, len(self._log)))

    def rewrite(
        self,
        snapshot: Snapshot,
        folders: Collection[str],
        rows: DataFrame,
        max_rows_per_file: int | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Atomically replace the given snapshot folders, at any partition depth, with ``rows``.

        ``verify`` receives the staged rows before they become visible and may raise to abort.
        Concurrent appends are allowed, but another rewrite since the snapshot makes this one fail.
        """
        commit = f"{_REWRITE}-{snapshot.position:010d}"
        write_folder = self._retry.run(
            lambda: self._stage(rows, commit, max_rows_per_file)
        )
        if verify:
            verify(self.read([write_folder]))
        active_folders = self._retry.run(
            lambda: self._after_rewrite(snapshot, set(folders), write_folder)
        )
        entry = Entry(
            write_folder,
            basis=snapshot.position,
            folders=active_folders,
            replaced=sorted(folders),
        )

        def publish() -> bool:
            return self._log.add(
                entry, snapshot.position, lambda other: other.is_rewrite
            )

        if not self._retry.run(publish):
            raise ConcurrentRewriteError(self.files.location)
        self._retry.run(self._notify)

    def snapshot(self) -> Snapshot:
        """Return the current snapshot, for reads and rewrites isolated from later commits."""
        return self._retry.run(self._take_snapshot)

    def partition_folders(
        self, base_folders: Iterable[str] | None = None, **filters: object
    ) -> list[str]:
        """List leaf folders matching the partition filters, whose values must not need escaping."""
        patterns = [f"{name}={filters.get(name) or '*'}" for name in self.partition_by]
        matches = []
        for folder in self.snapshot().folders if base_folders is None else base_folders:
            segments = folder.split("/")[1:]
            if all(
                pattern == segment or pattern.endswith("=*")
                for pattern, segment in zip(patterns, segments)
            ):
                subpatterns = patterns[len(segments) :]
                matches += (
                    self.files.find("/".join([folder, *subpatterns]))
                    if subpatterns
                    else [folder]
                )
        return matches

    def read(
        self,
        folders: Collection[str] | None = None,
        published: Mapping[str, int] | None = None,
    ) -> DataFrame:
        """Read the given folders, or the whole current snapshot by default.

        Pass commit times in ``published`` for folders that may have since been replaced.
        """
        schema = self._retry.run(self.schema).add(WRITE_COLUMN, StringType())
        if published is None and (
            folders is None or COMMITTED_TS_COLUMN in schema.names
        ):
            published = self.snapshot().published
        folders = sorted(published) if folders is None else folders
        if self._format == "text" and not any(
            self.partition_folders([folder]) for folder in folders
        ):
            # If every write is empty, Spark would treat the partition columns as data columns.
            folders = ()
        reader = self.spark.read.format(self._format).schema(schema)
        if folders:
            reader = reader.option("basePath", self.files.location)
        paths = [f"{self.files.location}/{folder}" for folder in folders]
        df = self._retry.run(lambda: reader.load(paths)) if paths else reader.parquet()
        # Spark reads an empty partition value back as null.
        df = df.fillna("", self.partition_by) if self.partition_by else df
        return (
            _with_commit_times(df, published)
            if COMMITTED_TS_COLUMN in schema.names
            else df
        )

    def data_files(self, folders: Collection[str] | None = None) -> DataFrame:
        """List non-empty files with partition values, ``_file``, ``folder`` and ``row_count``."""
        counts_df = self.read(folders).groupBy(*self.partition_by, file_path()).count()
        folder = folder_path(col("_file"))
        return counts_df.withColumnRenamed("count", "row_count").withColumn(
            "folder", folder
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced folders that are eligible for garbage collection.

        These are replaced folders and attempts that can no longer be published. A write that may
        still succeed is never listed.
        """
        return [f"{self.files.location}/{folder}" for folder in self._unused()]

    def remove_own_unused_folders(self) -> None:
        """Delete unused folders written by this instance. Running queries may still need them."""
        self.files.remove_own(set(self._unused()))

    def _unused(self) -> list[str]:
        existing_writes = set(self.files.find(f"{WRITE_COLUMN}=*"))
        snapshot = self.snapshot()
        entries = [self._log[index] for index in range(snapshot.position)]
        finalized_commits = {_parse_commit_name(entry.write) for entry in entries}
        last_rewrite_index = max(
            (index for index, entry in enumerate(entries) if entry.is_rewrite),
            default=-1,
        )
        finalized_commits.update(
            f"{WRITE_COLUMN}={_REWRITE}-{position:010d}"
            for position in range(last_rewrite_index + 1)
        )
        active_writes = set(map(write_of, snapshot.folders))
        unused_writes = {
            write
            for write in existing_writes - active_writes
            if _parse_commit_name(write) in finalized_commits
        }
        replaced_partitions = {
            folder
            for entry in entries
            for folder in entry.replaced
            if write_of(folder) in active_writes
        }
        return sorted(
            unused_writes.union(filter(self.files.exists, replaced_partitions))
        )

    def _notify(self) -> None:
        for listener in self.listeners:
            listener()

    def _take_snapshot(self) -> Snapshot:
        position = index = len(self._log)
        published, base_position = {}, 0
        while index > base_position:
            index -= 1
            entry = self._log[index]
            published.update(
                entry.folders if entry.is_rewrite else {entry.write: entry.at}
            )
            base_position = entry.basis if entry.is_rewrite else base_position
        return Snapshot(published, position)

    def _after_rewrite(
        self, snapshot: Snapshot, replaced: set[str], write_folder: str
    ) -> dict[str, int]:
        """Map retained and new folders to commit times, listing new ones by top-level partition."""
        ancestors = {
            ancestor
            for folder in replaced
            for ancestor in _get_folder_hierarchy(folder)[:-1]
        }

        def find_retained(folder: str) -> list[str]:
            if not replaced.isdisjoint(_get_folder_hierarchy(folder)):
                return []
            if folder not in ancestors:
                return [folder]
            return [
                path
                for child in self.files.find(f"{folder}/*=*")
                for path in find_retained(child)
            ]

        new_folders = (
            self.files.find(f"{write_folder}/*=*")
            if self.partition_by
            else [write_folder]
        )
        retained = {
            path: ts
            for folder, ts in snapshot.published.items()
            for path in find_retained(folder)
        }
        return retained | dict.fromkeys(new_folders, time.time_ns() // 1000)

    def _recorded_columns(self) -> list[StructField]:
        columns: dict[str, StructField] = {}
        for path in self.files.find("_columns/*"):
            for field in StructType.fromJson(json.loads(self.files.read_text(path))):
                columns.setdefault(field.name.lower(), field)
        return list(columns.values())

    def _innermost(self, base_folder: str, **filters: object) -> list[str]:
        patterns = (f"{name}={filters.get(name) or '*'}" for name in self.partition_by)
        return self.files.find("/".join([base_folder, *patterns]))

    def _stage(
        self, rows: DataFrame, commit: str, max_rows_per_file: int | None
    ) -> str:
        rows = rows.drop(WRITE_COLUMN)
        missing_fields = _missing_columns(
            self.schema(), rows.schema, self.files.location
        )
        if undeclared := [
            field.name for field in missing_fields if not field.name.startswith("_")
        ]:
            raise SchemaMismatchError(
                f"{self.files.location} has no column {undeclared[0]}."
            )
        self.add_columns(missing_fields)

        write_folder = self.files.new_folder(f"{WRITE_COLUMN}={commit}~")
        writer = rows.write.format(self._format).partitionBy(self.partition_by)
        if max_rows_per_file:
            writer = writer.option("maxRecordsPerFile", max_rows_per_file)
        writer.save(f"{self.files.location}/{write_folder}")
        return write_folder


def _with_commit_times(rows: DataFrame, published: Mapping[str, int]) -> DataFrame:
    """Fill in missing commit times. Grouping the lookup by write lets Spark prune an unused join."""
    ts_by_write = {
        write_of(folder).partition("=")[2]: ts for folder, ts in published.items()
    }
    lookup_json = json.dumps(ts_by_write)
    lookup_df = rows.sparkSession.range(1, numPartitions=1).select(
        explode(from_json(lit(lookup_json), "map<string,bigint>")).alias(
            "_logged", "_at"
        )
    )
    commit_times_df = lookup_df.groupBy("_logged").agg(
        expr("timestamp_micros(max(_at)) AS _at")
    )
    joined_df = rows.join(
        broadcast(commit_times_df), expr(f"{WRITE_COLUMN} = _logged"), "left"
    )
    return joined_df.withColumn(
        COMMITTED_TS_COLUMN, coalesce(COMMITTED_TS_COLUMN, "_at")
    ).drop("_logged", "_at")


def file_path() -> Column:
    """Return the source file path of each row from ``Table.read``."""
    return col("_metadata.file_path").alias("_file")


def folder_path(file: Column, depth: int | None = None) -> Column:
    """Extract a ``file_path``'s folder in the format ``Table.read`` and ``Table.rewrite`` expect.

    Returns the leaf folder, or the folder ``depth`` partition levels below the write folder.
    """
    quantifier = "*" if depth is None else f"{{{depth}}}"
    encoded_path = regexp_extract(
        file, f"^.*/({WRITE_COLUMN}=[^/]*(?:/[^/]*){quantifier})/", 1
    )
    # A plus sign is literal in a path, so escape it or url_decode would turn it into a space.
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def _new_attempt_id() -> str:
    """Generate a unique ID that sorts by creation time."""
    return f"{time.time_ns():x}{uuid.uuid4().hex[:8]}"


def _parse_commit_name(write_folder: str) -> str:
    return write_folder.rpartition("~")[0]


def write_of(folder: str) -> str:
    """Return the top-level write folder of a folder path."""
    return folder.partition("/")[0]


def _get_folder_hierarchy(folder: str) -> list[str]:
    """Return every folder from the write folder down to this one, inclusive."""
    return list(accumulate(folder.split("/"), lambda parent, name: f"{parent}/{name}"))


def _missing_columns(
    existing_fields: Iterable[StructField],
    incoming_fields: Iterable[StructField],
    location: str,
) -> list[StructField]:
    types = {
        field.name.lower(): field.dataType.simpleString() for field in existing_fields
    }
    missing_fields = []
    for field in incoming_fields:
        existing_type = types.get(field.name.lower())
        incoming_type = field.dataType.simpleString()
        if existing_type is None:
            missing_fields.append(StructField(field.name, field.dataType))
        elif existing_type != incoming_type:
            raise SchemaMismatchError(
                f"{location} holds {field.name} as {existing_type}, not {incoming_type}."
            )
    return missing_fields
