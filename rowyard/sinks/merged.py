"""Merge-on-read table for summaries, such as totals or latest records, updated on each flush."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from rowyard.sinks.table import WRITE_COLUMN, Table

PARTS_PER_MERGE = 8


def select_parts_to_merge(part_sizes: Mapping[str, int]) -> list[str]:
    """Select the most parts worth merging, smallest first. Defer partial merges of few parts."""
    sorted_parts = sorted(part_sizes, key=part_sizes.get)
    for count in range(len(part_sizes), 1, -1):
        *smaller_sizes, largest_size = (
            part_sizes[part] for part in sorted_parts[:count]
        )
        if 2 * sum(smaller_sizes) >= largest_size and (
            count == len(part_sizes) or count >= PARTS_PER_MERGE
        ):
            return sorted_parts[:count]
    return []


class MergedTable:
    """Stores a compacted base plus incremental summaries, and merges them on read.

    Rewriting the base on every flush would take time proportional to the table size. Instead, a
    part is compacted with all smaller parts only once they total half its size. Each summary is
    rewritten O(log n) times, the part count stays low, and rows can arrive arbitrarily late.

    ``merge`` combines summaries and must be commutative and associative.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.parts = Table(spark, location, schema)
        self.progress = self.parts.progress
        self._merge = merge

    def add(self, summaries_df: DataFrame, commit: str) -> bool:
        """Append a pre-merged batch of summaries unless the commit name already exists."""
        if not self.parts.append(summaries_df, commit):
            return False
        snapshot = self.parts.snapshot()
        part_sizes = {
            folder: self.parts.files.size_bytes(folder) for folder in snapshot.folders
        }
        if parts_to_merge := select_parts_to_merge(part_sizes):
            self.parts.rewrite(
                snapshot,
                parts_to_merge,
                self._merge(self.parts.read(parts_to_merge).drop(WRITE_COLUMN)),
            )
        return True

    def read(self) -> DataFrame:
        """Return the merged summaries of all committed flushes."""
        folders = self.parts.snapshot().folders
        summaries_df = self.parts.read(folders).drop(WRITE_COLUMN)
        return self._merge(summaries_df) if len(folders) > 1 else summaries_df
