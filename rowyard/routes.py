"""Routes that map output rows to destination tables, including the two standard routes."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substr, when
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rowyard.functions.keys import KEYS
from rowyard.functions.text import NAME_PATTERN, is_valid_name


@dataclass(frozen=True)
class Route:
    """Maps rows with a given tag to a destination id and table, based on their routing key.

    The schema is defined on the route and never looked up by destination id, so two routes can
    share ids without picking up each other's columns.

    Attributes:
        dataset: The dataset name or, with ``per_key``, the prefix that the key is appended to.
        keys: The allowed keys. ``None`` allows any key that is valid as part of a name.
        id_prefix: Prepended to the key in destination ids to distinguish them across routes.
        invalid_value_reason: The rejection reason for a row with a value of the wrong type.
    """

    name: str
    tag: str
    dataset: str
    table_name: str
    schema: StructType
    per_key: bool = False
    keys: tuple[str, ...] | None = KEYS
    id_prefix: str = ""
    invalid_value_reason: str = "bad_value"

    def __post_init__(self) -> None:
        if any(name.startswith("_") for name in self.schema.names):
            raise ValueError(
                "Column names that start with an underscore are kept for lineage."
            )
        if self.keys is not None and not self.keys:
            raise ValueError("A route needs at least one key, or None to allow any.")

    def accepts_key(self, key: Column) -> Column:
        is_allowed = is_valid_name(key) if self.keys is None else key.isin(*self.keys)
        return key.isNotNull() & is_allowed

    def destination_id(self, key: Column) -> Column:
        """Return the destination id for a key, or null if the key is invalid."""
        return when(self.accepts_key(key), concat(lit(self.id_prefix), key))

    def key_of(self, destination_id: Column) -> Column:
        """Extract the key from a destination id by stripping the prefix."""
        return substr(destination_id, lit(len(self.id_prefix) + 1))

    def dataset_of(self, destination_id: Column) -> Column:
        """Return the dataset for a destination id. All ids share one unless ``per_key`` is set."""
        if not self.per_key:
            return lit(self.dataset)
        return concat(lit(self.dataset), self.key_of(destination_id))

    def address_fault(self, key: Column) -> Column:
        """Return "bad_key" or "bad_name" if a key cannot be routed to a table, otherwise null."""
        is_invalid_key = ~self.accepts_key(key) if self.per_key else lit(False)
        return when(is_invalid_key, "bad_key").when(
            self._has_illegal_name(key), "bad_name"
        )

    def known_datasets(self) -> list[str]:
        """Return the dataset names that are known without reading any data."""
        return (
            [self.dataset + key for key in self.keys or ()]
            if self.per_key
            else [self.dataset]
        )

    def can_reach(self, dataset: str, table_name: str) -> bool:
        """Check whether any valid key routes to the given table."""
        if table_name != self.table_name:
            return False
        if self.per_key and self.keys is None:
            return dataset.startswith(self.dataset) and _is_valid_name(
                dataset.removeprefix(self.dataset)
            )
        return dataset in self.known_datasets() and _is_valid_name(dataset)

    def has_stem_of(self, dataset: str, table_name: str) -> bool:
        """Check whether a table has this route's per-key dataset prefix and table name."""
        return (
            self.per_key
            and table_name == self.table_name
            and dataset.startswith(self.dataset)
        )

    def leads_to(self, dataset: Column, table_name: Column) -> Column:
        """Return the ``can_reach`` check as a column expression."""
        key = substr(dataset, lit(len(self.dataset) + 1))
        is_valid_key = self.accepts_key(key) if self.per_key else key == ""
        return (
            (table_name == self.table_name)
            & dataset.startswith(self.dataset)
            & is_valid_key
        )

    def _has_illegal_name(self, key: Column) -> Column:
        if not _is_valid_name(self.table_name):
            return lit(True)
        if self.per_key and self.keys is not None:
            return key.isin(
                [k for k in self.keys if not _is_valid_name(self.dataset + k)]
            )
        return lit(not _is_valid_name(self.dataset))


def _is_valid_name(name: str) -> bool:
    return re.fullmatch(NAME_PATTERN, name) is not None


def find_destination_conflicts(
    routes: Iterable[Route],
) -> dict[tuple[str, str], list[str]]:
    """Map each (dataset, table) pair targeted by multiple routes to the names of those routes."""
    routes = list(routes)
    dynamic_routes = [route for route in routes if not route.known_datasets()]
    routes_by_table = defaultdict(list)
    for route in routes:
        for dataset in route.known_datasets():
            routes_by_table[dataset, route.table_name].append(route.name)
    for table_id, names in routes_by_table.items():
        names.extend(
            route.name for route in dynamic_routes if route.can_reach(*table_id)
        )
    return {
        table_id: sorted(names)
        for table_id, names in routes_by_table.items()
        if len(names) > 1
    }


# Names, schemas and destination id prefixes of the standard destinations.
SHARED_DATASET = "ALL_TEST"
PER_KEY_DATASET_PREFIX = "INDIVIDUAL_TEST_"
TABLE_NAME = "gps_test"
NARROW_SCHEMA = StructType(
    [StructField("id", LongType()), StructField("name", StringType())]
)
WIDE_SCHEMA = StructType([*NARROW_SCHEMA, StructField("extra_field", StringType())])
WIDE_PREFIX = "a"
NARROW_PREFIX = "i"

WIDE = Route(
    name="wide",
    tag="wide",
    dataset=SHARED_DATASET,
    table_name=TABLE_NAME,
    schema=WIDE_SCHEMA,
    invalid_value_reason="bad_id",
)
NARROW = Route(
    name="narrow",
    tag="narrow",
    dataset=PER_KEY_DATASET_PREFIX,
    table_name=TABLE_NAME,
    schema=NARROW_SCHEMA,
    per_key=True,
    invalid_value_reason="bad_id",
)
STANDARD_ROUTES = (WIDE, NARROW)
PREFIXED_ROUTES = (
    replace(WIDE, id_prefix=WIDE_PREFIX),
    replace(NARROW, id_prefix=NARROW_PREFIX),
)
STANDARD_TAGS = (WIDE.tag, NARROW.tag)
