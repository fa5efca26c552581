"""Let bindings for reusing an expensive subexpression within a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` and its lambdas reference it."""
    return transform(array(value), lambda x: body(x))[0]
