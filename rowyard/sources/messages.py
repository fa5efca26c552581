"""Subscription source: an unbounded stream of messages, each with a payload and attributes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from rowyard.sources.tables import read_stream


def read_subscription(
    spark: SparkSession,
    location: str,
    source_format: str = "parquet",
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Stream messages from a location, including redeliveries."""
    return read_stream(spark, location, "inbound_messages", source_format, options)


def attribute(name: str) -> Column:
    """Return the message attribute with this exact name, or null if it is missing."""
    return col("attributes")[name]
