"""Anomaly detection and next-day forecasting for hourly message volume per key.

Messages are pre-aggregated by hour, so later steps scale only with the number of days.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    map_from_entries,
    max_by,
    percentile,
    pmod,
    struct,
    when,
    zeroifnull,
)

from rowyard.functions.clock import (
    DAY,
    HOUR,
    floor_div,
    time_bucket_index,
    time_bucket_start,
)
from rowyard.functions.keys import KEYS
from rowyard.sources.messages import attribute
from rowyard.sources.tables import read_table

ANOMALY_SPREAD_MULTIPLIER = 5
ANOMALY_MARGIN = 5
FORECAST_DAY = datetime(2025, 3, 9, tzinfo=timezone.utc)
TRAINING_DAYS = 6

_HOURS = list(range(24))


def _hourly_counts(messages: DataFrame) -> DataFrame:
    """Count distinct messages per valid key, epoch ``day`` and ``hour`` of day."""
    hour = col("hour")
    return (
        messages.select(
            "message_id",
            attribute("route_key").alias("route_key"),
            time_bucket_index("publish_ts", HOUR).alias("hour"),
        )
        .filter(col("route_key").isin(*KEYS))
        .groupBy("route_key", "hour")
        .agg(count_distinct("message_id").alias("messages"))
        .withColumns(
            {"day": floor_div(hour, len(_HOURS)), "hour": pmod(hour, len(_HOURS))}
        )
    )


def _fill_missing_hours(counts: DataFrame) -> DataFrame:
    """Zero-fill missing (key, hour) combinations for each day present in the input.

    The ``collect_list`` is bounded at 240 entries per day (10 keys x 24 hours).
    """
    key_hour = struct("route_key", col("hour").cast("int").alias("hour"))
    counts_by_day = counts.groupBy("day").agg(
        map_from_entries(collect_list(struct(key_hour, "messages"))).alias("cells")
    )
    return (
        counts_by_day.withColumn("route_key", explode(lit(list(KEYS))))
        .withColumn("hour", explode(lit(_HOURS)))
        .select(
            "route_key",
            "day",
            "hour",
            zeroifnull(col("cells")[key_hour]).alias("messages"),
        )
    )


def _hour_start() -> Column:
    return time_bucket_start(col("day") * len(_HOURS) + col("hour"), HOUR).alias(
        "hour_start"
    )


def volume_anomalies(messages: DataFrame) -> DataFrame:
    """Detect hourly volume outliers using the median absolute deviation per key and hour of day."""
    key_hour_window = Window.partitionBy("route_key", "hour")
    deviation = col("messages") - col("usual")
    return (
        _fill_missing_hours(_hourly_counts(messages))
        .withColumn("usual", percentile("messages", 0.5).over(key_hour_window))
        .withColumn("spread", percentile(F.abs(deviation), 0.5).over(key_hour_window))
        .filter(
            F.abs(deviation)
            > ANOMALY_SPREAD_MULTIPLIER * col("spread") + ANOMALY_MARGIN
        )
        .select(
            "route_key",
            _hour_start(),
            "messages",
            "usual",
            "spread",
            when(deviation > 0, "high").otherwise("low").alias("direction"),
        )
    )


def forecast_volume(
    messages: DataFrame, day: date, training_days: int = TRAINING_DAYS
) -> DataFrame:
    """Return forecast and actual message counts per key for each hour of a UTC day.

    The forecast is the mean for the same key and hour over the preceding ``training_days``. Each
    (key, hour) pair is forecast independently, so a spike in one cannot distort the others.
    """
    target_day = (day - date(1970, 1, 1)).days
    start_day = target_day - training_days
    publish_ts = col("publish_ts")
    recent = messages.filter(
        (publish_ts >= time_bucket_start(lit(start_day), DAY))
        & (publish_ts < time_bucket_start(lit(target_day + 1), DAY))
    )
    date_spine = messages.sparkSession.range(
        start_day, target_day + 1, numPartitions=1
    ).toDF("day")
    counts = _hourly_counts(recent).unionByName(date_spine, allowMissingColumns=True)

    historical_count = when(col("day") < target_day, col("messages"))
    return (
        _fill_missing_hours(counts)
        .groupBy("route_key", "hour")
        .agg(
            F.max("day").alias("day"),
            max_by("messages", "day").alias("actual"),
            avg(historical_count).alias("forecast"),
        )
        .select("route_key", _hour_start(), "actual", "forecast")
    )


def detect_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in inbound message volume by key and hour."""
    return volume_anomalies(read_table(spark, data_dir, "inbound_messages"))


def forecast_key_volume(
    spark: SparkSession, data_dir: str, *, at: datetime = FORECAST_DAY
) -> DataFrame:
    """Forecast hourly inbound volume for the UTC day containing ``at``, using only prior days."""
    day = at.astimezone(timezone.utc).date()
    return forecast_volume(read_table(spark, data_dir, "inbound_messages"), day)
