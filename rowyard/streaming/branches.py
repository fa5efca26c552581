"""Join the wide and narrow outputs of a fan-out to find unmatched rows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    equal_null,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from rowyard.functions.clock import floor_div, to_micros
from rowyard.operators.fanout import extract_output
from rowyard.operators.unions import union_by_name
from rowyard.routes import STANDARD_TAGS
from rowyard.session import new_scratch_path
from rowyard.sinks.merged import MergedTable
from rowyard.sources.tables import stream_table
from rowyard.streaming.flushes import FLUSH_INTERVAL, start_merging
from rowyard.streaming.redeliveries import with_arrival_watermark

_SCHEMA = (
    "element_id bigint, wide_row_id bigint, narrow_row_id bigint, same_key boolean"
)
# Smaller time buckets replicate more rows into two buckets; larger ones compare more non-matches.
_TIME_BUCKET_WIDTH_FACTOR = 4
# Session config key and default for the number of salt values per join side. Each row is
# replicated that many times, and the value must not change for the lifetime of a checkpoint.
MATCH_SPLITS = "spark.rowyard.matchSplits"
_DEFAULT_MATCH_SPLITS = 2


def _drop_superseded_unmatched_rows(matches: DataFrame) -> DataFrame:
    """Drop the unmatched record written on a row's arrival once that row has a match."""
    wide_id = col("wide_row_id")
    narrow_id = col("narrow_row_id")
    is_pair = wide_id.isNotNull() & narrow_id.isNotNull()
    pairs = matches.filter(is_pair)
    matched_ids = pairs.select(
        posexplode(array(wide_id, narrow_id)).alias("side", "row_id")
    )
    arrivals = matches.filter(~is_pair).withColumns(
        {"side": wide_id.isNull().cast("int"), "row_id": coalesce(wide_id, narrow_id)}
    )
    unmatched = arrivals.join(matched_ids.distinct(), ["side", "row_id"], "left_anti")
    return pairs.unionByName(unmatched.drop("side", "row_id"))


def match_table(spark: SparkSession, location: str) -> MergedTable:
    """Return the table of matched pairs and rows that are still unmatched."""
    return MergedTable(spark, location, _SCHEMA, _drop_superseded_unmatched_rows)


def _prepare_join_side(rows: DataFrame, side: str) -> DataFrame:
    return rows.select(
        "element_id",
        col("row_id").alias(f"{side}_row_id"),
        col("route_key").alias(f"{side}_key"),
        unix_micros("emitted_ts").alias(f"{side}_time"),
    )


def _with_join_salt(rows: DataFrame, side: str, other_side: str) -> DataFrame:
    """Salt and replicate rows so that each wide/narrow pair shares exactly one salt combination."""
    num_salts = int(
        rows.sparkSession.conf.get(MATCH_SPLITS, str(_DEFAULT_MATCH_SPLITS))
    )
    salted = rows.withColumn(
        f"{side}_line", pmod(xxhash64(f"{side}_row_id"), num_salts)
    )
    return salted.withColumn(f"{other_side}_line", explode(lit(list(range(num_salts)))))


def _join_branches(
    wide: DataFrame,
    narrow: DataFrame,
    tolerance_us: int,
    remember_for: timedelta | None,
) -> DataFrame:
    """Join on element and time bucket, so a recurring element only compares rows close in time."""
    in_range = F.abs(col("wide_time") - col("narrow_time")) <= tolerance_us
    if remember_for is not None:
        wide = with_arrival_watermark(wide, "wide_arrived", timedelta(0))
        narrow = with_arrival_watermark(narrow, "narrow_arrived", timedelta(0))
        arrived = col("narrow_arrived")
        in_range &= col("wide_arrived").between(
            arrived - remember_for, arrived + remember_for
        )
    width = _TIME_BUCKET_WIDTH_FACTOR * tolerance_us
    first_bucket, last_bucket = (
        floor_div(col("narrow_time") + offset, width)
        for offset in (-tolerance_us, tolerance_us)
    )
    bucketed_narrow = narrow.withColumn(
        "slot", explode(sequence(first_bucket, last_bucket))
    )
    join_keys = ["element_id", "slot", "wide_line", "narrow_line"]
    same_key = equal_null("wide_key", "narrow_key")
    return (
        _with_join_salt(
            wide.withColumn("slot", floor_div(col("wide_time"), width)),
            "wide",
            "narrow",
        )
        .join(_with_join_salt(bucketed_narrow, "narrow", "wide"), join_keys)
        .filter(in_range)
        .select(
            "element_id", "wide_row_id", "narrow_row_id", same_key.alias("same_key")
        )
    )


def start_matching(
    wide: DataFrame,
    narrow: DataFrame,
    table: MergedTable,
    flush_interval: timedelta | None = FLUSH_INTERVAL,
    remember_for: timedelta | None = None,
    tolerance: timedelta = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Match rows from two streams that share an element and were emitted within ``tolerance``.

    A stream-stream outer join requires a watermark, which would drop late rows and delay the last
    unmatched ones. This uses an inner join and derives unmatched rows in the table. Rows stay in
    the join state indefinitely, or for ``remember_for`` after arrival.
    """
    wide = _prepare_join_side(wide, "wide")
    narrow = _prepare_join_side(narrow, "narrow")
    pairs = _join_branches(wide, narrow, to_micros(tolerance), remember_for)
    updates = union_by_name(
        [
            pairs,
            wide["element_id", "wide_row_id"],
            narrow["element_id", "narrow_row_id"],
        ]
    )
    return start_merging(
        updates, table, flush_interval, _drop_superseded_unmatched_rows, cache=True
    )


def start_matching_outputs(
    keyed: DataFrame,
    table: MergedTable,
    flush_interval: timedelta | None = FLUSH_INTERVAL,
    remember_for: timedelta | None = None,
) -> StreamingQuery:
    """Match the wide and narrow outputs of a single keyed stream."""
    wide, narrow = (extract_output(keyed, tag) for tag in STANDARD_TAGS)
    return start_matching(wide, narrow, table, flush_interval, remember_for)


def stream_match_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all wide/narrow pairs emitted at most five minutes apart, plus unmatched rows."""
    table = match_table(spark, new_scratch_path(spark, "matches"))
    keyed = stream_table(spark, data_dir, "keyed_rows")
    start_matching_outputs(keyed, table, flush_interval=None).awaitTermination()
    return table.read()
