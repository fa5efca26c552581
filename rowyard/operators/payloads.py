"""Parsing of message payloads into rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, posexplode, when

from rowyard.functions import strict_json
from rowyard.functions.text import decode_utf8
from rowyard.routes import NARROW
from rowyard.sources.messages import attribute
from rowyard.sources.tables import read_table


def with_json_members(messages: DataFrame) -> DataFrame:
    """Parse the payload into ``members``; null unless it is a single strict UTF-8 JSON object."""
    return strict_json.with_json_object(
        messages, "members", decode_utf8(col("payload"))
    )


def _parse_row_id(members: Column) -> Column:
    return strict_json.as_integer(members["id"], allow_quoted=True)


def _id_reject_reason(members: Column) -> Column:
    return when(members["id"].isNotNull() & _parse_row_id(members).isNull(), "bad_id")


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Add each payload's id, name and extra_field, plus a reject ``reason`` if it is invalid."""
    members = col("members")
    decoded_columns = {
        "id": _parse_row_id(members),
        "name": strict_json.as_text(members["name"]),
        "extra_field": strict_json.as_text(members["extra_field"]),
        "reason": when(members.isNull(), "malformed").otherwise(
            _id_reject_reason(members)
        ),
    }
    return with_json_members(messages).withColumns(decoded_columns).drop("members")


def unpack_records(messages: DataFrame) -> DataFrame:
    """Explode each message's ``records`` array into one narrow row or reject reason per element."""
    # The field name must appear literally or Unicode-escaped, so filter out other payloads before
    # shuffling and parsing.
    payload_text = col("payload").cast("string")
    batches_df = (
        messages.filter(
            payload_text.contains('"records"') | payload_text.contains("\\u00")
        )
        .select("message_id", "payload", attribute("route_key").alias("route_key"))
        .distinct()
    )
    elements = posexplode(strict_json.as_array(col("members")["records"]))
    records_df = (
        with_json_members(batches_df)
        .select("message_id", "route_key", elements.alias("record_no", "element"))
        .withColumn("record", strict_json.as_object(col("element")))
    )
    record = col("record")
    route_key = col("route_key")
    reject_reason = coalesce(
        when(record.isNull(), "not_object"),
        _id_reject_reason(record),
        NARROW.address_fault(route_key),
    )
    output_columns = {
        "dataset": NARROW.dataset_of(NARROW.destination_id(route_key)),
        "id": _parse_row_id(record),
        "name": strict_json.as_text(record["name"]),
    }
    return records_df.withColumn("reason", reject_reason).select(
        "message_id",
        "record_no",
        *(
            when(col("reason").isNull(), value).alias(name)
            for name, value in output_columns.items()
        ),
        "reason",
    )


def fanout_batched_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode batched messages and route or reject each record independently."""
    return unpack_records(read_table(spark, data_dir, "inbound_messages"))
