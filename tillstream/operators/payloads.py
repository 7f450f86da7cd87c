"""Decoding, validation and schema profiling of raw record payloads."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    from_json,
    length,
    lit,
    lower,
    schema_of_variant,
    substring_index,
    try_parse_json,
    when,
)

from tillstream.functions.events import (
    ADD_TO_CART,
    is_cart_add,
    has_event_name,
    is_order,
    is_non_empty,
    exceeds_max_length,
)
from tillstream.session import settings
from tillstream.sources.schemas import ALL_FIELDS, build_string_schema
from tillstream.workspace import materialize

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_unread",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def decode(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add the payload's top-level ``fields`` as string columns, plus a ``readable`` flag.

    Records whose payload is not a complete JSON object are kept, with all fields set to null.
    """
    schema = build_string_schema(*fields, "_unread")
    parsed = from_json(col("value").cast("string"), schema, _STRICT_JSON_OPTIONS)
    # The generator blocks predicate pushdown, which would re-parse the payload for each filter term.
    parsed_records = records.withColumn("_parsed", parsed).withColumn(
        "_payload", explode(array("_parsed"))
    )
    payload = col("_payload")
    is_readable = payload.isNotNull() & payload["_unread"].isNull()
    field_columns = {field: when(is_readable, payload[field]) for field in fields}
    return parsed_records.withColumns({**field_columns, "readable": is_readable}).drop(
        "_parsed", "_payload"
    )


def may_contain(substrings: Sequence[str]) -> Column:
    """Build a cheap pre-parse filter that rejects most payloads containing none of ``substrings``.

    A printable string with no quotes or slashes can only appear in JSON literally or through a
    Unicode escape, so such strings produce no false negatives.
    """
    payload = col("value").cast("string")
    return reduce(
        operator.or_,
        (payload.contains(substring) for substring in (*substrings, "\\u")),
    )


def mask_irrelevant_payloads(
    records: DataFrame, event_names: Sequence[str]
) -> DataFrame:
    """Null out payloads that cannot match ``event_names`` to avoid parsing them. Keeps all rows."""
    return records.withColumn("value", when(may_contain(event_names), col("value")))


def parse_events(
    records: DataFrame,
    fields: Sequence[str] = ALL_FIELDS,
    *,
    named: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse records into events with ``seq``, ``ts``, the ``keep`` columns and payload ``fields``.

    If ``named`` is given, return only events with one of those names.
    """
    if named:
        candidates = records.filter(may_contain(named))
        events = decode(candidates, fields).filter(col("event_name").isin(*named))
    else:
        events = decode(records, fields)
    return events.select("seq", "ts", *keep, *fields)


def with_rejection_reason(records: DataFrame) -> DataFrame:
    """Decode records and add the first failed validation check as ``reason`` (null if valid)."""
    reason = (
        when(coalesce(length("value"), lit(0)) == 0, "no_payload")
        .when(~col("readable"), "unreadable")
        .when(~is_non_empty("event_name"), "no_event_name")
        .when(has_event_name(ADD_TO_CART) & ~is_cart_add(), "incomplete_add")
        .when(is_order() & ~is_non_empty("order_id"), "no_order_id")
        .when(exceeds_max_length("user_id", "order_id", "channel"), "too_long")
    )
    return decode(records, ALL_FIELDS).withColumn("reason", reason)


def profile_payload_fields(records: DataFrame) -> DataFrame:
    """Count the top-level fields of all payloads by name and JSON type."""
    spark_type = substring_index(schema_of_variant("value"), "<", 1).alias("type")
    json_type = (
        when(col("type").isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), lower("type"))
        .when(col("type") == "VOID", "null")
        .otherwise("number")
    )
    # Spark reads this setting at execution time, so materialize the result inside the block.
    with settings(
        records.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        payload = try_parse_json(col("value").cast("string"))
        payload_fields = records.select(
            "ts", explode(payload.try_cast("map<string, variant>"))
        )
        return materialize(
            payload_fields.groupBy(col("key").alias("field_name"), spark_type)
            .agg(
                count("*").alias("n"),
                F.min("ts").alias("first"),
                F.max("ts").alias("last"),
            )
            .groupBy("field_name", json_type.alias("json_type"))
            .agg(
                F.sum("n").alias("n_records"),
                F.min("first").alias("first_seen"),
                F.max("last").alias("last_seen"),
            )
            .withColumn("declared", col("field_name").isin(*ALL_FIELDS))
        )
