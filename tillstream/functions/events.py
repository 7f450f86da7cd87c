"""Predicates and derived columns for shop events."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    length,
    lit,
    struct,
    substring_index,
    to_json,
    translate,
    trim,
    when,
)

# Event names handled by the jobs, and the default channel for traffic without one.
VISIT = "visit"
ADD_TO_CART = "add_to_cart"
ORDER_CONFIRMED = "order_confirmed"
ORGANIC = "organic"

# Maximum length of the attribution table's string columns, in code points.
MAX_STORED_LENGTH = 50


def is_non_empty(col_name: str) -> Column:
    """Check that a column is neither null nor empty. Whitespace counts as non-empty."""
    return col(col_name).isNotNull() & (col(col_name) != "")


def has_event_name(event_name: str) -> Column:
    return col("event_name").eqNullSafe(event_name)


def is_visit() -> Column:
    return has_event_name(VISIT)


def is_order() -> Column:
    return has_event_name(ORDER_CONFIRMED)


def is_cart_add() -> Column:
    """Match add-to-cart events with a non-empty ``user_id`` and ``item_url``."""
    return (
        has_event_name(ADD_TO_CART) & is_non_empty("user_id") & is_non_empty("item_url")
    )


def event_channel() -> Column:
    """Return the event's channel, defaulting to organic when it is null or empty."""
    return when(is_non_empty("channel"), col("channel")).otherwise(ORGANIC)


def coalesce_to_organic(channel: Column | str) -> Column:
    return coalesce(channel, lit(ORGANIC))


def account_id() -> Column:
    """Parse ``user_id`` as a bigint account ID; null for guests, malformed values and overflow.

    Surrounding spaces, a sign and leading zeros are allowed. A plain cast would also accept tabs
    and line breaks, and in ANSI mode it would fail the job on the first guest ID.
    """
    user_id = col("user_id")
    return when(user_id.rlike(r"\A *+[+-]?[0-9]++ *+\z"), user_id.try_cast("bigint"))


def normalized_email() -> Column:
    """Return ``order_email`` with surrounding spaces trimmed and ASCII letters lowercased."""
    return translate(
        trim("order_email"), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column | str) -> Column:
    """Strip the query string and fragment from a URL."""
    return substring_index(substring_index(url, "?", 1), "#", 1)


def exceeds_max_length(*col_names: str) -> Column:
    """Check whether any of the columns exceeds the attribution table's length limit."""
    return greatest(lit(0), *map(length, col_names)) > MAX_STORED_LENGTH


def json_message(*cols: Column | str) -> Column:
    """Serialize the columns to a compact JSON object in the given order, omitting nulls."""
    return to_json(struct(*cols), {"ignoreNullFields": "true"})
