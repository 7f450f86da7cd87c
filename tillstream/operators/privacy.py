"""Redaction, pseudonymization and erasure of personal data in stored and shared datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, year

from tillstream.functions.events import account_id, normalized_email
from tillstream.functions.privacy import (
    REDACTED,
    SecretKey,
    count_emails,
    redact_emails,
)
from tillstream.operators.joins import LookupTable
from tillstream.operators.ordered import union_by_name


def redact(events: DataFrame, columns: Sequence[str] = ("order_email",)) -> DataFrame:
    """Redact ``columns`` on every row, so the output does not reveal whether a value was present."""
    return events.withColumns({name: lit(REDACTED) for name in columns})


def redact_addresses(
    events: DataFrame, columns: Sequence[str] = ("page", "item_url")
) -> DataFrame:
    """Redact email addresses within string columns and count them in ``n_redacted``."""
    n_redacted = sum(count_emails(col(name)) for name in columns)
    redacted_columns = {name: redact_emails(col(name)) for name in columns}
    return events.withColumns({"n_redacted": n_redacted, **redacted_columns})


def find_address_leaks(events: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count the events that contain an email address, per field and event name."""
    email_counts = (
        struct(lit(name).alias("field_name"), count_emails(col(name)).alias("n"))
        for name in fields
    )
    return (
        events.select("ts", "event_name", inline(array(*email_counts)))
        .filter(col("n") > 0)
        .groupBy("field_name", "event_name")
        .agg(
            count("*").alias("n_records"),
            F.sum("n").alias("n_addresses"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )


def pseudonymize(events: DataFrame, key: SecretKey) -> DataFrame:
    """Replace ``user_id`` and ``order_email`` with tokens that can still be counted and joined."""
    tokens = {
        "user_token": key.token(col("user_id")),
        "email_token": key.token(normalized_email()),
    }
    return events.withColumns(tokens).drop("user_id", "order_email")


def erase_accounts(
    events: DataFrame, account_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the events without the given accounts, and an audit log of events removed per id.

    Events are also deduplicated. That is the only step that shuffles full rows, unless there are
    too many ids to broadcast.
    """
    erased_ids = LookupTable(account_ids, "id")
    keyed_events = events.withColumn("id", account_id())
    removed_events = erased_ids.join(
        keyed_events.select("id", "seq").distinct(), "left_semi", like=keyed_events
    )
    removed_counts = removed_events.groupBy("id").agg(count("*").alias("n_removed"))
    audit_log = erased_ids.table.join(removed_counts, "id", "left").fillna(
        {"n_removed": 0}
    )
    return (
        erased_ids.join(keyed_events.distinct(), "left_anti", like=keyed_events).drop(
            "id"
        ),
        audit_log,
    )


def compute_k_anonymity(users: DataFrame) -> DataFrame:
    """Count equivalence classes and their users by class size, for three quasi-identifier sets."""
    quasi_identifiers = {
        "full": ("birthdate", "country_code", "web_user_agent"),
        "no_agent": ("birthdate", "country_code"),
        "birth_year": (year("birthdate"), "country_code"),
    }
    group_sizes = (
        users.groupBy(*fields)
        .agg(count("*").alias("group_size"))
        .select(lit(detail_level).alias("detail"), "group_size")
        for detail_level, fields in quasi_identifiers.items()
    )
    return (
        union_by_name(*group_sizes)
        .groupBy("detail", "group_size")
        .agg(count("*").alias("n_groups"), F.sum("group_size").alias("n_users"))
    )
