"""Explicit schemas. Schema inference is never used, so producers cannot change a job's columns."""

# Payload fields read by each job; all are nullable strings.
EVENT_FIELDS = ("user_id", "event_name", "page", "item_url", "order_email", "channel")
FRAUD_FIELDS = ("user_id", "event_name", "item_url")
ATTRIBUTION_FIELDS = ("user_id", "order_id", "event_name", "channel")
ALL_FIELDS = (*EVENT_FIELDS, "order_id")

PROFILE_FIELDS = ("birthdate", "country_code", "web_user_agent")


def build_string_schema(*column_names: str) -> str:
    """Build a DDL schema with one string column per name."""
    return ", ".join(f"{name} string" for name in column_names)


PROFILE_SCHEMA = "birthdate date, country_code string, web_user_agent string"

RECORD_SCHEMA = (
    "seq bigint, partition_id bigint, record_offset bigint, ts timestamp, arrived_at timestamp, "
    "value binary"
)
KAFKA_SOURCE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "headers array<struct<key: string, value: binary>>"
)
HISTORY_SCHEMA = f"seq bigint, ts timestamp, {build_string_schema(*ALL_FIELDS)}"
USER_SCHEMA = f"id bigint, {PROFILE_SCHEMA}"
USER_CHANGE_SCHEMA = (
    f"change_id bigint, changed_at timestamp, change_kind string, {USER_SCHEMA}"
)
JOB_BATCH_SCHEMA = (
    "job_name string, run_no bigint, batch_no bigint, partition_id bigint, from_offset bigint, "
    "until_offset bigint, finished_at timestamp"
)
FRAUD_REVIEW_SCHEMA = (
    "review_id bigint, user_id string, reviewed_at timestamp, is_fraud boolean"
)
ORDER_VALUE_SCHEMA = (
    "entry_id bigint, booked_at timestamp, order_id string, amount_cents bigint"
)
CHANNEL_COST_SCHEMA = (
    "cost_id bigint, cost_date date, channel string, cost_cents bigint"
)
