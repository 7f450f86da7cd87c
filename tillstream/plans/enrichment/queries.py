"""Enrichment jobs, audits of dropped records, and user table maintenance."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json

from tillstream.operators import enrichment, profiles
from tillstream.operators.enrichment import COUNTER_COLUMNS, ENRICHED_FIELDS
from tillstream.operators.payloads import parse_events
from tillstream.plans.loads import iter_weekly_loads
from tillstream.sinks import LabeledSink
from tillstream.sinks.folders import write_table
from tillstream.sources.schemas import PROFILE_SCHEMA, build_string_schema
from tillstream.sources.shop import Shop
from tillstream.streaming.app import await_all
from tillstream.streaming.enrichment import start_enrichment
from tillstream.streaming.replay import Replay
from tillstream.workspace import new_temp_path

_PUBLISHED_FIELDS = ("user_id", "event_name", "page")


def enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the events of known users to their profiles and drop the email address.

    This is the batch equivalent of the enrichment stream, with the fields as columns. Use it to
    audit or backfill the stream.
    """
    shop = Shop(spark, data_dir)
    snapshot = enrichment.snapshot_users(shop.users())
    return enrichment.to_enriched_events(
        enrichment.match_users(shop.records(), snapshot)
    )


def enrich_republish_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic through the enrichment stream and return the published JSON messages.

    Each event includes its user's profile, so consumers need no access to the user table or to
    email addresses. Events from guests and unknown users are not published.
    """
    shop = Shop(spark, data_dir)
    replay = Replay(spark, shop.archive, in_any_order=True)
    messages = replay.table("processed-events")
    replay.play(lambda app: start_enrichment(app, shop.users(), messages))
    return messages.read("seq bigint, value string")


def enrich_restart_new_snapshot(
    spark: SparkSession,
    data_dir: str,
    restart: datetime = datetime(2024, 2, 26, tzinfo=UTC),
) -> DataFrame:
    """Simulate restarting the enrichment stream with a user snapshot as of ``restart``.

    A running job never reloads the user table, so refreshing it requires a restart. Records that
    arrived before ``restart`` keep the old profiles; ``run_no`` identifies the publishing run.
    """
    shop = Shop(spark, data_dir)
    replay = Replay(spark, shop.archive)
    messages = replay.table("processed-events")
    app = replay.on_empty_topic()

    changes = shop.user_changes().filter(col("changed_at") < restart)
    for run_no, arrival_filter, users in (
        (1, col("arrived_at") < restart, shop.users()),
        (
            2,
            col("arrived_at") >= restart,
            profiles.apply_changes(shop.users(), changes),
        ),
    ):
        app.topic.publish(shop.records().filter(arrival_filter))
        await_all(
            [start_enrichment(app, users, LabeledSink(messages, {"run_no": run_no}))]
        )

    parsed_event = from_json(
        "value",
        f"{PROFILE_SCHEMA}, {build_string_schema(*_PUBLISHED_FIELDS, 'order_email')}",
    )
    published = messages.read("seq bigint, run_no int, value string").withColumn(
        "event", parsed_event
    )
    return published.select(
        "seq", "run_no", *(f"event.{name}" for name in ENRICHED_FIELDS)
    )


def quality_counters_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment stream and return its data quality counters per arrival hour.

    The join drops records silently, so a broken producer or a stale user table is only visible
    here, as an increase in malformed, anonymous or unmatched records.
    """
    shop = Shop(spark, data_dir)
    replay = Replay(spark, shop.archive, in_any_order=True)
    messages = replay.table("processed-events")
    counters = replay.table("counters")
    replay.play(lambda app: start_enrichment(app, shop.users(), messages, counters))

    counter_schema = ", ".join(f"{name} bigint" for name in COUNTER_COLUMNS)
    batch_counts = counters.read(f"arrival_hour timestamp, {counter_schema}")
    return batch_counts.groupBy("arrival_hour").agg(
        *(F.sum(name).alias(name) for name in COUNTER_COLUMNS)
    )


def enrich_as_of_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to its user's profile as of the event time, using the change feed.

    Unlike a static snapshot, this matches users who signed up later, reflects location changes, and
    excludes events sent after an account was closed.
    """
    shop = Shop(spark, data_dir)
    matched = enrichment.match_users_as_of(
        shop.records(), shop.users(), shop.user_changes()
    )
    return enrichment.to_enriched_events(matched).drop("ts")


def enrichment_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users whose events enrichment drops, with the reason and record and order counts.

    The reason indicates the fix: restart the job for 'stale_snapshot', fix the producer for
    'not_an_id' and 'no_user', and check the user table for 'unknown'.
    """
    shop = Shop(spark, data_dir)
    events = parse_events(shop.records(), ("user_id", "event_name"))
    return enrichment.find_unmatched_users(events, shop.users(), shop.user_changes())


def users_apply_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the user snapshot and merge the change feed into it in weekly batches.

    This keeps the user table current for enrichment without querying the shop's database. Changes
    may be duplicated or out of order; the latest change per id wins.
    """
    shop = Shop(spark, data_dir)
    table = profiles.UserTable(spark, target or new_temp_path(spark, "users"))
    table.load_snapshot(shop.users())
    for _, changes in iter_weekly_loads(shop.user_changes(), "changed_at"):
        table.merge(changes)
    return table.read()


def user_profile_versions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each user's profile history with validity intervals (SCD Type 2).

    Use this for point-in-time reporting. No-op changes create no new version, a deletion closes the
    current version, and a null bound means the interval is open-ended.
    """
    shop = Shop(spark, data_dir)
    versions = profiles.build_profile_versions(shop.users(), shop.user_changes())
    return write_table(versions, target or new_temp_path(spark, "profile-versions"))
