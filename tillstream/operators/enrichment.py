"""Enrichment of events with user profiles, and reporting on unmatched events."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_if, lead, lit, when

from tillstream.functions.events import account_id, is_order, json_message, is_non_empty
from tillstream.functions.privacy import SecretKey
from tillstream.functions.times import HOUR, period_start
from tillstream.operators.joins import LookupTable, find_hot_keys, materialize_for_join
from tillstream.operators.ordered import (
    RunningLast,
    choose_event_block,
    with_running_aggregates,
    union_by_name,
)
from tillstream.operators.payloads import decode
from tillstream.operators.privacy import redact
from tillstream.operators.profiles import build_profile_states
from tillstream.session import get_shuffle_partitions
from tillstream.sources.schemas import EVENT_FIELDS, PROFILE_FIELDS
from tillstream.workspace import materialize, observe_aggregates, checkpoint_by_key

# Fields of a published event, in order.
ENRICHED_FIELDS = ("user_id", *PROFILE_FIELDS, "event_name", "page", "order_email")

# Possible enrichment outcomes for a record, and the counter columns: a total plus one per outcome.
OUTCOMES = ("unreadable", "no_user", "unmatched", "enriched")
COUNTER_COLUMNS = ("n_records", *(f"n_{outcome}" for outcome in OUTCOMES))

# Fraction of records that is parsed a second time to detect skewed join keys.
_SKEW_SAMPLE_FRACTION = 0.02

# A batch with at least this many events per user is joined to the full user table, provided that
# each task's share of the table is small enough for a hash join: about 50 MB, which is less than
# sorting the events would need.
_MIN_EVENTS_PER_USER = 4
_MOST_USERS_PER_TASK = 250_000

# An account with more profile states than this is treated as a hot key in the as-of join.
MAX_SCANNED_STATES = 100


def snapshot_users(users: DataFrame) -> LookupTable:
    """Snapshot the user table so that it is read only once across batches."""
    return LookupTable(
        users.select("id", *PROFILE_FIELDS, lit(True).alias("matched")), "id"
    )


def match_users(
    records: DataFrame, snapshot: LookupTable, keep_unmatched: bool = False
) -> DataFrame:
    """Decode raw records and join user profiles; ``matched`` is null where there is no profile."""
    if keep_unmatched:
        return snapshot.join(
            _decode_events(records), "left", like=_sample_events_for_skew(records)
        )
    return snapshot.join(
        _decode_account_events(records), like=_sample_events_for_skew(records)
    )


def build_batch_matcher(
    users: DataFrame, unused: Sequence[str] = ()
) -> Callable[..., DataFrame]:
    """Snapshot the user table and return a function like ``match_users`` for micro-batches.

    A table too large to broadcast is shuffled once, up front. Each batch is then materialized
    without its ``unused`` columns and joined only to the profiles selected by a semi join on its
    distinct ids. For a batch far larger than the table, finding the ids costs more than it saves,
    so the batch is joined to the full table and read back only once.
    """
    users, observation = observe_aggregates(users, n_users=count("*"))
    snapshot = snapshot_users(users)
    if snapshot.is_small:
        return partial(match_users, snapshot=snapshot)
    users_by_id = checkpoint_by_key(snapshot.table, "id")
    n_users = observation.get["n_users"]
    snapshot.table = snapshot.table.hint("shuffle_hash")

    def match_batch(records: DataFrame, keep_unmatched: bool = False) -> DataFrame:
        decoded = (
            _decode_events(records)
            if keep_unmatched
            else _decode_account_events(records)
        )
        events, n_events, skew_sample = materialize_for_join(
            decoded.drop(*unused), "id"
        )
        n_tasks = get_shuffle_partitions(records.sparkSession)
        if n_users <= min(
            n_events // _MIN_EVENTS_PER_USER, n_tasks * _MOST_USERS_PER_TASK
        ):
            profiles = snapshot
        else:
            profiles = LookupTable(
                users_by_id.join(events.select("id").distinct(), "id", "left_semi"),
                "id",
            )
        how = "left" if keep_unmatched else "inner"
        return profiles.join(events, how, where=col("id").isNotNull(), like=skew_sample)

    return match_batch


def _decode_events(records: DataFrame) -> DataFrame:
    events = decode(records, EVENT_FIELDS).withColumn("id", account_id())
    return events.select("seq", "ts", "arrived_at", "readable", "id", *EVENT_FIELDS)


def _decode_account_events(records: DataFrame) -> DataFrame:
    return _decode_events(records).filter(col("id").isNotNull())


def _sample_events_for_skew(records: DataFrame) -> DataFrame:
    """Sample events to detect hot keys. The sample affects the join strategy, not the result."""
    return _decode_events(records.sample(_SKEW_SAMPLE_FRACTION, seed=0))


def to_enriched_events(matched_events: DataFrame) -> DataFrame:
    """Select the published event and profile fields, with the email address redacted."""
    return redact(matched_events).select("seq", "ts", *ENRICHED_FIELDS)


def to_enriched_messages(matched_events: DataFrame) -> DataFrame:
    return to_enriched_events(matched_events).select(
        "seq", "ts", json_message(*ENRICHED_FIELDS).alias("value")
    )


def to_encrypted_messages(matched_events: DataFrame, key: SecretKey) -> DataFrame:
    """Build JSON messages with the PII fields encrypted separately for each event."""
    message = json_message(
        "seq",
        "user_id",
        "event_name",
        "country_code",
        key.encrypt(col("order_email")).alias("order_email_enc"),
        key.encrypt(col("birthdate").cast("string")).alias("birthdate_enc"),
        key.encrypt(col("web_user_agent")).alias("agent_enc"),
    )
    return matched_events.select("seq", "ts", message.alias("value"))


def count_outcomes(events: DataFrame) -> DataFrame:
    """Count decoded records, matched or not, by arrival hour and outcome."""
    outcome = (
        when(~col("readable"), "unreadable")
        .when(~is_non_empty("user_id"), "no_user")
        .when(col("matched").isNull(), "unmatched")
        .otherwise("enriched")
    )
    return events.groupBy(period_start("arrived_at", HOUR).alias("arrival_hour")).agg(
        count("*").alias("n_records"),
        *(count_if(outcome == name).alias(f"n_{name}") for name in OUTCOMES),
    )


def match_users_as_of(
    records: DataFrame, users: DataFrame, changes: DataFrame
) -> DataFrame:
    """Decode raw records and inner join each to its user's profile as of the event time.

    Each event is compared with every profile state of its account. For accounts with more than
    ``MAX_SCANNED_STATES`` states, the states and events are merged into one timeline instead, at
    the cost of a sort.
    """
    states = materialize(build_profile_states(users, changes))
    hot_keys = find_hot_keys(MAX_SCANNED_STATES, states, "id")
    if hot_keys is None:
        matched_events = _join_state_by_lookup(records, states)
    else:
        hot_events = hot_keys.join(
            _decode_account_events(records),
            "left_semi",
            like=_sample_events_for_skew(records),
        )
        matched_events = union_by_name(
            _join_state_by_lookup(records, hot_keys.join(states, "left_anti")),
            _join_state_by_timeline(
                materialize(hot_events), hot_keys.join(states, "left_semi")
            ),
        )
    profile_cols = (f"state.{name}" for name in PROFILE_FIELDS)
    return matched_events.filter("state.exists").select(
        "seq", "ts", *EVENT_FIELDS, *profile_cols
    )


def _join_state_by_lookup(records: DataFrame, states: DataFrame) -> DataFrame:
    valid_until = lead("changed_at").over(
        Window.partitionBy("id").orderBy("changed_at")
    )
    validity_periods = LookupTable(states.withColumn("until", valid_until), "id")
    has_started = col("changed_at").isNull() | (col("changed_at") <= col("ts"))
    has_ended = col("until").isNotNull() & (col("until") <= col("ts"))
    events = _decode_account_events(records)
    return validity_periods.join(
        events, where=has_started & ~has_ended, like=_sample_events_for_skew(records)
    )


def _join_state_by_timeline(events: DataFrame, states: DataFrame) -> DataFrame:
    # States have a null ``seq``, so they sort before events with the same timestamp.
    timeline = with_running_aggregates(
        union_by_name(events, states.withColumnRenamed("changed_at", "ts")),
        ["id"],
        ["ts", "seq"],
        choose_event_block(events),
        state=RunningLast(col("state")),
    )
    return timeline.filter(col("seq").isNotNull())


def find_unmatched_users(
    events: DataFrame, users: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return each ``user_id`` not in the snapshot, with a reason and its record and order counts."""
    known_ids = (
        union_by_name(
            users.select("id", lit(True).alias("in_snapshot")), changes.select("id")
        )
        .groupBy("id")
        .agg((count("in_snapshot") > 0).alias("in_snapshot"))
    )
    counts_by_user = events.groupBy("user_id").agg(
        count("*").alias("n_records"), count_if(is_order()).alias("n_orders")
    )
    reason = (
        when(~is_non_empty("user_id"), "no_user")
        .when(col("id").isNull(), "not_an_id")
        .when(col("in_snapshot").isNotNull(), "stale_snapshot")
        .otherwise("unknown")
    )
    return (
        LookupTable(known_ids, "id")
        .join(counts_by_user.withColumn("id", account_id()), "left")
        .filter(~col("in_snapshot").eqNullSafe(True))
        .select("user_id", reason.alias("reason"), "n_records", "n_orders")
    )
