"""Change data capture (CDC) and version history for the user table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, when

from tillstream.operators.ordered import (
    RunningLast,
    RunningSum,
    has_hot_users,
    with_running_aggregates,
    union_by_name,
    time_block,
)
from tillstream.sinks.folders import KeyedTable
from tillstream.sources.schemas import PROFILE_FIELDS, USER_CHANGE_SCHEMA
from tillstream.workspace import materialize

# Changes are applied in this order. Snapshot rows are null in both columns, so they sort first.
_CHANGE_ORDER = ("changed_at", "change_id")


def _is_delete() -> Column:
    return col("change_kind").eqNullSafe("delete")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each id, regardless of duplicate or out-of-order delivery."""
    latest_change = max_by(struct(*changes.columns), struct(*_CHANGE_ORDER))
    return changes.groupBy("id").agg(latest_change.alias("last")).select("last.*")


def get_deleted_ids(changes: DataFrame) -> DataFrame:
    """Return the ids whose latest change is a delete."""
    change_kinds = changes.select("id", "change_kind", *_CHANGE_ORDER)
    return get_latest_changes(change_kinds).filter(_is_delete()).select("id")


def apply_changes(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the user table with the changes applied."""
    return _exclude_deletes(get_latest_changes(union_by_name(changes, users)))


def _exclude_deletes(latest_changes: DataFrame) -> DataFrame:
    last_change_id = col("change_id").alias("last_change_id")
    return latest_changes.filter(~_is_delete()).select(
        "id", *PROFILE_FIELDS, last_change_id
    )


class UserTable:
    """A persisted user table kept up to date from its change feed.

    Deleted ids are kept as tombstones, so a late-arriving older change cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._rows = KeyedTable(
            spark, path, USER_CHANGE_SCHEMA, ["id"], greatest=_CHANGE_ORDER
        )

    def load_snapshot(self, users: DataFrame) -> None:
        self._rows.upsert(users)

    def merge(self, changes: DataFrame) -> None:
        self._rows.upsert(get_latest_changes(changes))

    def read(self) -> DataFrame:
        return _exclude_deletes(self._rows.read())


def build_profile_states(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each id's ``state`` in the snapshot and after each of its change timestamps."""
    exists = ~_is_delete()
    profile_columns = (when(exists, col(name)).alias(name) for name in PROFILE_FIELDS)
    state = struct(exists.alias("exists"), *profile_columns)
    return (
        union_by_name(changes, users)
        .groupBy("id", "changed_at")
        .agg(max_by(state, struct("change_id")).alias("state"))
    )


def build_profile_versions(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each id's profile, with version numbers and validity periods."""
    change_events = changes.withColumnsRenamed({"id": "user_id", "changed_at": "ts"})
    block = None if has_hot_users(change_events) else time_block("changed_at")

    def with_history_aggregates(states: DataFrame, **aggregates) -> DataFrame:
        return with_running_aggregates(
            states, ["id"], ["changed_at"], block, **aggregates
        )

    state = col("state")
    states_with_previous = with_history_aggregates(
        build_profile_states(users, changes), was=RunningLast(state, before=True)
    )
    transitions = materialize(
        states_with_previous.filter(~state.eqNullSafe(col("was")))
    )
    numbered_transitions = with_history_aggregates(
        transitions, n_earlier=RunningSum(state["exists"].cast("int"), before=True)
    )

    n_prior_versions = col("n_earlier").cast("int")
    version_starts = numbered_transitions.filter("state.exists").select(
        "id",
        (n_prior_versions + 1).alias("version_no"),
        *(f"state.{name}" for name in PROFILE_FIELDS),
        col("changed_at").alias("valid_from"),
    )
    version_ends = numbered_transitions.filter("was.exists").select(
        "id", n_prior_versions.alias("version_no"), col("changed_at").alias("valid_to")
    )
    return version_starts.join(version_ends, ["id", "version_no"], "left")
