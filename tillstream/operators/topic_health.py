"""Topic health metrics: volume, offset gaps, arrival delays, late events and traffic anomalies."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    octet_length,
    percentile_approx,
    pmod,
    sort_array,
    struct,
    timestamp_micros,
    when,
)

from tillstream.functions.events import (
    ADD_TO_CART,
    ORDER_CONFIRMED,
    VISIT,
    has_event_name,
)
from tillstream.functions.times import (
    HOUR,
    SECOND,
    to_micros,
    micros_between,
    period_index,
    seconds_between,
    utc_date,
)
from tillstream.operators.ordered import (
    RunningMax,
    RunningLast,
    RunningAggregate,
    offset_block,
    with_running_aggregates,
)
from tillstream.workspace import materialize, compute_aggregates

# The rank error of a delay quantile is at most 1 / _QUANTILE_ACCURACY of a day's records.
_QUANTILE_ACCURACY = 5000

_BASELINE_DAYS = 7
_HOURS_PER_DAY = 24


def _running_by_partition(
    records: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    return with_running_aggregates(
        records, ["partition_id"], ["record_offset"], offset_block(), **aggregates
    )


def compute_daily_partition_stats(records: DataFrame) -> DataFrame:
    """Compute records, bytes, missing offsets and max arrival gap per partition and arrival date."""
    n_bytes = coalesce(octet_length("value"), lit(0)).alias("n_bytes")
    records_with_previous = _running_by_partition(
        records.select("partition_id", "record_offset", "arrived_at", n_bytes),
        last_offset=RunningMax(col("record_offset"), before=True),
        last_arrival=RunningLast(col("arrived_at"), before=True),
    )
    offset_gap = coalesce(col("record_offset") - col("last_offset") - 1, lit(0))
    return records_with_previous.groupBy(
        "partition_id", utc_date("arrived_at").alias("arrival_date")
    ).agg(
        count("*").alias("n_records"),
        F.sum("n_bytes").alias("n_bytes"),
        F.sum(offset_gap).alias("n_missing_offsets"),
        F.max(seconds_between("last_arrival", "arrived_at")).alias(
            "longest_wait_seconds"
        ),
    )


def compute_arrival_delays(
    records: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of delay in seconds per arrival date."""
    delay = seconds_between("ts", "arrived_at")
    probabilities = [percentile / 100 for percentile in percentiles]
    daily_stats = records.groupBy(utc_date("arrived_at").alias("arrival_date")).agg(
        count("*").alias("n_records"),
        percentile_approx(delay, probabilities, _QUANTILE_ACCURACY).alias("quantiles"),
        F.max(delay).alias("max_seconds"),
    )
    percentile_columns = (
        col("quantiles")[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)
    )
    return daily_stats.select(
        "arrival_date", "n_records", *percentile_columns, "max_seconds"
    )


def count_late_events_by_allowance(
    events: DataFrame, allowances: Sequence[timedelta]
) -> DataFrame:
    """Count events that lag their partition's running max ``ts`` by more than each allowance."""
    events_with_max_ts = _running_by_partition(events, newest=RunningMax(col("ts")))

    def count_late_events(allowance: timedelta) -> Column:
        is_late = micros_between("ts", "newest") > to_micros(allowance)
        return struct(
            lit(allowance // SECOND).alias("allowance_seconds"),
            count_if(is_late).alias("n_late"),
            count_if(is_late & has_event_name(VISIT)).alias("n_late_visits"),
            count_if(is_late & has_event_name(ADD_TO_CART)).alias("n_late_adds"),
            count_if(is_late & has_event_name(ORDER_CONFIRMED)).alias("n_late_orders"),
        )

    return events_with_max_ts.agg(
        array(*map(count_late_events, allowances)).alias("rows")
    ).select(inline("rows"))


def detect_hourly_anomalies(events: DataFrame, event_names: Sequence[str]) -> DataFrame:
    """Compare hourly counts per event name with the same hour's median over the prior seven days."""
    monitored_name = when(col("event_name").isin(*event_names), col("event_name"))
    hourly_counts = materialize(
        events.groupBy(
            monitored_name.alias("event_name"), period_index("ts", HOUR).alias("hour")
        ).count()
    )
    hour_range = compute_aggregates(
        hourly_counts,
        start=coalesce(F.min("hour"), lit(0)),
        end=coalesce(F.max("hour") + 1, lit(0)),
    )
    zero_filled_counts = (
        events.sparkSession.range(hour_range.start, hour_range.end)
        .select(
            explode(lit(list(event_names))).alias("event_name"), col("id").alias("hour")
        )
        .join(hourly_counts, ["event_name", "hour"], "left")
        .withColumn("n_events", coalesce("count", lit(0)))
    )
    baseline_window = (
        Window.partitionBy("event_name", pmod("hour", lit(_HOURS_PER_DAY)))
        .orderBy("hour")
        .rowsBetween(-_BASELINE_DAYS, -1)
    )
    median = get(
        sort_array(collect_list("n_events").over(baseline_window)), _BASELINE_DAYS // 2
    )
    status = (
        when(2 * col("n_events") < col("baseline"), "drop")
        .when(col("n_events") > 2 * col("baseline"), "spike")
        .otherwise("normal")
    )
    event_hour = timestamp_micros(col("hour") * to_micros(HOUR)).alias("event_hour")
    return (
        zero_filled_counts.withColumn("baseline", median)
        .filter(col("hour") >= hour_range.start + _BASELINE_DAYS * _HOURS_PER_DAY)
        .select(
            "event_name", event_hour, "n_events", "baseline", status.alias("status")
        )
    )
