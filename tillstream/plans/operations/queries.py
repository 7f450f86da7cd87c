"""Combined job execution and operational reports for on-call engineers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.events import ADD_TO_CART, ORDER_CONFIRMED, VISIT
from tillstream.functions.times import SECOND, utc_date
from tillstream.operators import delivery, topic_health
from tillstream.operators.fraud import CartRule
from tillstream.operators.ordered import union_by_name
from tillstream.operators.payloads import (
    mask_irrelevant_payloads,
    profile_payload_fields,
    parse_events,
)
from tillstream.sources.shop import Shop
from tillstream.streaming import shopping
from tillstream.streaming.app import StreamApp, start_all
from tillstream.streaming.fraud import start_fraud_alerts
from tillstream.streaming.landing import start_ingestion
from tillstream.streaming.monitor import PROGRESS_SCHEMA, ProgressMonitor
from tillstream.streaming.replay import Replay
from tillstream.streaming.together import CoreJobSinks, start_core_jobs
from tillstream.workspace import materialize

_MONITORED_EVENT_NAMES = (VISIT, ADD_TO_CART, ORDER_CONFIRMED)


def all_jobs_together_stream(
    spark: SparkSession, data_dir: str, min_items: int = 2
) -> DataFrame:
    """Run the four core jobs as one application and count each job's output rows per day.

    The counts are read from the sinks, so they show whether ingestion, enrichment, alerts and
    attribution all cover the same dates.
    """
    shop = Shop(spark, data_dir)
    replay = Replay(spark, shop.archive)
    count_col_by_table = {
        "events": "n_landed",
        "messages": "n_published",
        "alerts": "n_alerts",
        "attributions": "n_orders",
        "rejects": "n_orders",
    }
    tables = {name: replay.table(name) for name in count_col_by_table}
    sinks = CoreJobSinks(**tables)
    replay.play(
        lambda app: start_core_jobs(app, shop.users(), sinks, CartRule(min_items))
    )

    output_df = union_by_name(
        *(
            tables[name].read("ts timestamp").withColumn(count_col, lit(1))
            for name, count_col in count_col_by_table.items()
        )
    )
    counts = (
        count(name).alias(name) for name in dict.fromkeys(count_col_by_table.values())
    )
    return output_df.groupBy(utc_date("ts").alias("event_date")).agg(*counts)


def heavy_users_approx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users who sent roughly 1% or more of a day's records.

    These accounts are terminals, crawlers or looping clients, and skew every report. Counts are
    approximate so that the job's memory use does not grow with the number of users.
    """
    replay = Replay(spark, Shop(spark, data_dir).archive)
    table = shopping.open_heavy_hitters_table(spark, replay.path("heavy-users"))
    replay.play(lambda app: shopping.start_heavy_hitters(app, table))
    return shopping.heavy_users(table)


def job_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag in offsets per job and partition at the end of each batch.

    Steadily growing lag means that the job needs more executors.
    """
    shop = Shop(spark, data_dir)
    return delivery.compute_lag_per_batch(shop.records(), shop.job_batches())


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records delivered once, duplicated, skipped and pending, per job and partition.

    The counts come from the jobs' offset range logs and show what restarts lost or duplicated.
    """
    shop = Shop(spark, data_dir)
    return delivery.count_deliveries(shop.records(), shop.job_batches())


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each partition's daily volume, unused offsets and longest gap between records.

    Shows partition skew and the days on which a partition stalled.
    """
    return topic_health.compute_daily_partition_stats(Shop(spark, data_dir).records())


def arrival_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily percentiles of the delay between event time and arrival in the topic.

    Percentiles are approximate, in seconds. A negative delay means the producer's clock is ahead.
    """
    return topic_health.compute_arrival_delays(Shop(spark, data_dir).records())


def lateness_allowance_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late events a stream would drop at allowed lateness values from zero to one day.

    Use it to tune a job's allowed lateness: a higher value keeps more events but delays all output.
    """
    records = mask_irrelevant_payloads(
        Shop(spark, data_dir).records(), _MONITORED_EVENT_NAMES
    )
    events = parse_events(
        records, ["event_name"], keep=["partition_id", "record_offset"]
    )
    allowances = [seconds * SECOND for seconds in (0, 5, 60, 600, 3600, 86400)]
    return topic_health.count_late_events_by_allowance(materialize(events), allowances)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types that producers send, and whether a schema declares them.

    The jobs ignore undeclared fields, so a renamed or new field is visible only in this report.
    """
    return profile_payload_fields(Shop(spark, data_dir).records())


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly visits, cart adds and orders, flagging counts that halve or double week on week.

    Hours with no events are included, since an outage produces no records.
    """
    records = mask_irrelevant_payloads(
        Shop(spark, data_dir).records(), _MONITORED_EVENT_NAMES
    )
    return topic_health.detect_hourly_anomalies(
        parse_events(records, ["event_name"]), _MONITORED_EVENT_NAMES
    )
