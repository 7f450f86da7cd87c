"""Registry of streaming jobs by CLI name, wired to a deployment's sources and sinks.

Each entry takes the application, the deployment and the job's config section.
"""

from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

from tillstream.config import Deployment, Section, load_secret_key
from tillstream.functions.events import MAX_STORED_LENGTH
from tillstream.operators.attribution import STORED_FIELDS, open_first_visit_table
from tillstream.operators.channel_counts import open_daily_channel_table
from tillstream.operators.fraud import CartRule
from tillstream.sinks import Sink
from tillstream.sinks.folders import ParquetFolder
from tillstream.streaming import attribution, enrichment, fraud, landing, shopping
from tillstream.streaming.app import StreamApp


def _build_cart_rule(job: Section) -> CartRule:
    return CartRule(job["min_items"], **job.given("lookback"))


def _build_attribution_sinks(site: Deployment) -> tuple[Sink, Sink]:
    column_types = {field: f"VARCHAR({MAX_STORED_LENGTH})" for field in STORED_FIELDS}
    return site.sink("attributions", column_types=column_types), site.sink(
        "rejected_attributions"
    )


def _start_ingestion_job(
    app: StreamApp, site: Deployment, job: Section
) -> StreamingQuery:
    """Parse every record and append it to the events table."""
    return landing.start_ingestion(
        app, site.sink("events"), **job.given("redact_email")
    )


def _start_archive_job(
    app: StreamApp, site: Deployment, job: Section
) -> StreamingQuery:
    """Archive raw records, partitioned by arrival date, for replay by other jobs."""
    archive = ParquetFolder(app.spark, site.folder("archive"), by="arrival_date")
    return landing.start_archiving(app, archive)


def _start_deduplication_job(
    app: StreamApp, site: Deployment, job: Section
) -> StreamingQuery:
    """Republish the topic without the duplicates caused by producer retries."""
    return landing.start_deduplication(
        app, site.sink("unique_records"), **job.given("forget")
    )


def _start_enrichment_job(
    app: StreamApp, site: Deployment, job: Section
) -> StreamingQuery:
    """Republish events enriched with the user profile, dropping the email address."""
    metrics_sink = site.optional_sink("quality_counters")
    target = site.sink("processed_events")
    options = job.given("redact_pages")
    return enrichment.start_enrichment(
        app, site.users(), target, metrics_sink, **options
    )


def _start_encryption_job(
    app: StreamApp, site: Deployment, job: Section
) -> StreamingQuery:
    """Republish enriched events with PII fields encrypted."""
    target = site.sink("encrypted_events")
    return enrichment.start_encrypted_enrichment(
        app, site.users(), target, load_secret_key()
    )


def _start_fraud_job(app: StreamApp, site: Deployment, job: Section) -> StreamingQuery:
    """Alert on every cart add that violates the cart rule, evaluated in event time."""
    return fraud.start_fraud_alerts(app, site.sink("alerts"), _build_cart_rule(job))


def _start_low_latency_fraud_job(
    app: StreamApp, site: Deployment, job: Section
) -> StreamingQuery:
    """Alert on event-time cart rule violations without waiting for the watermark."""
    target = site.sink("alerts")
    return fraud.start_low_latency_fraud_alerts(
        app, target, _build_cart_rule(job), **job.given("lanes")
    )


def _start_fraud_cooldown_job(
    app: StreamApp, site: Deployment, job: Section
) -> StreamingQuery:
    """Alert on cart rule violations, throttled per user by a cooldown period."""
    target = site.sink("alerts")
    return fraud.start_fraud_alerts_with_cooldown(
        app, target, _build_cart_rule(job), **job.given("cooldown")
    )


def _start_on_time_fraud_job(
    app: StreamApp, site: Deployment, job: Section
) -> StreamingQuery:
    """Alert after a short grace period and route late cart adds to a separate sink."""
    alert_sink = site.sink("alerts")
    late_sink = site.sink("late_adds")
    return fraud.start_on_time_fraud_alerts(
        app,
        alert_sink,
        _build_cart_rule(job),
        late_sink,
        site.optional_sink("cleared_adds"),
        **job.given("allowance"),
    )


def _start_processing_time_fraud_job(
    app: StreamApp, site: Deployment, job: Section
) -> StreamingQuery:
    """Alert immediately on cart rule violations, evaluated in processing time."""
    return fraud.start_processing_time_fraud_alerts(
        app, site.sink("alerts"), _build_cart_rule(job)
    )


def _start_order_holds_job(
    app: StreamApp, site: Deployment, job: Section
) -> StreamingQuery:
    """Hold orders for review when they follow a fraud alert for the same user."""
    review_sink = site.sink("held_orders")
    return fraud.start_order_holds(
        app, review_sink, _build_cart_rule(job), **job.given("span")
    )


def _start_cart_windows_job(
    app: StreamApp, site: Deployment, job: Section
) -> StreamingQuery:
    """Publish the sliding windows in which a user violated the cart rule."""
    target = site.sink("cart_windows")
    return fraud.start_sliding_cart_windows(
        app, target, _build_cart_rule(job), **job.given("slide")
    )


def _start_attribution_job(
    app: StreamApp, site: Deployment, job: Section
) -> StreamingQuery:
    """Attribute each order to the channel of the user's first visit."""
    sinks = _build_attribution_sinks(site)
    options = job.given("all_events", "visit_name")
    return attribution.start_attribution(app, *sinks, history=site.history(), **options)


def _start_low_latency_attribution_job(
    app: StreamApp, site: Deployment, job: Section
) -> StreamingQuery:
    """Attribute each order immediately, using the earliest visit seen so far."""
    sinks = _build_attribution_sinks(site)
    options = job.given("all_events", "visit_name")
    return attribution.start_prompt_attribution(app, *sinks, **options)


def _start_attribution_ttl_job(
    app: StreamApp, site: Deployment, job: Section
) -> StreamingQuery:
    """Attribute orders to a first visit that expires after a TTL."""
    table = site.sink("expiring_attributions")
    return attribution.start_expiring_attribution(app, table, **job.given("memory"))


def _start_first_visits_job(
    app: StreamApp, site: Deployment, job: Section
) -> StreamingQuery:
    """Upsert each user's first visit into a table."""
    table = open_first_visit_table(app.spark, site.folder("first_visits"))
    return attribution.start_first_visit_upserts(app, table, site.history())


def _start_channel_counts_job(
    app: StreamApp, site: Deployment, job: Section
) -> StreamingQuery:
    """Maintain a table of daily order and buyer counts by first-visit channel."""
    table = open_daily_channel_table(app.spark, site.folder("channel_counts"))
    return attribution.start_daily_channel_counts(app, table)


def _start_sessions_job(
    app: StreamApp, site: Deployment, job: Section
) -> StreamingQuery:
    """Sessionize each user's events and store the sessions."""
    table = site.sink("sessions")
    return shopping.start_sessionization(app, table, **job.given("gap"))


def _start_abandoned_carts_job(
    app: StreamApp, site: Deployment, job: Section
) -> StreamingQuery:
    """Publish a notification for each abandoned cart."""
    target = site.sink("abandoned_carts")
    return shopping.start_abandoned_cart_detection(app, target, **job.given("gap"))


def _start_top_items_job(
    app: StreamApp, site: Deployment, job: Section
) -> StreamingQuery:
    """Maintain a table of the top items per day by cart adds."""
    table = shopping.open_top_items_table(app.spark, site.folder("top_items"))
    return shopping.start_top_items(app, table, **job.given("places"))


def _start_heavy_hitters_job(
    app: StreamApp, site: Deployment, job: Section
) -> StreamingQuery:
    """Maintain a table of daily heavy hitters: accounts with an outsized share of traffic."""
    table = shopping.open_heavy_hitters_table(app.spark, site.folder("heavy_users"))
    return shopping.start_heavy_hitters(app, table, **job.given("share"))


JOBS: dict[str, Callable[[StreamApp, Deployment, Section], StreamingQuery]] = {
    "land": _start_ingestion_job,
    "archive": _start_archive_job,
    "drop-resent": _start_deduplication_job,
    "enrich": _start_enrichment_job,
    "encrypt": _start_encryption_job,
    "fraud": _start_fraud_job,
    "fraud-prompt": _start_low_latency_fraud_job,
    "fraud-cooldown": _start_fraud_cooldown_job,
    "fraud-timely": _start_on_time_fraud_job,
    "fraud-wall-clock": _start_processing_time_fraud_job,
    "hold-orders": _start_order_holds_job,
    "cart-windows": _start_cart_windows_job,
    "attribution": _start_attribution_job,
    "attribution-prompt": _start_low_latency_attribution_job,
    "attribution-expiry": _start_attribution_ttl_job,
    "first-visits": _start_first_visits_job,
    "channel-counts": _start_channel_counts_job,
    "sessions": _start_sessions_job,
    "abandoned-carts": _start_abandoned_carts_job,
    "top-items": _start_top_items_job,
    "heavy-users": _start_heavy_hitters_job,
}

CORE_JOBS = ("land", "enrich", "fraud", "attribution")

# Two variants of the four core jobs: "core" waits for late records, "prompt" is low-latency.
JOB_GROUPS = {
    "core": CORE_JOBS,
    "prompt": ("land", "enrich", "fraud-prompt", "attribution-prompt"),
}


def start_job(site: Deployment, name: str, once: bool) -> StreamingQuery:
    return JOBS[name](site.app(name, once), site, site.job(name))
