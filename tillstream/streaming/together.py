"""Run the four core streaming jobs in a single application."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.fraud import CartRule
from tillstream.sinks import Sink
from tillstream.streaming.app import StreamApp, start_all
from tillstream.streaming.attribution import start_attribution
from tillstream.streaming.enrichment import start_enrichment
from tillstream.streaming.fraud import start_fraud_alerts
from tillstream.streaming.landing import start_ingestion


@dataclass(frozen=True)
class CoreJobSinks:
    events: Sink
    messages: Sink
    alerts: Sink
    attributions: Sink
    rejects: Sink


def start_core_jobs(
    app: StreamApp, users: DataFrame, sinks: CoreJobSinks, rule: CartRule
) -> list[StreamingQuery]:
    """Start the ingestion, enrichment, fraud alert and order attribution jobs.

    Each job has its own checkpoint, so a slow database does not block alerts. Pass the returned
    queries to ``await_all`` or ``stop_all`` so that they terminate together.
    """
    return start_all(
        [
            lambda: start_ingestion(app, sinks.events),
            lambda: start_fraud_alerts(app, sinks.alerts, rule),
            lambda: start_attribution(app, sinks.attributions, sinks.rejects),
            lambda: start_enrichment(app, users, sinks.messages),
        ]
    )
