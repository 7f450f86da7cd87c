"""Tests for the CLI and its config file. All passwords and keys are dummy values."""

import tomllib
from datetime import timedelta
from pathlib import Path

import pytest

from tests import tapes
from tests.comparing import to_sorted_rows
from tillstream.cli import main
from tillstream.config import SECRET_KEY_ENV_VAR, ConfigError, Deployment
from tillstream.plans.catalog import PLANS
from tillstream.sinks.folders import FolderTable
from tillstream.streaming.catalog import CORE_JOBS, JOBS

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "examples" / "shop.toml"


@pytest.fixture
def shop(tmp_path) -> str:
    return tapes.write_shop(
        tmp_path / "shop",
        event_records=tapes.records(tapes.CORE_EVENTS),
        shop_users=tapes.CORE_USERS,
    )


@pytest.fixture
def config(spark, shop, tmp_path, monkeypatch) -> str:
    """Write a config with the example's job settings and local sources and sinks."""
    monkeypatch.setenv(SECRET_KEY_ENV_VAR, "5a" * 32)
    monkeypatch.setenv("OUT", str(tmp_path))
    example = EXAMPLE_CONFIG_PATH.read_text()
    outputs = tomllib.loads(example)["outputs"]
    lines = [
        'checkpoint = "${OUT}/progress-of-jobs"',
        "state_partitions = 1",
        f'source = {{ folder = "{shop}/event_records.parquet", start = "earliest" }}',
        f'users.folder = "{shop}/shop_users.parquet"',
        *(f'outputs.{name}.folder = "${{OUT}}/{name}"' for name in outputs),
        example[example.index("[jobs]") :],
    ]
    path = tmp_path / "settings.toml"
    path.write_text("\n".join(lines))
    return str(path)


def count_rows(spark, table_dir: Path) -> int:
    return FolderTable(spark, str(table_dir)).read("seq bigint").count()


def test_core_jobs_run_once_then_drain(spark, config, tmp_path):
    outputs = ("events", "processed_events", "alerts", "attributions")
    main(["stream", "core", "--config", config, "--once"])
    assert [count_rows(spark, tmp_path / name) for name in outputs] == [24, 14, 0, 0]
    main(["stream", "core", "--config", config, "--drain"])
    assert [count_rows(spark, tmp_path / name) for name in outputs] == [24, 14, 8, 5]
    progress_df = FolderTable(spark, str(tmp_path / "progress")).read("job_name string")
    assert {name for (name,) in to_sorted_rows(progress_df)} == set(CORE_JOBS)


def test_prompt_jobs_emit_all_rows_without_draining(spark, config, tmp_path):
    main(["stream", "prompt", "--config", config, "--once"])
    outputs = ("events", "processed_events", "alerts", "attributions")
    assert [count_rows(spark, tmp_path / name) for name in outputs] == [24, 14, 8, 5]


def test_non_core_jobs_run_with_example_config(spark, config, tmp_path):
    non_core_jobs = [job for job in JOBS if job not in CORE_JOBS]
    main(["stream", *non_core_jobs, "--config", config, "--drain"])
    outputs = (
        "unique_records",
        "encrypted_events",
        "alerts",
        "cleared_adds",
        "held_orders",
    )
    outputs += ("cart_windows", "expiring_attributions", "sessions", "first_visits")
    outputs += ("channel_counts", "top_items", "heavy_users")
    assert [name for name in outputs if count_rows(spark, tmp_path / name) == 0] == []


def test_example_config_defines_kafka_and_database_connectors(spark, monkeypatch):
    for env_var in ("KAFKA_SERVERS", "KAFKA_JAAS_CONFIG", "ANALYTICS_DB_PASSWORD"):
        monkeypatch.setenv(env_var, f"made-up {env_var}")
    deployment = Deployment(spark, str(EXAMPLE_CONFIG_PATH))
    topic = deployment.topic()
    alerts = deployment.sink("alerts")
    events = deployment.sink("events")
    assert topic.servers == "made-up KAFKA_SERVERS"
    assert (topic.topic, topic.start) == ("events", "latest")
    assert alerts.topic == "fraud-detection"
    assert alerts.options["kafka.sasl.jaas.config"] == "made-up KAFKA_JAAS_CONFIG"
    assert (events.table, events.options["password"]) == (
        "events",
        "made-up ANALYTICS_DB_PASSWORD",
    )
    assert deployment.app("fraud-timely", once=False).lateness == timedelta(minutes=15)
    assert deployment.app("sessions", once=False).lateness == timedelta(days=3, hours=1)


def test_config_error_names_missing_setting(spark, monkeypatch):
    monkeypatch.delenv("KAFKA_SERVERS", raising=False)
    deployment = Deployment(spark, str(EXAMPLE_CONFIG_PATH))
    with pytest.raises(ConfigError, match="KAFKA_SERVERS"):
        deployment.sink("alerts")
    with pytest.raises(ConfigError, match="outputs.unheard_of"):
        deployment.sink("unheard_of")


def test_backfill(spark, config, tmp_path):
    target = str(tmp_path / "by-day")
    main(
        [
            "backfill",
            "--config",
            config,
            "--target",
            target,
            "--first-day",
            "2024-01-01",
        ]
    )
    assert (
        to_sorted_rows(spark.read.parquet(target).select("order_email"))
        == [("[Redacted]",)] * 24
    )


def test_run_passes_options_to_plan(spark, shop, tmp_path):
    output = str(tmp_path / "alerts")
    main(
        ["run", "fraud_alerts", "--data", shop, "--min-items", "5", "--output", output]
    )
    assert to_sorted_rows(spark.read.parquet(output).select("seq")) == [(24,)]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["pseudonymized_events"], SECRET_KEY_ENV_VAR),
        (["job_lag", "--min-items", "2"], "does not take"),
    ],
)
def test_run_rejects_missing_key_or_unsupported_option(
    shop, monkeypatch, capsys, arguments, complaint
):
    monkeypatch.delenv(SECRET_KEY_ENV_VAR, raising=False)
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--data", shop])
    assert complaint in capsys.readouterr().err


def test_list_prints_all_jobs_and_plans_with_descriptions(capsys):
    main(["list"])
    lines = [
        line.split() for line in capsys.readouterr().out.splitlines() if line[0] == " "
    ]
    assert [words[0] for words in lines] == [*JOBS, *PLANS]
    assert all(len(words) > 3 for words in lines)
