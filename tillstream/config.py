"""Deployment configuration loaded from TOML. See ``examples/shop.toml`` for all settings."""

import os
import re
import tomllib
from collections.abc import Mapping
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillstream.sinks import Sink
from tillstream.sinks.daily import DailyTable
from tillstream.sinks.database import DatabaseTable
from tillstream.sinks.folders import FolderTable, ParquetFolder
from tillstream.sinks.kafka import KafkaSink
from tillstream.sources import schemas
from tillstream.sources.topics import (
    KafkaDumpTopic,
    FolderTopic,
    KafkaTopic,
    StartPosition,
    Topic,
)
from tillstream.sources.users import read_database_users
from tillstream.streaming.app import StreamApp

# Environment variable holding the encryption and tokenization key, as 64 hexadecimal digits.
SECRET_KEY_ENV_VAR = "TILLSTREAM_KEY"


class ConfigError(ValueError):
    """Raised when a setting is missing or invalid."""


def require_env_var(name: str) -> str:
    if name not in os.environ:
        raise ConfigError(f"the environment variable {name} is not set")
    return os.environ[name]


def load_secret_key() -> bytes:
    hex_key = require_env_var(SECRET_KEY_ENV_VAR)
    if not re.fullmatch(r"[0-9a-fA-F]{64}", hex_key):
        raise ConfigError(f"{SECRET_KEY_ENV_VAR} must hold 64 hexadecimal digits")
    return bytes.fromhex(hex_key)


class Section:
    """A TOML table. ``${NAME}`` in string values is expanded from the environment on access."""

    def __init__(self, values: Mapping[str, Any], prefix: str = ""):
        self._values = values
        self._prefix = prefix

    def __contains__(self, name: str) -> bool:
        return name in self._values

    def __getitem__(self, name: str) -> Any:
        if name not in self:
            raise ConfigError(f"the setting {self._prefix}{name} is missing")
        value = self._values[name]
        if isinstance(value, str):
            return re.sub(
                r"\$\{(\w+)\}", lambda match: require_env_var(match[1]), value
            )
        return value

    def get(self, name: str, default: Any = None) -> Any:
        return self[name] if name in self else default

    def section(self, name: str) -> "Section":
        return Section(self._values.get(name, {}), f"{self._prefix}{name}.")

    def given(self, *names: str) -> dict[str, Any]:
        """Return the named settings that are present, parsing ``<name>_seconds`` as a duration."""
        settings = {name: self[name] for name in names if name in self}
        duration_names = (name for name in names if f"{name}_seconds" in self)
        return settings | {
            name: timedelta(seconds=self[f"{name}_seconds"]) for name in duration_names
        }

    def options(self) -> dict[str, str]:
        """Return the ``options`` table as strings to pass through to a connector."""
        options = self.section("options")
        return {name: str(options[name]) for name in options._values}


class Deployment:
    """Builds the topic, sources and sinks defined in a configuration file."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        with open(path, "rb") as file:
            self._root = Section(tomllib.load(file))

    def job(self, name: str) -> Section:
        return self._root.section("jobs").section(name)

    def app(self, job_name: str, once: bool) -> StreamApp:
        """Build the ``StreamApp`` for a job. Job-level settings override top-level ones."""
        keys = ("lateness", "every", "state_partitions")
        settings = self._root.given(*keys) | self.job(job_name).given(*keys)
        settings["late_records"] = self.optional_sink("late_records")
        return StreamApp(
            self.spark, self.topic(), self._root["checkpoint"], once=once, **settings
        )

    def topic(self) -> Topic:
        source = self._root.section("source")
        start = StartPosition(source.get("start", StartPosition.LATEST))
        if "folder" in source:
            return FolderTopic(source["folder"], start, source.get("batch_bytes"))
        header = source.get("time_header")
        if "dump" in source:
            return KafkaDumpTopic(
                source["dump"], start, source.get("batch_bytes"), time_header=header
            )
        kafka = self._root.section("kafka")
        options = kafka.options() | source.options()
        return KafkaTopic(kafka["servers"], source["topic"], start, options, header)

    def users(self) -> DataFrame:
        config = self._root.section("users")
        if "folder" in config:
            return self.spark.read.schema(schemas.USER_SCHEMA).parquet(config["folder"])
        database = self._database(config)
        table_settings = config.given("table", "connections")
        url, options = database["url"], database.options()
        return read_database_users(self.spark, url, options=options, **table_settings)

    def history(self) -> DataFrame | None:
        """Read the historical events used to derive first visits, or None if not configured."""
        path = self._root.section("history").get("folder")
        return (
            self.spark.read.schema(schemas.HISTORY_SCHEMA).parquet(path)
            if path
            else None
        )

    def folder(self, output_name: str) -> str:
        return self._output(output_name)["folder"]

    def sink(self, output_name: str, **table_defaults) -> Sink:
        """Build the sink for an output. ``table_defaults`` apply only to database tables."""
        config = self._output(output_name)
        if "topic" in config:
            kafka = self._root.section("kafka")
            return KafkaSink(
                kafka["servers"], config["topic"], kafka.options() | config.options()
            )
        if "database" in config:
            database = self._database(config)
            table_settings = table_defaults | config.given(
                "columns", "column_types", "connections"
            )
            url, options = database["url"], database.options()
            return DatabaseTable(
                url, config["table"], options=options, **table_settings
            )
        if "columns" in config:
            return ParquetFolder(self.spark, config["folder"], config["columns"])
        if config.get("by_day"):
            return DailyTable(self.spark, config["folder"])
        return FolderTable(self.spark, config["folder"])

    def optional_sink(self, output_name: str) -> Sink | None:
        is_configured = output_name in self._root.section("outputs")
        return self.sink(output_name) if is_configured else None

    def _output(self, name: str) -> Section:
        return self._root.section("outputs").section(name)

    def _database(self, config: Section) -> Section:
        return self._root.section("databases").section(config["database"])
