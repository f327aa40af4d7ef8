"""CLI option definitions and the run context that resolves them to resources."""

import json
from argparse import Namespace
from datetime import datetime, timedelta
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from flightpulse import schemas
from flightpulse.functions.times import DAY, HOUR, MINUTE, SECOND, as_utc, utc_now
from flightpulse.session import build_session
from flightpulse.sources.database import Database
from flightpulse.sources.dataset import load
from flightpulse.sources.files import read_parquet
from flightpulse.sources.topic import FolderTopic, KafkaTopic, Topic
from flightpulse.sources.warehouse import Warehouse


def iso_time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def duration(text: str) -> timedelta:
    """Parse a positive whole number of seconds, minutes, hours or days, such as ``15m``."""
    unit = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}.get(text[-1:])
    if unit is None or int(text[:-1]) < 1:
        raise ValueError(f"{text} is no duration")
    return int(text[:-1]) * unit


def json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text(encoding="utf-8"))


# Option groups, each mapping argument names to their ``add_argument`` keyword arguments.
WAREHOUSE = {
    "folder": {"metavar": "WAREHOUSE", "help": "the folder of the jobs' tables"}
}
TABLE_FOLDER_OPTIONS = {
    "folder": {
        "metavar": "FOLDER",
        "help": "a warehouse or a folder of exported tables",
    }
}
NOW_OPTIONS = {
    "--now": {
        "type": iso_time,
        "help": "run as of this time, in UTC unless it names a zone",
    }
}
POLL_OPTIONS = {
    "--polls": {
        "required": True,
        "help": "Parquet file or folder of archived snapshots",
    }
}
LOOKUP_OPTIONS = {
    "--lookups": {
        "help": "folder with the codes, boxes and views, if not the warehouse"
    }
}
TRIGGER_OPTIONS = {
    "--every": {
        "type": seconds,
        "help": "keep running, with a batch every so many seconds",
    }
}
VIEW_OPTIONS = {
    "--airlines": {"nargs": "*", "help": "the selected airlines; name none for All"},
    "--callsigns": {"nargs": "*", "help": "the selected callsigns; name none for All"},
    "--time-range": {
        "type": duration,
        "help": "how far back paths and maps look, such as 6h",
    },
    "--grain": {
        "type": duration,
        "help": "the length of the volume's periods, such as 1m",
    },
}
TOPIC_OPTIONS = {
    "--kafka": {
        "metavar": "SERVERS",
        "help": "use Kafka instead of a folder as the topic",
    },
    "--kafka-topic": {"default": "flight_messages", "help": "default: %(default)s"},
    "--kafka-options": {"type": json_file, "help": "JSON file of connector options"},
    "--messages": {
        "help": "the topic's Parquet file or folder, if not the warehouse's own"
    },
}
DATABASE_OPTIONS = {
    "--jdbc-url": {"help": "the database that keeps the tables instead of Parquet"},
    "--jdbc-properties": {
        "type": json_file,
        "help": "JSON file with the user and password",
    },
}


class Run:
    """Context for one command invocation. The session and other resources are created lazily."""

    def __init__(self, options: Namespace):
        self.options = options

    @cached_property
    def spark(self) -> SparkSession:
        return build_session(f"flightpulse {self.options.command}")

    @cached_property
    def now(self) -> datetime:
        return self.options.now or utc_now()

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.folder)

    @cached_property
    def polls(self) -> DataFrame:
        return read_parquet(self.spark, schemas.POLLS_SCHEMA, self.options.polls)

    @cached_property
    def topic(self) -> Topic:
        options = self.options
        if options.kafka:
            return KafkaTopic(
                self.spark, options.kafka, options.kafka_topic, options.kafka_options
            )
        if options.messages:
            return FolderTopic(self.spark, options.messages)
        return self.warehouse.topic

    @cached_property
    def database(self) -> Database | None:
        url = self.options.jdbc_url
        return Database(self.spark, url, self.options.jdbc_properties) if url else None

    def given(self, option_group: dict[str, dict]) -> dict:
        """Return the group's supplied options as kwargs. An empty list becomes None ("All")."""
        names = (option.removeprefix("--").replace("-", "_") for option in option_group)
        values = {name: getattr(self.options, name) for name in names}
        return {
            name: value or None for name, value in values.items() if value is not None
        }

    def lookup(self, name: str) -> DataFrame:
        return load(self.spark, self.options.lookups or self.options.folder, name)
