"""Validate messages on arrival so that invalid ones are kept beyond the topic's retention."""

from pyspark.sql import DataFrame

from flightpulse.jobs import quarantine
from flightpulse.settings import HOME_BOX, BoundingBox
from flightpulse.sources.table import MicroBatch
from flightpulse.sources.warehouse import Warehouse
from flightpulse.streaming.job import StreamJob


class QuarantineJob(StreamJob):
    """Append valid reports to a typed table, and quarantine invalid messages with their verdict."""

    name = "live_quarantine"

    def __init__(self, warehouse: Warehouse, box: BoundingBox = HOME_BOX):
        super().__init__(warehouse)
        self.box = box
        self.accepted = quarantine.get_accepted_table(
            warehouse, "live_accepted_reports"
        )
        self.table = quarantine.get_quarantine_table(warehouse, self.name)

    def transform(self, messages: DataFrame) -> DataFrame:
        return quarantine.with_verdict(messages, self.box)

    def store(self, rows: DataFrame, batch: MicroBatch) -> None:
        self.accepted.append(rows.where(quarantine.is_accepted()), batch)
        self.table.append(rows.where(quarantine.is_invalid()), batch)
