"""Load exported tables into a warehouse."""

from functools import partial

from pyspark.sql import SparkSession

from flightpulse.operators.current_state import with_null_message_metadata
from flightpulse.session import run_concurrently
from flightpulse.sources.dataset import load
from flightpulse.sources.warehouse import Warehouse

RESTORABLE_TABLES = ("flight_logs", "active_flights", "daily_stats")


def restore(warehouse: Warehouse, data_dir: str, *table_names: str) -> None:
    """Overwrite the named tables with their exports. Names must be in ``RESTORABLE_TABLES``."""

    def restore_table(name: str) -> None:
        df = load(warehouse.spark, data_dir, name)
        match name:
            case "flight_logs":
                warehouse.history.overwrite(df)
            case "active_flights":
                warehouse.state.overwrite(with_null_message_metadata(df))
            case "daily_stats":
                warehouse.daily.overwrite(df)
            case _:
                raise ValueError(f"{name} is not one of {RESTORABLE_TABLES}")

    run_concurrently(
        warehouse.spark, *(partial(restore_table, name) for name in table_names)
    )


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Create a scratch warehouse with copies of the named tables, for trial runs of a job."""
    warehouse = Warehouse.scratch(spark, "copy")
    restore(warehouse, data_dir, *table_names)
    return warehouse
