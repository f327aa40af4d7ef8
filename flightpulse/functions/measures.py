"""Velocity bands and two-stage (partial and merge) aggregates."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.columns import ColumnOrName, as_column, case_when
from flightpulse.functions.text import null_if_empty
from flightpulse.settings import MAX_ALTITUDE, MAX_GROUND_SPEED, VELOCITY_BANDS


def velocity_band(velocity: ColumnOrName = "velocity") -> Column:
    """Return the lower bound of the velocity's band.

    Negative values fall into the lowest band, and null stays null.
    """
    velocity = as_column(velocity)
    lowest_bound, *higher_bounds = VELOCITY_BANDS
    cases = [(velocity >= bound, bound) for bound in reversed(higher_bounds)]
    return case_when([*cases, (velocity.isNotNull(), lowest_bound)])


def sanitised_readings() -> dict[str, Column]:
    """Return ``velocity`` and ``altitude`` with out-of-range values replaced by null."""
    velocity = F.col("velocity")
    altitude = F.col("altitude")
    return {
        "velocity": F.when(velocity.between(0, MAX_GROUND_SPEED), velocity),
        "altitude": F.when(F.abs(altitude) <= MAX_ALTITUDE, altitude),
    }


def count_distinct_aircraft() -> Column:
    """Return the exact count of distinct non-empty ICAO addresses in a group."""
    return F.count_distinct(null_if_empty("icao24"))


def partial_mean_aggs(column: str) -> list[Column]:
    """Return the partial sum and count that ``merged_mean`` rolls up into a mean."""
    return [
        F.sum(column).alias(f"{column}_sum"),
        F.count(column).alias(f"{column}_count"),
    ]


def merged_mean(column: str) -> Column:
    return F.try_divide(F.sum(f"{column}_sum"), F.sum(f"{column}_count"))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the non-null value with the highest count, given one row per value.

    Ties resolve to the smallest value.
    """
    return F.min_by(
        value_col,
        F.when(F.col(value_col).isNotNull(), F.struct(-F.col(count_col), value_col)),
    )


class TwoStageAggregate(NamedTuple):
    """An aggregate defined as a partial aggregation and a merge of the partial results.

    ``split_by`` lists additional grouping columns for the partial stage.
    """

    partial: Column
    merge: Callable[[str], Column]
    split_by: tuple[str, ...] = ()


def total(value: ColumnOrName) -> TwoStageAggregate:
    return TwoStageAggregate(F.sum(value), F.sum)


def count_agg(value: ColumnOrName = "*") -> TwoStageAggregate:
    return TwoStageAggregate(F.count(value), F.sum)


def min_agg(value: ColumnOrName) -> TwoStageAggregate:
    return TwoStageAggregate(F.min(value), F.min)


def max_agg(value: ColumnOrName) -> TwoStageAggregate:
    return TwoStageAggregate(F.max(value), F.max)


def first_point_agg(*columns: str) -> TwoStageAggregate:
    """Aggregate to a struct of the earliest point's timestamp and numeric ``columns``."""
    fields = (
        F.min_by(name, "created_at").alias(name) for name in ("created_at", *columns)
    )
    return TwoStageAggregate(F.struct(*fields), F.min)


def last_point_agg(*columns: str) -> TwoStageAggregate:
    """Aggregate to a struct of the latest point's timestamp and numeric ``columns``."""
    fields = (
        F.max_by(name, "created_at").alias(name) for name in ("created_at", *columns)
    )
    return TwoStageAggregate(F.struct(*fields), F.max)


def first_label_agg(column: str) -> TwoStageAggregate:
    """Aggregate to the earliest point's value of a string column.

    The partial stage groups by the column, which is cheap, because aggregating a string would
    force a sort-based aggregation.
    """
    first_seen = F.struct(F.min("created_at").alias("since"), column)
    return TwoStageAggregate(
        first_seen, lambda partial_col: F.min(partial_col)[column], split_by=(column,)
    )


def collect_set_agg(value: ColumnOrName) -> TwoStageAggregate:
    """Collect the sorted distinct values. Use only on columns with bounded cardinality."""
    return TwoStageAggregate(
        F.collect_set(value),
        lambda partial_col: F.sort_array(
            F.array_distinct(F.flatten(F.collect_list(partial_col)))
        ),
    )


def partials(
    rows: DataFrame, keys: Sequence[str], measures: dict[str, TwoStageAggregate]
) -> DataFrame:
    """Run the partial aggregation stage, returning ``keys`` and one column per measure."""
    split_by = [column for measure in measures.values() for column in measure.split_by]
    partial_aggs = F.struct(
        *(measure.partial.alias(name) for name, measure in measures.items())
    )
    return (
        rows.groupBy(*keys, *split_by)
        .agg(partial_aggs.alias("_part"))
        .select(*keys, "_part.*")
    )
