"""Impute missing callsigns from the nearest report in time with the same address."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightpulse.functions.columns import case_when, salt
from flightpulse.functions.geo import distance_km
from flightpulse.functions.text import is_non_empty, null_if_empty
from flightpulse.functions.times import HOUR, period_number, seconds_between
from flightpulse.settings import MAX_LEG_GAP, MAX_GROUND_SPEED

_ADDRESS_TIME_KEY = ("icao24", "created_at")
_WINDOW_PARTITION_KEY = ("icao24", "hour", "salt")
_DETAIL_COLUMNS = ("callsign", "airline", "lat", "lon")


def find_callsign_donors(logs: DataFrame, gap: timedelta = MAX_LEG_GAP) -> DataFrame:
    """Return ``id``, ``created_at``, ``outcome`` and ``donor`` for each row without a callsign.

    Candidates are rows with a callsign and the same address, at most ``gap`` away. The donor is the
    nearest in time, with ties broken by greatest id. The outcome is ``unmatched`` if there are no
    candidates, ``ambiguous`` if they have several callsigns, ``unreachable`` if a position is
    missing or the implied speed is impossible, and otherwise ``filled``. ``donor`` is set only for
    filled rows. ``logs`` is scanned once.
    """
    logs = logs.withColumn("callsign", null_if_empty("callsign"))
    timestamp_window = Window.partitionBy(*_ADDRESS_TIME_KEY, "salt")
    unnamed_copies = F.array_repeat("unnamed", F.col("unnamed.copies").cast("int"))
    donor = F.col("donor")
    distance_m = 1000 * distance_km("lat", "lon", donor.lat, donor.lon)
    is_too_far = distance_m > MAX_GROUND_SPEED * _abs_seconds_from(donor.created_at)
    outcome_cases = [
        (donor.isNull(), "unmatched"),
        (F.col("is_ambiguous"), "ambiguous"),
        (F.coalesce(is_too_far, F.lit(True)), "unreachable"),
    ]
    accepted_donor = F.when(F.col("outcome") == "filled", donor).alias("donor")
    return (
        _find_donors_by_timestamp(logs, gap)
        .withColumns(
            {
                name: F.max(name).over(timestamp_window)
                for name in ("donor", "is_ambiguous")
            }
        )
        .select("created_at", "donor", "is_ambiguous", F.inline(unnamed_copies))
        .withColumn("outcome", case_when(outcome_cases, "filled"))
        .select("id", "created_at", "outcome", accepted_donor)
    )


def _find_donors_by_timestamp(logs: DataFrame, gap: timedelta) -> DataFrame:
    """Compute ``donor`` and ``is_ambiguous`` for each address, timestamp and salt of unnamed rows.

    Reports are aggregated to one row per address and timestamp before any sort. Window functions
    then scan the hours that contain an unnamed row, padded by ``gap``, which avoids a self-join.

    The ``unnamed`` rows pass through as separate rows, still without a donor. Salting separates
    them from the timestamp rows, so that duplicates of one report do not all land in one task.
    """
    time = F.col("created_at")
    report = F.struct("named.id", time, *(f"named.{name}" for name in _DETAIL_COLUMNS))
    hours = F.sequence(
        *(period_number(time + F.lit(offset), HOUR) for offset in (-gap, gap))
    )
    is_timestamp_row = F.isnull("salt")
    is_output_row = ~is_timestamp_row | (
        F.isnotnull("salts") & (F.col("hour") == period_number(time, HOUR))
    )
    # Order by time so that this window shares its sort with the "before" window.
    hour_window = (
        Window.partitionBy(*_WINDOW_PARTITION_KEY)
        .orderBy(time)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    before, after = F.col("before"), F.col("after")
    rank_keys = [
        F.struct((-_abs_seconds_from(side.created_at)).alias("time"), side.id)
        for side in (before, after)
    ]
    prefer_before = after.isNull() | (rank_keys[0] > rank_keys[1])
    callsigns_differ = before.callsign != after.callsign
    return (
        _group_timestamps_and_unnamed_rows(logs)
        .withColumn("hour", F.explode_outer(F.when(is_timestamp_row, hours)))
        .withColumn("is_walked", F.max(is_output_row).over(hour_window))
        .where("is_walked")
        .withColumn("named", F.when(F.isnotnull("named"), report))
        .transform(_with_side, "before", time.asc(), gap)
        .transform(_with_side, "after", time.desc(), gap)
        .where(is_output_row)
        .select(
            *_ADDRESS_TIME_KEY,
            F.explode("salts").alias("salt"),
            "unnamed",
            F.when(prefer_before, before).otherwise(after).alias("donor"),
            (F.col("mixed_before") | F.col("mixed_after") | callsigns_differ).alias(
                "is_ambiguous"
            ),
        )
    )


def _group_timestamps_and_unnamed_rows(logs: DataFrame) -> DataFrame:
    """Return one row per address and timestamp, plus each distinct ``unnamed`` row with its count.

    Only the latter have a ``salt``. A timestamp row lists its unnamed rows' ``salts``, if any.
    """
    is_unnamed = F.isnull("callsign")
    unnamed = F.col("unnamed")
    grouping_keys = F.array(F.lit(None), F.struct("id", "lat", "lon"))
    return (
        logs.withColumn("unnamed", F.explode_outer(F.when(is_unnamed, grouping_keys)))
        .where(
            unnamed.isNotNull() | (is_non_empty("icao24") & F.isnotnull("created_at"))
        )
        .groupBy(*_ADDRESS_TIME_KEY, "unnamed")
        .agg(
            F.max(F.when(~is_unnamed, F.struct("id", *_DETAIL_COLUMNS))).alias("named"),
            (F.min("callsign") != F.max("callsign")).alias("is_mixed"),
            F.nullif(F.collect_set(F.when(is_unnamed, salt("id"))), F.array()).alias(
                "salts"
            ),
            F.count(unnamed).alias("copies"),
        )
        .withColumn("salt", F.when(unnamed.isNotNull(), salt("unnamed.id")))
        .withColumn("unnamed", unnamed.withField("copies", F.col("copies")))
    )


def _with_side(
    moments: DataFrame, side: str, order: Column, gap: timedelta
) -> DataFrame:
    """Add the nearest candidate on one ``side``, and whether that side has multiple callsigns."""
    window = Window.partitionBy(*_WINDOW_PARTITION_KEY).orderBy(order)

    def last_non_null(value: Column, frame_end: int = Window.currentRow) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return F.last(value, ignorenulls=True).over(frame)

    def is_within_gap(time: Column) -> Column:
        return _abs_seconds_from(time) <= gap.total_seconds()

    named = F.col("named")
    previous = F.col("previous")
    nearest = F.coalesce(named, previous)
    other_callsign_at = case_when(
        [
            (F.col("is_mixed"), named.created_at),
            (named.callsign != previous.callsign, previous.created_at),
        ]
    )
    return (
        moments.withColumn("previous", last_non_null(named, frame_end=-1))
        .withColumn(side, F.when(is_within_gap(nearest.created_at), nearest))
        .withColumn(f"mixed_{side}", is_within_gap(last_non_null(other_callsign_at)))
    )


def _abs_seconds_from(time: Column) -> Column:
    return F.abs(seconds_between(time, "created_at"))
