"""Split the reports of a shared ICAO address into one track per physical aircraft.

A *fix* is one position of an address at one timestamp. Most fixes are assigned by callsign: fixes
with the same callsign form a *named track*, bridging physically feasible gaps, unless the callsign
itself has conflicting positions. All other fixes are *unmatched* and are assigned by their motion.

A fix has two *endpoints*, one forward and one backward in time. Each unmatched endpoint selects the
opposite-facing endpoint with the most plausible hop. Unmatched fixes that select each other form a
connected component, which is merged into the best-fitting named track. Short hops are tried first,
and the search widens only for endpoints that found no candidate. An endpoint with a known course,
from its track or its fix's other link, searches only around the extrapolated position. The few
without a course search in all directions, and only among themselves.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightpulse.analytics.addresses import (
    CONFLICT_SPREAD_DEGREES,
    find_position_conflicts,
    position_spread,
)
from flightpulse.analytics.hops import find_best_hops, max_travel_km
from flightpulse.functions.geo import to_ecef
from flightpulse.functions.measures import sanitised_readings
from flightpulse.functions.text import null_if_empty, strip
from flightpulse.functions.times import (
    EPOCH,
    timestamp_lit,
    period_number,
    seconds_between,
)
from flightpulse.operators.components import with_component
from flightpulse.operators.joins import broadcast_if_small
from flightpulse.operators.keyed import latest_per_key
from flightpulse.operators.tracks import SLICE_DURATION, filter_located_reports
from flightpulse.session import materialize
from flightpulse.settings import MAX_LEG_GAP

# Maximum gap within a named track, provided the aircraft could have covered the distance.
NAMED_TRACK_GAP = timedelta(hours=1)

# Maximum hop duration for each successive search pass.
SEARCH_STEPS = (timedelta(minutes=1), timedelta(minutes=4), MAX_LEG_GAP)

_FIX_KEY = ["created_at", "icao24", "lat", "lon"]
_ENDPOINT_KEY = ["fix", "forward"]
_AXES = ("x", "y", "z")


def split_shared_addresses(logs: DataFrame) -> DataFrame:
    """Assign a track to every located report of an address that has any position conflict.

    ``track_id`` is the id of one of the track's reports, and ``track_callsign`` is the track's
    callsign, if known.
    """
    shared_addresses = broadcast_if_small(
        materialize(find_position_conflicts(logs).select("icao24").distinct())
    )
    reports = filter_located_reports(logs).join(shared_addresses, "icao24", "left_semi")
    fixes = materialize(_with_named_track(materialize(_aggregate_fixes(reports))))
    assigned_fixes = fixes.where(F.col("track_id").isNotNull()).unionByName(
        _assign_unmatched_fixes(fixes)
    )
    tracks = assigned_fixes.select(
        *_FIX_KEY, "track_id", F.col("label").alias("track_callsign")
    )
    return reports.join(tracks, _FIX_KEY).select(
        "id",
        "icao24",
        "callsign",
        "created_at",
        "lat",
        "lon",
        "track_id",
        "track_callsign",
    )


def _aggregate_fixes(reports: DataFrame) -> DataFrame:
    return reports.groupBy(*_FIX_KEY).agg(
        F.min("id").alias("fix"),
        F.max(null_if_empty(F.upper(strip("callsign")))).alias("label"),
        *(F.min(reading).alias(name) for name, reading in sanitised_readings().items()),
    )


def _place() -> Column:
    """Return a struct of epoch seconds and ECEF coordinates, for cheap pairwise comparison."""
    coordinates = (
        axis.alias(name) for name, axis in zip(_AXES, to_ecef(), strict=True)
    )
    return F.struct(
        seconds_between(timestamp_lit(EPOCH), "created_at").alias("second"),
        *coordinates,
    )


def _vector_norm(*components: Column) -> Column:
    return F.sqrt(sum(F.pow(component, 2) for component in components))


def _measure_hop(start: Column, end: Column) -> tuple[Column, Column, Column]:
    """Return the seconds and kilometres between two positions, and whether the hop is feasible."""
    seconds = F.abs(end.second - start.second)
    km = _vector_norm(*(end[axis] - start[axis] for axis in _AXES))
    return seconds, km, km <= max_travel_km(seconds)


def _with_named_track(fixes: DataFrame) -> DataFrame:
    """Add ``track_id``, which is null for unmatched fixes.

    The window functions run on pre-aggregated data, with one row per callsign and period.
    """
    fixes = fixes.withColumn("period", period_number("created_at", MAX_LEG_GAP))
    span_keys = ["icao24", "label", "period"]
    callsign_window = Window.partitionBy("icao24", "label").orderBy("period")
    segment_window = Window.partitionBy("icao24", "label", "stretch")
    gap_seconds, _, is_feasible = _measure_hop(F.col("last_before"), F.col("first"))
    continues_track = (gap_seconds <= MAX_LEG_GAP.total_seconds()) | (
        is_feasible & (gap_seconds <= NAMED_TRACK_GAP.total_seconds())
    )
    spans = (
        fixes.where(F.col("label").isNotNull())
        .groupBy(*span_keys, "created_at")
        .agg(
            *(F.min(column).alias(column) for column in ("fix", "lat", "lon")),
            position_spread().alias("spread"),
        )
        .groupBy(*span_keys)
        .agg(
            F.min("fix").alias("fix"),
            F.min(_place()).alias("first"),
            F.max(_place()).alias("last"),
            F.max("spread").alias("spread"),
        )
        .withColumn("last_before", F.lag("last").over(callsign_window))
        .withColumn("stretch", F.count_if(~continues_track).over(callsign_window))
        .withColumn(
            "track_id",
            F.when(
                F.max("spread").over(segment_window) <= CONFLICT_SPREAD_DEGREES,
                F.min("fix").over(segment_window),
            ),
        )
    )
    return fixes.join(spans.select(*span_keys, "track_id"), span_keys, "left").drop(
        "period"
    )


def _assign_unmatched_fixes(fixes: DataFrame) -> DataFrame:
    links = _link_endpoints(materialize(_with_track_neighbours(fixes)))
    unmatched_edges = links.where(F.isnull("home")).select("fix", "partner")
    component_fixes = materialize(
        with_component(fixes.where(F.isnull("track_id")), "fix", unmatched_edges)
    )
    best_track = F.min("home")
    duration = seconds_between(F.min("created_at"), F.max("created_at"))
    components = (
        component_fixes.join(links, "fix", "left")
        .groupBy("component")
        .agg(
            F.when(duration < best_track.room, best_track).alias("home"),
            F.max("label").alias("own_label"),
        )
    )
    return (
        component_fixes.join(components, "component")
        .withColumn("track_id", F.coalesce("home.track_id", "component"))
        .withColumn("label", F.coalesce("home.label", "own_label"))
        .select(*fixes.columns)
    )


def _with_track_neighbours(fixes: DataFrame) -> DataFrame:
    """Return the unmatched fixes, plus one fix per named track and timestamp.

    Named-track fixes also get the previous and next positions as ``before`` and ``after``.
    """
    track_window = Window.partitionBy("track_id", "slice").orderBy("created_at")
    unmatched_fixes = fixes.where(F.isnull("track_id")).withColumn("place", _place())
    return (
        latest_per_key(
            fixes.dropna(subset="track_id"), ["track_id", "created_at"], ["fix"]
        )
        .withColumns(
            {"place": _place(), "slice": period_number("created_at", SLICE_DURATION)}
        )
        .withColumn("before", F.lag("place").over(track_window))
        .withColumn("after", F.lead("place").over(track_window))
        .unionByName(unmatched_fixes, allowMissingColumns=True)
        .drop("created_at", "lat", "lon", "slice")
    )


def _link_endpoints(fixes: DataFrame) -> DataFrame:
    """Link unmatched endpoints to a ``partner`` that is mutual or on a named track (``home``)."""
    adjacent_position = F.when(F.col("forward"), F.col("after")).otherwise(
        F.col("before")
    )
    # A hop must fit within the named track's time gap (``room``) and follow the track's course.
    endpoints = (
        fixes.withColumn("forward", F.explode(F.lit([True, False])))
        .withColumn(
            "room",
            F.coalesce(
                _measure_hop(F.col("place"), adjacent_position)[0], F.lit(float("inf"))
            ),
        )
        .withColumn("on_course", F.coalesce(adjacent_position, "before", "after"))
        .drop("before", "after")
    )
    hops_by_pass = []
    for max_duration in SEARCH_STEPS:
        max_seconds = max_duration.total_seconds()
        endpoints = (
            materialize(_with_course(endpoints, hops_by_pass))
            if hops_by_pass
            else _with_course(endpoints, hops_by_pass)
        )
        hops_by_pass.append(materialize(find_best_hops(endpoints, max_seconds)))
        endpoints = endpoints.where(F.col("room") > max_seconds).join(
            hops_by_pass[-1], _ENDPOINT_KEY, "left_anti"
        )
    return _filter_accepted_links(hops_by_pass)


def _filter_accepted_links(hops_by_pass: list[DataFrame]) -> DataFrame:
    pair_window = Window.partitionBy(
        F.least("fix", "partner"), F.greatest("fix", "partner")
    )
    return (
        reduce(DataFrame.unionByName, hops_by_pass)
        .withColumn("is_mutual", F.count("*").over(pair_window) == 2)
        .where(F.col("is_mutual") | F.col("home").isNotNull())
    )


def _with_course(endpoints: DataFrame, hops_by_pass: list[DataFrame]) -> DataFrame:
    """Fill an endpoint's missing course from its fix's other link, and null out infeasible ones."""
    if hops_by_pass:
        links = _filter_accepted_links(hops_by_pass).withColumn(
            "forward", ~F.col("forward")
        )
        endpoints = endpoints.join(
            links.select(*_ENDPOINT_KEY, F.col("partner_place").alias("behind")),
            _ENDPOINT_KEY,
            "left",
        )
        endpoints = endpoints.withColumn(
            "on_course", F.coalesce("on_course", "behind")
        ).drop("behind")
    _, _, is_feasible = _measure_hop(F.col("place"), F.col("on_course"))
    return endpoints.withColumn("on_course", F.when(is_feasible, F.col("on_course")))
