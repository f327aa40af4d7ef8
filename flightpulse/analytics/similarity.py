"""Match each flight to another aircraft's flight with a near-identical path.

A leg's *footprint* is the set of grid cells that it touches, and similarity is the Jaccard index of
two footprints. The number of comparisons per footprint is bounded regardless of the input size:

1. Legs are deduplicated by footprint. A footprint shared by two aircraft is an exact match.
2. Footprints are sorted by several MinHash signatures and compared with their neighbours in each
   sort order. More similar footprints share longer signature prefixes, so they sort closer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.columns import prevent_inlining
from flightpulse.functions.geo import grid_cell
from flightpulse.functions.measures import collect_set_agg
from flightpulse.operators.ordered import OrderedGroups
from flightpulse.operators.tracks import LEG_KEYS, build_leg_steps, summarise_legs
from flightpulse.session import materialize

NUM_SORT_ORDERS = 16

# Number of preceding footprints that each footprint is compared with in each sort order.
NUM_NEIGHBOURS = 2

_SIGNATURE_LENGTH = 8


def find_similar_paths(
    logs: DataFrame, cells_per_degree: int = 4, min_cells: int = 5
) -> DataFrame:
    """Return one row per leg of at least ``min_cells`` cells, with its match if one was found.

    The search is approximate: of the legs whose best possible similarity is at least 0.5, well over
    90% get a match within 0.1 of that optimum. The reported similarity is always exact.
    """
    legs = materialize(
        summarise_legs(
            build_leg_steps(logs),
            cells=collect_set_agg(F.xxhash64(*grid_cell(cells_per_degree))),
        )
        .where(F.size("cells") >= min_cells)
        .withColumn("footprint", F.unhex(F.md5(F.col("cells").cast("string"))))
    )
    # Keeping the min and max leg keys is enough: they belong to different aircraft if any two do.
    footprints = materialize(
        legs.groupBy("footprint", "cells").agg(
            F.array(F.min(F.struct(*LEG_KEYS)), F.max(F.struct(*LEG_KEYS))).alias(
                "holders"
            )
        )
    )
    best_matches = materialize(
        _select_best_matches(
            _find_exact_matches(footprints).unionByName(
                _find_sorted_neighbour_matches(footprints)
            )
        )
    )
    return (
        legs.join(best_matches, "footprint", "left")
        .withColumn("match", _pick_other_aircraft(F.col("icao24"), F.col("partners")))
        .select(
            *LEG_KEYS,
            F.size("cells").cast("bigint").alias("cells"),
            *(F.col("match")[column].alias(f"match_{column}") for column in LEG_KEYS),
            "similarity",
        )
    )


def _pick_other_aircraft(icao24: Column, candidate_legs: Column) -> Column:
    return F.coalesce(
        *(F.when(candidate_legs[i].icao24 != icao24, candidate_legs[i]) for i in (0, 1))
    )


def _footprint_struct() -> Column:
    return F.struct("footprint", "cells", "holders")


def _with_similarity(pairs: DataFrame) -> DataFrame:
    """Add the Jaccard similarity of the footprints in the ``own`` and ``other`` structs."""
    own_cells = F.col("own.cells")
    other_cells = F.col("other.cells")
    num_shared = F.col("shared")
    with_overlap = pairs.withColumn(
        "shared", prevent_inlining(F.size(F.array_intersect(own_cells, other_cells)))
    )
    return with_overlap.withColumn(
        "similarity",
        num_shared / (F.size(own_cells) + F.size(other_cells) - num_shared),
    )


def _to_match_candidates(pairs: DataFrame) -> DataFrame:
    """Return ``other`` as a candidate match for ``own`` if it has a leg from another aircraft."""
    own, other = F.col("own"), F.col("other")
    return pairs.where(
        _pick_other_aircraft(own.holders[0].icao24, other.holders).isNotNull()
    ).select(
        own.footprint.alias("footprint"), "similarity", other.holders.alias("partners")
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    best_match = F.max(F.struct("similarity", "partners")).alias("best")
    return matches.groupBy("footprint").agg(best_match).select("footprint", "best.*")


def _find_exact_matches(footprints: DataFrame) -> DataFrame:
    self_pair_columns = {
        "own": _footprint_struct(),
        "other": _footprint_struct(),
        "similarity": F.lit(1.0),
    }
    return _to_match_candidates(footprints.withColumns(self_pair_columns))


def generate_candidate_pairs(footprints: DataFrame) -> DataFrame:
    """Return distinct ``(own_id, other_id)`` pairs of footprints to compare.

    Generates at most ``NUM_SORT_ORDERS * NUM_NEIGHBOURS`` pairs per input row.
    """
    hashes = F.sort_array(F.transform("cells", lambda cell: F.hash(cell, "sort_order")))
    signatures = (
        footprints.withColumn(
            "sort_order", F.explode(F.lit(list(range(NUM_SORT_ORDERS))))
        )
        .withColumn(
            "signature", prevent_inlining(F.slice(hashes, 1, _SIGNATURE_LENGTH))
        )
        .select("sort_order", "signature", "footprint")
    )
    ordered = OrderedGroups(
        signatures, ["sort_order"], ["signature", "footprint"], ["footprint"]
    )
    earlier_neighbours = (
        F.lag("footprint", offset).over(ordered.window)
        for offset in range(2, NUM_NEIGHBOURS + 1)
    )
    pair_columns = "footprint", "neighbour"
    return (
        ordered.rows.withColumn(
            "neighbours", F.array(ordered.previous().footprint, *earlier_neighbours)
        )
        .withColumn("neighbour", F.explode(F.array_compact("neighbours")))
        .select(
            F.least(*pair_columns).alias("own_id"),
            F.greatest(*pair_columns).alias("other_id"),
        )
        .distinct()
    )


def _find_sorted_neighbour_matches(footprints: DataFrame) -> DataFrame:
    pairs = generate_candidate_pairs(footprints)
    for side in ("own", "other"):
        lookup = footprints.select(
            F.col("footprint").alias(f"{side}_id"), _footprint_struct().alias(side)
        )
        pairs = pairs.join(lookup, f"{side}_id")
    swapped_pair = F.struct(F.col("other").alias("own"), F.col("own").alias("other"))
    return _to_match_candidates(
        _with_similarity(pairs)
        .where(F.col("similarity") > 0)
        .select("similarity", F.inline(F.array(F.struct("own", "other"), swapped_pair)))
    )
