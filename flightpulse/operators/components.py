"""Connected components of a graph of any size and diameter.

The large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), contract every component to a star around its smallest node in a few iterations.
Each partition is contracted locally before every iteration, which saves most of those iterations.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.measures import min_agg
from flightpulse.operators.joins import with_group_aggregates
from flightpulse.operators.kernels import label_connected_components
from flightpulse.session import materialize

EDGES_PER_TASK = 1_000_000


def with_component(
    nodes: DataFrame,
    node_col: str,
    edges: DataFrame,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Add ``component``, the smallest node in each row's connected component.

    ``edges`` has two columns of the node's type. Edges are undirected and may contain duplicates.
    """
    stars = _contract_to_stars(_orient_edges(edges, *edges.columns), edges_per_task)
    return nodes.join(stars.toDF(node_col, "component"), node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )


def _contract_to_stars(edges: DataFrame, edges_per_task: int) -> DataFrame:
    while True:
        edges = materialize(edges.distinct())
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        partitioned = (
            edges.repartitionByRange(num_partitions, "high", "low")
            if num_partitions > 1
            else edges.coalesce(1)
        )
        edges = materialize(_contract_per_partition(partitioned))
        if num_partitions == 1 or _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return edges.where(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("low", "high")).toDF("node", "other")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    neighbours = with_group_aggregates(
        _symmetrise_edges(edges),
        ["node"],
        "other",
        centre=min_agg(F.least("node", "other")),
    )
    return _orient_edges(
        neighbours.where(F.col("other") > F.col("node")), "other", "centre"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    neighbours = with_group_aggregates(edges, ["high"], "low", centre=min_agg("low"))
    relinked_node = F.when(F.col("low") == F.col("centre"), F.col("high")).otherwise(
        F.col("low")
    )
    return _orient_edges(
        neighbours.withColumn("moved", relinked_node), "moved", "centre"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("lowest"), F.count("*").alias("degree"))
    )
    return node_stats.where(
        (F.col("lowest") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _contract_per_partition(edges: DataFrame) -> DataFrame:
    def contract_partition(batches):
        batches = list(batches)
        if batches:
            endpoints = pa.concat_arrays(
                [batch[column] for column in ("high", "low") for batch in batches]
            )
            nodes = endpoints.unique().sort()
            high, low = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
            roots = label_connected_components(high, low, len(nodes))
            leaves = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {"high": nodes.take(leaves), "low": nodes.take(roots[leaves])}
            )

    return edges.mapInArrow(contract_partition, edges.schema.toNullable())
