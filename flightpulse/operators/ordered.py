"""Skew-resistant window functions over ordered groups of any size.

A plain window processes a whole group in one task. Here, boundary rows sampled by hash
range-partition ``(keys, order_by)`` into blocks of similar size, so a hot group spans many blocks
while nearly all other groups stay in one. Windows run per group and block. Very little state
crosses a boundary: the boundary row itself, or one total per block. Sampling only determines the
boundaries; every row is processed, and results are exact for any choice of boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightpulse.functions.columns import prevent_inlining
from flightpulse.session import materialize

BLOCK_COLUMN = "_block"

MIN_BLOCK_ROWS = 1024
BLOCKS_PER_SHUFFLE_PARTITION = 8
MAX_BLOCKS = 2**16


class OrderedGroups:
    """Rows grouped by ``keys`` and split into blocks along ``order_by``, which must have no ties.

    ``self.rows`` is ``df`` with ``BLOCK_COLUMN`` added, and ``self.window`` spans one group within
    one block. ``carry`` lists the columns that ``previous`` returns.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        carry: Sequence[str] = (),
    ):
        self._keys = list(keys)
        self._group = F.struct(*keys)
        self._place = F.struct(*keys, *order_by)
        self._carry = F.struct(*carry)
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        max_blocks = min(BLOCKS_PER_SHUFFLE_PARTITION * shuffle_partitions, MAX_BLOCKS)
        boundaries = materialize(self._draw_cuts(df, max_blocks - 1))
        self._cuts = boundaries.scalar()
        [(self._cut_count,)] = boundaries.select(F.size("cuts")).collect()
        self.rows = self._with_block(df)
        self.window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*order_by)

    def previous(self) -> Column:
        """Return the previous row's ``carry`` columns as a struct; null for a group's first row."""
        boundary = self._cut(F.col(BLOCK_COLUMN) - 1)
        from_previous_block = F.when(
            boundary["group"] == self._group, boundary["carry"]
        )
        return F.coalesce(F.lag(self._carry).over(self.window), from_previous_block)

    def with_outside_totals(self, df: DataFrame, amount: Column) -> DataFrame:
        """Add ``_before`` and ``_after``: the group's total ``amount`` in earlier and later blocks.

        ``df`` must be ``self.rows``, or derived from it with the key and block columns retained.
        """
        if not self._cut_count:
            return df.withColumns(
                dict.fromkeys(("_before", "_after"), F.lit(0).cast("bigint"))
            )
        block = F.col(BLOCK_COLUMN)
        is_boundary_group = self._group.isin(
            self._cut(block - 1)["group"], self._cut(block)["group"]
        )
        group_window = Window.partitionBy("_group").orderBy(BLOCK_COLUMN)
        earlier_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
        all_blocks = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        # At most two groups per block touch a boundary, so MAX_BLOCKS bounds the broadcast size.
        totals = (
            df.where(is_boundary_group)
            .groupBy(self._group.alias("_group"), BLOCK_COLUMN)
            .agg(F.sum(amount).alias("_own"))
            .withColumn(
                "_before", F.coalesce(F.sum("_own").over(earlier_blocks), F.lit(0))
            )
            .withColumn(
                "_after",
                F.sum("_own").over(all_blocks) - F.col("_before") - F.col("_own"),
            )
        )
        return (
            df.withColumn("_group", self._group)
            .join(F.broadcast(totals), ["_group", BLOCK_COLUMN], "left")
            .fillna(0, ["_before", "_after"])
            .drop("_group", "_own")
        )

    def _cut(self, block_index: Column) -> Column:
        """Return a block's boundary (last) row; null for the final block or an invalid index."""
        return F.get(self._cuts, block_index)

    def _draw_cuts(self, df: DataFrame, max_boundaries: int) -> DataFrame:
        """Sample block boundaries by hash and return them as one row with sorted ``cuts``."""
        row_hash = F.xxhash64(self._place)
        boundary = F.struct(
            self._place.alias("place"),
            self._group.alias("group"),
            self._carry.alias("carry"),
        )
        return (
            df.where(F.pmod(row_hash, MIN_BLOCK_ROWS) == 0)
            .groupBy(F.pmod(F.shiftright(row_hash, 20), max_boundaries))
            .agg(F.min_by(boundary, row_hash).alias("cut"))
            .agg(F.sort_array(F.collect_list("cut")).alias("cuts"))
        )

    def _with_block(self, df: DataFrame) -> DataFrame:
        """Add each row's block index: the number of boundaries before it, by binary search."""
        block = F.col(BLOCK_COLUMN)
        df = df.withColumn(BLOCK_COLUMN, F.lit(0))
        for bit in reversed(range(self._cut_count.bit_length())):
            step = 2**bit
            is_past_boundary = self._cut(block + (step - 1))["place"] < self._place
            df = df.withColumn(
                BLOCK_COLUMN, block + F.when(is_past_boundary, step).otherwise(0)
            )
        return df.withColumn(BLOCK_COLUMN, prevent_inlining(block))


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the ``carry`` columns of the group's preceding row."""
    groups = OrderedGroups(df, keys, order_by, carry)
    return groups.rows.withColumn("previous", groups.previous()).drop(BLOCK_COLUMN)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group; with no keys, rows are numbered globally."""
    groups = OrderedGroups(df, keys, order_by)
    return (
        groups.with_outside_totals(groups.rows, F.lit(1))
        .withColumn(output_col, F.col("_before") + F.row_number().over(groups.window))
        .select(*df.columns, output_col)
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the median of each group's non-null values without collecting a group in one task."""
    counts = df.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    groups = OrderedGroups(counts, keys, [value_col])
    whole_block = groups.window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_count = F.col("_before") + F.sum("count").over(groups.window)
    total = F.col("_before") + F.sum("count").over(whole_block) + F.col("_after")
    # The midpoint falls within one value's count or between two values, which are then averaged.
    return (
        groups.with_outside_totals(groups.rows, F.col("count"))
        .withColumn(
            "_middle",
            total.between(2 * (running_count - F.col("count")), 2 * running_count),
        )
        .where("_middle")
        .groupBy(*keys)
        .agg(F.avg(value_col).alias(output_col))
    )
