"""Exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

Documents are packed into bounded *blocks* within a size band, and a *tile* compares two blocks.
Bitmap popcounts give an upper bound on each overlap, and the remaining candidates are verified by
intersecting sorted arrays (see ``tiles``). Three lossless steps keep the number of tiles linear:

* Documents with identical shingle sets are deduplicated first.
* Prefix filtering: similar sets share one of their rarest shingles, their *prefix* (Bayardo et al.,
  2007; Xiao et al., 2008). Only blocks that share a prefix shingle form a tile, and documents that
  share one are grouped into one *family* of blocks.
* A family that spans several blocks is first compared with its leader. Documents that match the
  leader form the family's *core*, whose blocks need not be compared with each other.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightpulse.llm import tiles
from flightpulse.llm.arrays import Ragged, lengths_to_offsets
from flightpulse.llm.frames import (
    BATCH_BYTES,
    columns_except,
    configure_arrow_batch_size,
    scratch_folder,
    stored,
    slice_texts,
    sanitised_text,
    with_text_results,
)
from flightpulse.llm.shingles import build_bitmap_signatures, shingle_sets
from flightpulse.operators.components import with_component
from flightpulse.operators.joins import broadcast_if_small

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8

# Size of the hashed frequency table that ranks shingles and is sent to every task. The ranking
# does not affect the result; a larger table identifies rare shingles better, so needs fewer tiles.
NUM_COUNTERS = 2**20

# Target number of documents per block. Longer-than-typical documents are weighted by their size.
BLOCK_DOCUMENTS = 512
_TYPICAL_SHINGLE_COUNT = 1000

_COUNTERS_PER_STRIPE = 1024

_SIGNATURE_SCHEMA = (
    "size long, digest binary, bitmap binary,"
    " prefix array<long>, n_leading int, n_rare int, commonness int"
)


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    counters: int = NUM_COUNTERS,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components by Jaccard similarity.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id) per row.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. A document's set holds
    its distinct shingles, or its whole text if that is shorter than one shingle. Two documents are
    linked if the Jaccard similarity of their sets is at least ``similarity``. Shingles are compared
    by a 64-bit hash, and whole sets by a 128-bit hash.

    A null text or one without words has an empty set and is never linked. Long texts are not
    truncated. Rows that share an id, such as duplicate rows, form one node with the edges of all
    their texts. A row with a null id is never linked and has a null component. An empty input
    returns no rows, and other columns are ignored.
    """
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingle_words must be positive, and similarity above 0 and at most 1"
        )
    configure_arrow_batch_size(docs.sparkSession)
    with scratch_folder(docs.sparkSession, "jaccard-join") as folder:
        threshold = Fraction(similarity).limit_denominator(10**6)
        join = _JaccardJoin(docs, shingle_words, threshold, block_documents, folder)
        signatures = join.signatures(join.shingle_counts(counters))
        nodes = signatures.select("doc_id", F.col("size").alias("n_shingles"))
        components = with_component(nodes, "doc_id", join.links(signatures))
        return stored(
            components.withColumnRenamed("component", "component_id"), "components"
        )


def drop_near_copies(docs: DataFrame, **settings) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each ``jaccard_components`` component.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are
    always kept, and all input columns are preserved.
    """
    id_counts = (
        jaccard_components(docs, **settings).groupBy("doc_id", "component_id").count()
    )
    is_canonical = F.col("doc_id") == F.col("component_id")
    excluded_ids = broadcast_if_small(
        id_counts.where(~is_canonical | (F.col("count") > 1)).select("doc_id")
    )
    deduplicated = docs.join(excluded_ids, "doc_id", "anti")
    duplicate_ids = id_counts.where(is_canonical & (F.col("count") > 1)).select(
        "doc_id"
    )
    if not duplicate_ids.isEmpty():
        first_row = F.min_by(
            F.struct(*columns_except(deduplicated)), F.struct("text")
        ).alias("row")
        duplicate_rows = docs.join(broadcast_if_small(duplicate_ids), "doc_id", "semi")
        deduplicated = deduplicated.union(
            duplicate_rows.groupBy("doc_id").agg(first_row).select("row.*")
        )
    return deduplicated.select(*columns_except(docs))


class _JaccardJoin:
    """The stages of one self-join. Tables read by several stages are materialised in ``folder``.

    Group aggregates are also materialised before being joined back to their rows, because Spark
    only splits skewed join keys if neither side comes directly from an aggregation.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int,
        similarity: Fraction,
        block_documents: int,
        folder: str,
    ):
        self.docs = docs.select(
            F.col("doc_id").cast("long"), sanitised_text().alias("text")
        )
        self.sets_of = partial(shingle_sets, shingle_words=shingle_words)
        self.similarity = similarity
        self.block_documents = block_documents
        self.keep = partial(stored, folder=folder)

    def shingle_counts(self, counters: int) -> np.ndarray:
        """Count the shingles that hash to each counter, across all documents."""
        num_stripes = math.ceil(counters / _COUNTERS_PER_STRIPE)
        build_sets = self.sets_of

        def count_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(num_stripes * _COUNTERS_PER_STRIPE, np.int64)
            for texts in (batch["text"] for batch in batches):
                for row_slice in slice_texts(texts):
                    np.add.at(
                        counts,
                        _counter_indices(build_sets(texts[row_slice]), counts),
                        1,
                    )
            if counts.any():
                yield from _stripes_to_batches(
                    enumerate(counts.reshape(num_stripes, -1))
                )

        def sum_by_stripe(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = {}
            for batch in batches:
                rows = (
                    batch["counts"]
                    .flatten()
                    .to_numpy()
                    .reshape(-1, _COUNTERS_PER_STRIPE)
                )
                for stripe, counts in zip(batch["stripe"].to_pylist(), rows):
                    sums[stripe] = sums.get(stripe, 0) + counts
            yield from _stripes_to_batches(iter(sums.items()))

        schema = "stripe long, counts array<long>"
        partial_counts = self.docs.select("text").mapInArrow(count_shingles, schema)
        totals = (
            partial_counts.repartition("stripe")
            .mapInArrow(sum_by_stripe, schema)
            .toArrow()
        )
        table = np.zeros((num_stripes, _COUNTERS_PER_STRIPE), np.uint32)
        for stripe, counts in zip(totals["stripe"].to_pylist(), totals["counts"]):
            table[stripe] = np.minimum(counts.values.to_numpy(), np.iinfo(np.int32).max)
        return table.ravel()

    def signatures(self, counts: np.ndarray) -> DataFrame:
        compute = partial(
            _compute_signatures,
            sets_of=self.sets_of,
            counts=counts,
            bar=self.similarity,
        )
        signatures = with_text_results(
            self.docs, _SIGNATURE_SCHEMA, compute, F.col("text")
        )
        return self.keep(signatures.drop("text"), "signatures")

    def links(self, signatures: DataFrame) -> DataFrame:
        """Return enough similar pairs to give the same connected components as all such pairs."""
        eligible = signatures.where((F.col("size") > 0) & F.col("doc_id").isNotNull())
        duplicate_edges = self.keep(self._links_between_copies(eligible), "copies")
        duplicate_keys = broadcast_if_small(duplicate_edges.select("doc_id", "digest"))
        distinct_signatures = eligible.join(
            duplicate_keys, ["doc_id", "digest"], "anti"
        )
        candidates = self.keep(self._candidates(distinct_signatures), "candidates")
        core_edges = self.keep(self._links_to_leaders(candidates), "core")
        blocks = self.keep(self._blocks(candidates, core_edges), "blocks")
        screened = _partition_by_tile(self._tile_rows(blocks)).mapInArrow(
            partial(tiles.screen, similarity=self.similarity),
            "tile long, side int, doc_id long, label long",
        )
        tile_edges = self._exact_links(self.keep(screened, "screened"))
        return (
            duplicate_edges.select("doc_id", "other_id")
            .union(core_edges)
            .union(tile_edges)
        )

    def _links_between_copies(self, signatures: DataFrame) -> DataFrame:
        id_ranges = signatures.groupBy("digest").agg(
            F.min("doc_id").alias("other_id"), F.max("doc_id").alias("last_id")
        )
        duplicate_digests = self.keep(
            id_ranges.where(F.col("other_id") < F.col("last_id")), "copied"
        )
        duplicates = signatures.join(duplicate_digests, "digest").where(
            F.col("doc_id") > F.col("other_id")
        )
        return duplicates.select("doc_id", "digest", "other_id")

    def _candidates(self, signatures: DataFrame) -> DataFrame:
        """Return the sets that may share a prefix shingle, with those ``tokens`` and a ``family``.

        The family is the id of the document with the most frequent prefix among all that share one
        of the tokens. In a group of near-duplicates, that document has the fewest unique shingles.
        """
        tokens = signatures.select(
            "*", F.posexplode("prefix").alias("place", "token")
        ).select(
            "token",
            "doc_id",
            "commonness",
            (F.col("place") < F.col("n_leading")).alias("leads"),
            (F.col("place") >= F.col("n_rare")).alias("is_frequent"),
        )
        # A token's counter bounds its document count, so only frequent tokens can skew the window.
        token_window = Window.partitionBy(
            "token", F.when(F.col("is_frequent"), F.col("doc_id"))
        )
        leader = F.max(F.struct("commonness", "doc_id"))
        shared_tokens = self.keep(
            tokens.withColumn("holders", F.count("*").over(token_window))
            .where(F.col("is_frequent") | (F.col("holders") > 1))
            .select("token", "doc_id", "commonness", "leads"),
            "shared",
        )
        leaders = self.keep(
            shared_tokens.groupBy("token").agg(leader.alias("leader")), "leaders"
        )
        families = (
            shared_tokens.join(leaders, "token")
            .groupBy("doc_id")
            .agg(
                F.max("leader")["doc_id"].alias("family"),
                F.collect_set(F.struct("token", "leads")).alias("tokens"),
            )
        )
        return families.join(
            signatures.select("doc_id", "size", "bitmap"), "doc_id"
        ).distinct()

    def _with_block(self, df: DataFrame, *keys: str) -> DataFrame:
        """Add a ``block`` id, and a ``blocks`` count for groups that span several blocks."""
        weight = F.sum(F.greatest("size", F.lit(_TYPICAL_SHINGLE_COUNT)))
        num_blocks = F.ceil(weight / (_TYPICAL_SHINGLE_COUNT * self.block_documents))
        large_groups = (
            df.groupBy(*keys).agg(num_blocks.alias("blocks")).where(F.col("blocks") > 1)
        )
        large_groups = broadcast_if_small(
            self.keep(large_groups, "large-by-" + "-".join(keys))
        )
        block_id = F.xxhash64(*keys, F.pmod(F.hash("doc_id"), F.col("blocks")))
        return df.join(large_groups, list(keys), "left").withColumn("block", block_id)

    def _links_to_leaders(self, candidates: DataFrame) -> DataFrame:
        large_families = self._with_block(candidates, "family").where(
            F.col("blocks") > 1
        )
        members = large_families.select("block", F.lit(tiles.LEFT), "doc_id")
        leaders = large_families.select(
            "block", F.lit(tiles.RIGHT), "family"
        ).distinct()
        tile_rows = members.union(leaders).toDF("tile", "side", "doc_id")
        return self._exact_links(
            self.keep(tile_rows.withColumn("label", F.col("doc_id")), "followers")
        )

    def _blocks(self, candidates: DataFrame, core_edges: DataFrame) -> DataFrame:
        """Assign candidates to blocks by family, core membership and size band.

        Similar sets differ in size by at most the band ratio, so their bands are equal or adjacent.
        """
        band = F.floor(F.log(1.000001 / float(self.similarity), "size"))
        labelled = candidates.join(
            core_edges.toDF("doc_id", "core_of"), "doc_id", "left"
        ).withColumns({"band": band, "is_core": F.col("core_of").isNotNull()})
        return self._with_block(labelled, "family", "is_core", "band")

    def _tile_rows(self, blocks: DataFrame) -> DataFrame:
        """Return the documents in each tile, with their bitmap signatures."""
        token_blocks = self.keep(
            blocks.select("block", "band", "core_of", F.inline("tokens"))
            .groupBy("token", "block", "band", "core_of")
            .agg(F.max("leads").alias("leads"))
            .withColumn(
                "main_core", F.mode("core_of", True).over(Window.partitionBy("token"))
            ),
            "holdings",
        )
        # Exclude each token's largest core from one side, so the join never forms pairs within it.
        outside_main_core = F.col("core_of").isNull() | (
            F.col("core_of") != F.col("main_core")
        )
        block_pairs = (
            token_blocks.where(outside_main_core)
            .alias("a")
            .join(token_blocks.alias("b"), "token")
            .where(
                (F.col("a.block") != F.col("b.block"))
                & (F.abs(F.col("a.band") - F.col("b.band")) <= 1)
                & (F.col("a.leads") | F.col("b.leads"))
                & F.coalesce(F.col("a.core_of") != F.col("b.core_of"), F.lit(True))
            )
            .select(F.least("a.block", "b.block"), F.greatest("a.block", "b.block"))
            .toDF("one", "other")
            .distinct()
        )
        sides = F.stack(F.lit(2), F.lit(tiles.LEFT), "one", F.lit(tiles.RIGHT), "other")
        pair_tiles = block_pairs.select(F.xxhash64("one", "other"), sides).toDF(
            "tile", "side", "block"
        )
        non_core_blocks = (
            blocks.where(~F.col("is_core"))
            .groupBy("block")
            .count()
            .where(F.col("count") > 1)
        )
        tile_blocks = self.keep(
            pair_tiles.union(
                non_core_blocks.select("block", F.lit(tiles.BOTH), "block")
            ),
            "tiles",
        )
        label = F.coalesce("core_of", "doc_id").alias("label")
        return tile_blocks.join(
            blocks.select("block", "doc_id", label, "size", "bitmap"), "block"
        )

    def _exact_links(self, tile_rows: DataFrame) -> DataFrame:
        """Verify the candidates in each tile by exact Jaccard similarity and return the edges.

        Shingle sets are recomputed, since storing them all would take more space than the corpus.
        """
        if tile_rows.isEmpty():
            return tile_rows.select("doc_id", F.col("doc_id").alias("other_id")).limit(
                0
            )
        candidate_docs = self.docs.join(
            broadcast_if_small(tile_rows.select("doc_id")), "doc_id", "semi"
        )
        build_sets = self.sets_of
        shingled_docs = with_text_results(
            candidate_docs,
            "shingles binary",
            lambda texts: (build_sets(texts).as_binary(),),
            F.col("text"),
        )
        return _partition_by_tile(
            tile_rows.join(shingled_docs.drop("text"), "doc_id")
        ).mapInArrow(
            partial(tiles.link, similarity=self.similarity),
            "doc_id long, other_id long",
        )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile", "doc_id")


def _counter_indices(sets: Ragged, counts: np.ndarray) -> np.ndarray:
    return (sets.values % np.uint64(len(counts))).view(np.int64)


def _stripes_to_batches(
    stripes: Iterator[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    while batch := dict(islice(stripes, BATCH_BYTES // (8 * _COUNTERS_PER_STRIPE))):
        yield pa.record_batch({"stripe": list(batch), "counts": list(batch.values())})


def _compute_signatures(
    texts: pa.Array, sets_of, counts: np.ndarray, bar: Fraction
) -> tuple:
    """Compute the signature columns for a batch of texts, with ``bar`` as the Jaccard threshold.

    Two similar sets always share one of the smaller set's first ``n_leading`` prefix tokens.
    """
    sets = sets_of(texts)
    sizes = sets.lengths
    frequencies = Ragged(counts[_counter_indices(sets, counts)], sets.offsets)

    def compute_prefix_lengths(min_overlap: Fraction) -> np.ndarray:
        return np.minimum(
            sizes,
            sizes + (-sizes * min_overlap.numerator // min_overlap.denominator) + 1,
        )

    prefix_lengths = compute_prefix_lengths(bar)
    rarest = [
        np.argsort(row, kind="stable")[:length]
        for row, length in zip(frequencies.rows(), prefix_lengths)
    ]
    positions = np.concatenate(rarest) + np.repeat(sets.offsets[:-1], prefix_lengths)
    prefix = Ragged(positions, lengths_to_offsets(prefix_lengths))
    is_rare = frequencies.values[positions] <= 2 * counts.mean() + BLOCK_DOCUMENTS
    return (
        sizes,
        pa.array(map(xxhash.xxh3_128_digest, sets.rows()), pa.binary()),
        build_bitmap_signatures(sets).as_binary(),
        Ragged(sets.values[positions].view(np.int64), prefix.offsets).as_lists(),
        compute_prefix_lengths(2 * bar / (1 + bar)),
        prefix.where(is_rare).lengths,
        prefix.sums_of(frequencies.values.astype(np.int64))
        // np.maximum(prefix_lengths, 1),
    )
