"""Detect benchmark contamination in documents by approximate substring matching.

An item with an edit budget of k is split into k + 1 pieces, so any match must contain at least one
piece exactly. A single Aho-Corasick pass finds those pieces, and Myers' bit-parallel algorithm
(1999) verifies each hit in two stages, as in Navarro and Baeza-Yates (1999): first a vectorised
prefilter on the surrounding pieces, then a check of the whole item.
"""

import math
from collections.abc import Iterable, Iterator
from functools import cached_property, reduce
from itertools import islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightpulse.llm.arrays import mark_group_starts, lengths_to_offsets
from flightpulse.llm.frames import (
    columns_except,
    stored,
    sanitised_text,
    with_text_results,
)
from flightpulse.llm.words import PUNCTUATION, WHITE_SPACE, normalise_texts

ERROR_RATE = 0.1
MIN_ITEM_CHARS = 30

# The benchmark is sent to tasks in blocks of about this size. Each block costs one corpus scan.
BLOCK_CHARS = 2**20

# Maximum section length that the prefilter checks, so its match vectors fit in a machine word.
_SECTION_CHARS = 63

# The prefilter buckets characters into this many classes. Collisions only add false positives.
_NUM_CHAR_CLASSES = 128

_HIT_BATCH_SIZE = 8192
_MATCH_TYPE = pa.struct([("item_id", pa.int64()), ("distance", pa.int32())])


def _normalise_texts(texts: pa.Array) -> list[str]:
    words = normalise_texts(texts, WHITE_SPACE + PUNCTUATION)
    return words.as_binary().view(pa.large_string()).to_pylist()


def myers_distances(match_vectors: Iterable, pattern_length) -> Iterator:
    """Yield the pattern's minimum edit distance to a substring ending at each text position.

    A match vector has bit i set if the pattern's character i equals the text character. Arguments
    are either arbitrary-precision integers or uint64 arrays that run many searches in parallel.
    """
    mask = (1 << pattern_length) - 1
    high_bit = pattern_length - 1
    distance = pattern_length
    v_pos, v_neg = mask, mask & 0
    for matches in match_vectors:
        diagonal = (((matches & v_pos) + v_pos) ^ v_pos) | matches | v_neg
        h_pos = v_neg | (mask & ~(diagonal | v_pos))
        h_neg = v_pos & diagonal
        distance = distance + (h_pos >> high_bit) - (h_neg >> high_bit)
        h_pos <<= 1
        v_pos = mask & (h_neg << 1 | ~(diagonal | h_pos))
        v_neg = mask & diagonal & h_pos
        yield distance


def _build_match_vectors(pattern: Iterable) -> dict:
    vectors = {}
    for position, char in enumerate(pattern):
        vectors[char] = vectors.get(char, 0) | 1 << position
    return vectors


class PieceIndex:
    """Search index over a block of normalised items, with adjacent pieces grouped into sections.

    By the pigeonhole principle, a match with at most k errors has a section with fewer errors than
    pieces. That section must contain an exact match of one of its pieces.
    """

    def __init__(self, items: list[tuple[int | None, str]], error_rate: float):
        self._items = items
        self._budgets = [int(len(text) * error_rate) for _, text in items]
        self._spellings, pieces, vectors = [], [], []
        for item_idx, ((_, text), budget) in enumerate(zip(items, self._budgets)):
            bounds = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            pieces_per_section = max(
                1, _SECTION_CHARS // math.ceil(len(text) / (budget + 1))
            )
            sections = np.array_split(
                list(pairwise(bounds)), math.ceil((budget + 1) / pieces_per_section)
            )
            for section in sections:
                section_start = section[0, 0]
                section_text = text[section_start : section[-1, 1]][:_SECTION_CHARS]
                for start, end in section:
                    self._spellings.append(text[start:end])
                    max_errors = len(section) - 1
                    pieces.append(
                        (
                            item_idx,
                            end,
                            len(vectors),
                            end - section_start,
                            len(section_text),
                            max_errors,
                        )
                    )
                class_vectors = _build_match_vectors(
                    ord(char) % _NUM_CHAR_CLASSES for char in section_text
                )
                vectors.append(
                    [class_vectors.get(code, 0) for code in range(_NUM_CHAR_CLASSES)]
                )
        field_names = (
            "item",
            "item_end",
            "section",
            "section_end",
            "section_chars",
            "section_errors",
        )
        self._pieces = np.array(pieces, [(name, np.int64) for name in field_names])
        self._vectors = np.array(vectors, np.uint64).ravel()

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Automaton that maps piece text to piece ids, built lazily in each task."""
        automaton = ahocorasick.Automaton()
        for piece_id, piece_text in enumerate(self._spellings):
            if piece_text not in automaton:
                automaton.add_word(piece_text, [])
            automaton.get(piece_text).append(piece_id)
        automaton.make_automaton()
        return automaton

    def search(self, texts: list[str]) -> list[list[tuple]]:
        """Return, per text, the id and minimum distance of each item within its edit budget."""
        matches = [{} for _ in texts]
        for row, item_idx, start, end in self._suspect_stretches(texts):
            pattern = self._items[item_idx][1]
            distance = _substring_edit_distance(
                pattern, texts[row][max(start, 0) : end]
            )
            if distance <= matches[row].get(item_idx, self._budgets[item_idx]):
                matches[row][item_idx] = distance
        return [
            [(self._items[item_idx][0], distances[item_idx]) for item_idx in distances]
            for distances in matches
        ]

    def _suspect_stretches(
        self, texts: list[str]
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return merged (row, item, start, end) candidate spans around the prefiltered hits."""
        ends, piece_ids = self._promising_hits("".join(texts))
        pieces = self._pieces[piece_ids]
        offsets = lengths_to_offsets([len(text) for text in texts])
        rows = np.searchsorted(offsets, ends) - 1
        starts = ends - pieces["item_end"] - offsets[rows]
        rows, items, starts = np.unique(
            np.column_stack([rows, pieces["item"], starts]), axis=0
        ).T
        budgets = np.array([self._budgets[item_idx] for item_idx in items], np.int64)
        lengths = np.array(
            [len(self._items[item_idx][1]) for item_idx in items], np.int64
        )
        starts, ends = starts - budgets, starts + lengths + budgets
        is_new_span = mark_group_starts(rows, items) | (starts > np.roll(ends, 1))
        return zip(
            rows[is_new_span],
            items[is_new_span],
            starts[is_new_span],
            ends[np.roll(is_new_span, -1)],
        )

    def _promising_hits(self, text: str) -> np.ndarray:
        """Return the end offsets and piece ids of exact hits that pass the section prefilter."""
        matches = self._automaton.iter(text) if self._items else ()
        hits = (
            (last_idx + 1, piece_id)
            for last_idx, piece_ids in matches
            for piece_id in piece_ids
        )
        char_classes = (
            np.frombuffer(text.encode("utf-32-le"), np.uint8)[::4] % _NUM_CHAR_CLASSES
        )
        candidates = [np.zeros((0, 2), np.int64)]
        while len(batch := np.array(list(islice(hits, _HIT_BATCH_SIZE)))):
            ends, piece_ids = batch.T
            candidates.append(
                batch[self._sections_match(char_classes, ends, self._pieces[piece_ids])]
            )
        return np.concatenate(candidates).T

    def _sections_match(
        self, char_classes: np.ndarray, ends: np.ndarray, pieces: np.ndarray
    ):
        max_errors = pieces["section_errors"]
        lengths = pieces["section_chars"]
        starts = ends - pieces["section_end"] - max_errors
        table_offsets = pieces["section"] * _NUM_CHAR_CLASSES
        vectors = (
            self._vectors.take(
                table_offsets + char_classes.take(starts + step, mode="clip")
            )
            for step in range((lengths + 2 * max_errors).max())
        )
        return (
            reduce(np.minimum, myers_distances(vectors, lengths.astype(np.uint64)))
            <= max_errors
        )


def _substring_edit_distance(pattern: str, text: str) -> int:
    vectors = _build_match_vectors(pattern)
    distances = myers_distances((vectors.get(char, 0) for char in text), len(pattern))
    return min(distances, default=len(pattern))


def _document_key() -> Column:
    """Build a join key that distinguishes documents even if their ids are null or duplicated."""
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))


def _with_leaks(
    docs: DataFrame,
    row_struct: Column,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_item_chars: int = MIN_ITEM_CHARS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return each document's ``row_struct`` as ``row``, and its benchmark matches as ``leaks``.

    The first benchmark block is searched inline. Only matches from the remaining blocks need to be
    joined back to the documents.
    """
    if not 0 <= error_rate < 1 or min_item_chars < 1:
        raise ValueError(
            "error_rate must be from 0 to below 1, and min_item_chars positive"
        )
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitised_text().alias("text")
    ).distinct()
    num_blocks = max(
        1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars)
    )

    def search_block(df: DataFrame, block_id: int) -> DataFrame:
        table = items.where(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_id
        ).toArrow()
        normalised = zip(
            table["item_id"].to_pylist(),
            _normalise_texts(table["text"].combine_chunks()),
        )
        index = PieceIndex(
            [item for item in normalised if len(item[1]) >= min_item_chars], error_rate
        )
        return with_text_results(
            df,
            "leaks array<struct<item_id long, distance int>>",
            lambda texts: (
                pa.array(index.search(_normalise_texts(texts)), pa.list_(_MATCH_TYPE)),
            ),
        )

    keyed_docs = docs.select(
        _document_key().alias("document"), row_struct.alias("row"), "text"
    )
    results = search_block(keyed_docs, 0)
    leaks = F.col("leaks")
    if num_blocks > 1:
        additional_leaks = (
            reduce(
                DataFrame.union,
                (
                    search_block(keyed_docs, block_id)
                    for block_id in range(1, num_blocks)
                ),
            )
            .select("document", F.explode("leaks").alias("leak"))
            .groupBy("document")
            .agg(F.collect_set("leak").alias("further"))
        )
        # Materialise the matches so Spark knows their size and only shuffles the texts if needed.
        results = results.drop("text").join(
            stored(additional_leaks, "leaks"), "document", "left"
        )
        leaks = F.concat(leaks, F.coalesce("further", F.array()))
    return results.select("row", F.sort_array(F.array_distinct(leaks)).alias("leaks"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Add ``contaminated`` and ``leaks``, the ``item_id`` and edit ``distance`` of each match.

    Texts are lowercased, and each run of ASCII whitespace and punctuation is collapsed to one
    space. An item matches if its edit distance to some substring of the document is at most
    ``error_rate`` times its length. Null items are skipped, as are items shorter than
    ``min_item_chars``, which would match by chance. ``block_chars`` limits how much of the
    benchmark a task holds in memory.

    Null and empty documents are never contaminated, and long ones are not truncated. Duplicate
    items count once, and an item without an id is reported with a null id. Duplicate documents,
    and those with a null or shared id, are each checked on their own text. An empty input returns
    no rows, and an empty benchmark produces no leaks. Other columns are passed through unless an
    output column has the same name.
    """
    passthrough = F.struct(*columns_except(docs, "contaminated", "leaks"))
    results = _with_leaks(docs, passthrough, benchmark, **settings)
    return results.select("row.*", (F.size("leaks") > 0).alias("contaminated"), "leaks")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated, preserving all input columns."""
    results = _with_leaks(docs, F.struct(*columns_except(docs)), benchmark, **settings)
    return results.where(F.size("leaks") == 0).select("row.*")
