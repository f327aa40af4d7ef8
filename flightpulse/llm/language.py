"""Language identification using Ziv-Merhav cross-parsing (1993).

Each text is greedily parsed into the longest phrases found in a language's reference text, using a
suffix automaton that takes one transition per byte. The phrase count, weighted by the cost of
encoding a phrase for a reference of that length, estimates the cross-entropy. The language with the
lowest cross-entropy is predicted.
"""

from collections import defaultdict
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightpulse.llm.arrays import Ragged, lengths_to_offsets
from flightpulse.llm.frames import sanitised_text, with_text_results
from flightpulse.llm.words import DIGITS, PUNCTUATION, WHITE_SPACE, normalise_texts

UNDETERMINED = "und"

# Total number of labelled characters to sample for training, across all languages.
SAMPLE_CHARS = 2**18
EXCERPT_CHARS = 128

# Chunk size for vectorised parsing. Each chunk starts a new phrase.
CHUNK_BYTES = 512

_SEPARATORS = WHITE_SPACE + PUNCTUATION + DIGITS
_LETTER_PATTERN = r"\p{L}"

# A phrase is encoded as an offset into the reference plus one literal byte. Without the literal
# cost, very short references would be favoured because their offsets need fewer bits.
_LITERAL_BITS = 8

# Pads the last chunk of a text. This byte never occurs in valid UTF-8.
_PADDING = 0xFF


class SuffixAutomaton:
    """Automaton that recognises all substrings of a reference text."""

    def __init__(self, reference: bytes):
        transitions = _build_transitions(reference)
        alphabet = [_PADDING, *transitions[0]]
        self._shape = len(transitions), len(alphabet) + 1
        self._columns = np.full(256, len(alphabet), np.uint8)
        self._columns[alphabet] = np.arange(len(alphabet))
        edges = [
            (state, *edge)
            for state, out in enumerate(transitions)
            for edge in out.items()
        ]
        self._edges = np.array(edges, np.int32)

    @cached_property
    def _steps(self) -> np.ndarray:
        """Flattened transition table, indexed by state and byte.

        Each entry is twice the row offset of the next state, plus 1 if a new phrase starts. The
        table is built lazily in each task, so only the much smaller edge list is serialised.
        """
        state, byte, target = self._edges.T
        column = self._columns[byte]
        entry = target * self._shape[1] * 2
        restart_row = np.ones(self._shape[1], np.int32)
        restart_row[column[state == 0]] += entry[state == 0]
        table = np.tile(restart_row, (self._shape[0], 1))
        table[state, column] = entry + (state == 0)
        table[:, self._columns[_PADDING]] = 0
        return table.ravel()

    def count_phrases(self, chunks: np.ndarray) -> np.ndarray:
        """Count the phrases in each column. A byte not in the reference counts as one phrase."""
        table = self._steps
        entry, phrase_counts = np.zeros((2, chunks.shape[1]), np.int32)
        columns = np.frombuffer(
            chunks.tobytes().translate(self._columns.tobytes()), np.uint8
        )
        for column in columns.reshape(chunks.shape):
            entry = table.take((entry >> 1) + column)
            phrase_counts += entry & 1
        return phrase_counts


def _build_transitions(reference: bytes) -> list[dict[int, int]]:
    """Build transitions with the online algorithm of Blumer et al. (1985). State 0 is the root."""
    edges = [{}]
    suffix_link = [-1]
    max_length = [0]
    last = 0
    for byte in reference:
        state, last = last, len(edges)
        edges.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = edges[state][byte]
        if max_length[target] == max_length[state] + 1:
            suffix_link[last] = target
            continue
        clone = len(edges)
        edges.append(dict(edges[target]))
        suffix_link.append(suffix_link[target])
        max_length.append(max_length[state] + 1)
        suffix_link[target] = suffix_link[last] = clone
        while state >= 0 and edges[state][byte] == target:
            edges[state][byte] = clone
            state = suffix_link[state]
    return edges


def build_reference_texts(
    labelled_df: DataFrame, sample_chars: int = SAMPLE_CHARS
) -> dict[str, bytes]:
    """Build a reference text for each ``lang`` from excerpts of the labelled ``text``.

    ``sample_chars`` is split evenly across languages, which bounds the data collected to the driver
    and sent to tasks. Sampling is hash-based, so it is deterministic and duplicates count once.
    Rows with a null language or no letters are not sampled.
    """
    valid_df = labelled_df.select("lang", sanitised_text().alias("text")).where(
        F.col("lang").isNotNull()
    )
    num_languages = valid_df.select("lang").distinct().count()
    num_buckets = sample_chars // EXCERPT_CHARS // max(num_languages, 1)
    if num_buckets == 0:
        raise ValueError(
            f"{sample_chars} characters are too few for {num_languages} languages"
        )

    text_hash = F.xxhash64("text")
    first_letter = F.regexp_instr("text", F.lit(_LETTER_PATTERN))
    num_offsets = F.greatest(F.length("text") - first_letter - EXCERPT_CHARS, F.lit(1))
    excerpt = F.substring(
        "text", first_letter + F.pmod(F.hash(text_hash), num_offsets), EXCERPT_CHARS
    )
    sampled_df = (
        valid_df.where(F.col("text").rlike(_LETTER_PATTERN))
        .select("lang", text_hash.alias("draw"), excerpt.alias("excerpt"))
        .groupBy("lang", F.pmod("draw", num_buckets))
        .agg(F.min_by("excerpt", "draw").alias("excerpt"))
    )
    excerpts = defaultdict(list)
    for lang, text in sorted(sampled_df.select("lang", "excerpt").collect()):
        excerpts[lang].append(text)
    return {
        lang: normalise_texts(pa.array([" ".join(texts)]), _SEPARATORS).values.tobytes()
        for lang, texts in excerpts.items()
    }


def _split_into_chunks(texts: Ragged) -> tuple[np.ndarray, Ragged]:
    """Return a matrix with one padded chunk per column, and the column indices of each text."""
    offsets = lengths_to_offsets(-(-texts.lengths // CHUNK_BYTES))
    padded = np.full(offsets[-1] * CHUNK_BYTES, _PADDING, np.uint8)
    for start, text in zip(offsets * CHUNK_BYTES, texts.rows()):
        padded[start : start + len(text)] = text
    return padded.reshape(-1, CHUNK_BYTES).T.copy(), Ragged(
        np.arange(offsets[-1]), offsets
    )


def identify_language(docs: DataFrame, references: dict[str, bytes]) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and the ``cross_entropy`` in bits per byte.

    Case, ASCII digits and ASCII punctuation are ignored. The score is the predicted language's
    share of the total weight, where each normalised phrase halves a language's weight. Ties are
    broken by language sort order. Texts that are null or have no letters get ``und``, a score of 0
    and a null cross-entropy, as do all texts when there are no references.

    Long texts are not truncated. Duplicate rows are scored independently, and empty input returns
    no rows. Other columns, including null values, are passed through unless an output column has
    the same name.
    """
    languages = sorted(lang for lang, reference in references.items() if reference)
    automata = [SuffixAutomaton(references[lang]) for lang in languages]
    phrase_bits = np.log2([len(references[lang]) for lang in languages]) + _LITERAL_BITS

    def predict_batch(batch: pa.Array) -> tuple:
        if not languages:
            undetermined = pa.repeat(UNDETERMINED, len(batch))
            return (
                undetermined,
                np.zeros(len(batch)),
                pa.nulls(len(batch), pa.float64()),
            )
        texts = normalise_texts(batch, _SEPARATORS)
        chunks, chunk_indices = _split_into_chunks(texts)
        phrase_counts = [
            chunk_indices.sums_of(automaton.count_phrases(chunks))
            for automaton in automata
        ]
        bits = np.column_stack(phrase_counts) * phrase_bits
        min_bits = bits.min(axis=1)
        weights = np.exp2((min_bits[:, None] - bits) / phrase_bits.mean())
        has_letter = pc.match_substring_regex(batch, _LETTER_PATTERN).fill_null(False)
        return (
            pc.if_else(
                has_letter, pa.array(languages).take(bits.argmin(axis=1)), UNDETERMINED
            ),
            pc.if_else(has_letter, 1 / weights.sum(axis=1), 0.0),
            pc.if_else(has_letter, min_bits / np.maximum(texts.lengths, 1), None),
        )

    result_schema = "lang_pred string, score double, cross_entropy double"
    return with_text_results(docs, result_schema, predict_batch)
