"""Count greedy WordPiece tokens in linear time, without materialising the tokens.

The vocabulary is stored as a trie with the failure links of Song et al., "Fast WordPiece
Tokenization" (2021). Their automaton stores the tokens popped on each failure transition; this one
stores only the count.
"""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flightpulse.llm.arrays import from_binary
from flightpulse.llm.frames import BATCH_BYTES, with_text_results
from flightpulse.llm.sentence_pieces import (
    WORD_BOUNDARY_MARKER,
    load_model,
    get_normal_pieces,
)
from flightpulse.llm.words import (
    PUNCTUATION,
    WHITE_SPACE,
    dictionary_encode_words,
    find_words,
)

CONTINUATION_PREFIX = "##"

# Bounds the automaton, which is shipped to every task and has at most one state per vocabulary byte.
MAX_VOCABULARY_BYTES = 4 * 2**20

_WORD_ROOT = 0
_CONTINUATION_ROOT = 1
_NOWHERE = -1


class LongestMatchAutomaton:
    """A byte trie of a WordPiece vocabulary, with failure links and popped-token counts."""

    def __init__(self, vocabulary: Iterable[str]):
        self.children: list[dict[int, int]] = [{}, {}]
        terminal_states = {self._insert(token) for token in vocabulary if token}
        self.failure = [_NOWHERE] * len(self.children)
        self.popped = [0] * len(self.children)
        queue = deque([_WORD_ROOT, _CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, state in self.children[parent].items():
                queue.append(state)
                failure_link = (
                    (_CONTINUATION_ROOT, 1)
                    if state in terminal_states
                    else self._link(parent, byte)
                )
                self.failure[state], self.popped[state] = failure_link

    def _insert(self, token: str) -> int:
        is_continuation = (
            token.startswith(CONTINUATION_PREFIX) and token != CONTINUATION_PREFIX
        )
        state = _CONTINUATION_ROOT if is_continuation else _WORD_ROOT
        for byte in (
            token.removeprefix(CONTINUATION_PREFIX) if is_continuation else token
        ).encode():
            if byte not in self.children[state]:
                self.children[state][byte] = len(self.children)
                self.children.append({})
            state = self.children[state][byte]
        return state

    def _link(self, parent: int, byte: int) -> tuple[int, int]:
        """Return the failure state and popped-token count for the ``byte`` child of ``parent``."""
        state = self.failure[parent]
        popped = self.popped[parent]
        while state != _NOWHERE and byte not in self.children[state]:
            state, popped = self.failure[state], popped + self.popped[state]
        return (
            (_NOWHERE, 0) if state == _NOWHERE else (self.children[state][byte], popped)
        )

    def count(self, word: bytes) -> int:
        """Return a word's longest-match-first token count, or 0 if it cannot be tokenized."""
        children = self.children
        failure = self.failure
        popped = self.popped
        state, token_count = _WORD_ROOT, 0
        for byte in word:
            while (next_state := children[state].get(byte)) is None:
                token_count += popped[state]
                if (state := failure[state]) == _NOWHERE:
                    return 0
            state = next_state
        while state != _CONTINUATION_ROOT:
            token_count += popped[state]
            if (state := failure[state]) == _NOWHERE:
                return 0
        return token_count


def load_wordpiece_vocabulary(model_path: str) -> list[str]:
    """Load a SentencePiece model's vocabulary and convert it to WordPiece notation."""
    return [
        (
            piece.removeprefix(WORD_BOUNDARY_MARKER)
            if piece.startswith(WORD_BOUNDARY_MARKER)
            else CONTINUATION_PREFIX + piece
        )
        for piece in get_normal_pieces(load_model(model_path))
        if piece.strip(WORD_BOUNDARY_MARKER)
    ]


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for greedy WordPiece tokenization.

    Continuation tokens in ``vocabulary`` are prefixed with ``##``. Words are split on ASCII
    whitespace, each ASCII punctuation mark counts as a word, and case is preserved. A word that
    cannot be tokenized counts as one unknown token. There is no limit on word or text length. Null
    and empty texts get zero counts.

    Duplicate rows are counted independently, and empty input returns no rows. Other columns,
    including nulls, pass through unchanged unless an output column has the same name.
    """
    vocabulary = list(vocabulary)
    if sum(len(token.encode()) for token in vocabulary) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"the vocabulary has more than {MAX_VOCABULARY_BYTES} bytes")
    automaton = LongestMatchAutomaton(vocabulary)

    def count_batch(batch: pa.Array) -> tuple:
        texts = from_binary(batch)
        unique_words, word_indices = dictionary_encode_words(
            texts, find_words(texts, WHITE_SPACE, PUNCTUATION)
        )
        word_bytes = unique_words.to_numpy(zero_copy_only=False)
        token_counts = np.fromiter(
            map(automaton.count, word_bytes), np.int64, len(word_bytes)
        )
        is_unknown = (token_counts == 0).astype(np.int64)
        return (
            word_indices.lengths,
            word_indices.sums_of(token_counts + is_unknown),
            word_indices.sums_of(is_unknown),
        )

    result_schema = "n_words long, n_tokens long, n_unknown long"
    # Each distinct word is tokenized once per batch, so larger batches are more efficient.
    return with_text_results(
        docs, result_schema, count_batch, batch_bytes=8 * BATCH_BYTES
    )
