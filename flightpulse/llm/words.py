"""Tokenise batches of UTF-8 texts without allocating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flightpulse.llm.arrays import Ragged, from_binary

SPACE = ord(" ")
WHITE_SPACE = string.whitespace.encode()
PUNCTUATION = string.punctuation.encode()
DIGITS = string.digits.encode()


class WordSpans(NamedTuple):
    """Byte ranges of the words in a batch; ``offsets`` groups the words by text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def byte_membership_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    table = bytes(byte in members for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def find_words(
    texts: Ragged, separators: bytes, single_byte_tokens: bytes = b""
) -> WordSpans:
    """Return the spans between separators. Each byte in ``single_byte_tokens`` is its own word."""
    in_word = ~byte_membership_mask(texts.values, separators)
    joinable = (
        in_word & ~byte_membership_mask(texts.values, single_byte_tokens)
        if single_byte_tokens
        else in_word
    )
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = joinable[1:] & joinable[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return WordSpans(starts, ends, np.searchsorted(starts, texts.offsets))


def dictionary_encode_words(texts: Ragged, spans: WordSpans) -> tuple[pa.Array, Ragged]:
    """Return the batch's vocabulary as bytes, and each text as a row of indices into it."""
    bounds = np.append(0, np.column_stack([spans.starts, spans.ends]))
    gaps_and_words = Ragged(texts.values, bounds).as_binary()
    encoded = gaps_and_words.take(
        np.arange(1, len(gaps_and_words), 2)
    ).dictionary_encode()
    return encoded.dictionary, Ragged(encoded.indices.to_numpy(), spans.offsets)


def lowercase_texts(texts: pa.Array) -> Ragged:
    return from_binary(pc.utf8_lower(texts))


def normalise_texts(texts: pa.Array, separators: bytes) -> Ragged:
    """Lowercase each text, collapse runs of separators to a single space and trim the ends."""
    lowercased = lowercase_texts(texts)
    table = bytes.maketrans(separators, b" " * len(separators))
    data = np.frombuffer(lowercased.values.tobytes().translate(table), np.uint8)
    keep_mask = data != SPACE
    keep_mask[1:] |= data[:-1] != SPACE
    collapsed = Ragged(data, lowercased.offsets).where(keep_mask).as_binary()
    return from_binary(pc.ascii_trim(collapsed.view(pa.large_string()), " "))
