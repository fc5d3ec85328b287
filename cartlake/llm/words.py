"""Words of UTF-8 texts as hashes, with bounded memory for very long texts."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import xxhash

_SPACE = re.compile(rb"[ \t-\r]")
_SLICE = 1 << 22


def text_slices(text: bytes) -> Iterator[bytes]:
    """The text in slices of a few MB, cut only at ASCII white space."""
    at = 0
    while at < len(text):
        gap = _SPACE.search(text, at + _SLICE)
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), np.uint64)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word of a text, where ASCII white space separates words."""
    return np.concatenate([np.empty(0, np.uint64), *(hash_words(part.split()) for part in text_slices(text))])


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of pairs, in order, from the hashes of their members."""
    both = (left * np.uint64(0xC2B2AE3D27D4EB4F) + right) * np.uint64(0x9E3779B97F4A7C15)
    return both ^ (both >> np.uint64(29))
