"""Texts as flat arrays of word hashes, for work inside a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_CHUNK_BYTES = 2 * 2**20
# Two to the 64th over the golden ratio: multiplying by it spreads bits upward evenly.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The words of several texts, end to end; text ``i`` has ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split at ASCII white space. A null text has no words."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = split.flatten().cast(pa.binary()).dictionary_encode()
        distinct = np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_bytes(coded.dictionary)), np.uint64
        )
        codes = coded.indices.to_numpy()
        # White space at either end of a text leaves an empty piece there.
        is_word = (pc.binary_length(coded.dictionary).to_numpy() > 0)[codes]
        offsets = split.offsets.to_numpy()
        empty_before = np.searchsorted(np.flatnonzero(~is_word), offsets)
        return cls(distinct[codes[is_word]], offsets - empty_before)

    def fits(self, length: int) -> np.ndarray:
        """For each word, whether a window of ``length`` words starting there stays in its text."""
        ends = np.repeat(self.bounds[1:], np.diff(self.bounds))
        return np.arange(length, len(ends) + length) <= ends

    def window_hashes(
        self, starts: np.ndarray, length: int, seed: int = 0
    ) -> np.ndarray:
        """A 64-bit hash of the ``length`` words from each start."""
        result = np.full(len(starts), seed, np.uint64)
        for offset in range(length):
            result += self.hashes[offset:][starts]
            result *= GOLDEN_RATIO
            result ^= result >> 32
        return result


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Each text as ``bytes``, which need not be valid UTF-8; null is empty."""
    return texts.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive whole texts, a few megabytes at a time, so that work arrays stay small."""
    piece = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // _CHUNK_BYTES
    for start, end in pairwise([*np.flatnonzero(is_run_start(piece)), len(texts)]):
        yield texts[start:end]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """For each value, whether it differs from the one before."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def sorted_set(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, which is several times slower on 64-bit hashes."""
    ordered = np.sort(values)
    return ordered[is_run_start(ordered)]
