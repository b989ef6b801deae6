"""Words of whole Arrow text columns, located and hashed with numpy.

Word boundaries are ASCII bytes in every splitting rule here, so UTF-8 text can
be cut byte by byte. A word's hash is a polynomial over its bytes, taken from
running sums, which costs a few array operations per column instead of a Python
step per word.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)

#: Space, tab, line feed, vertical tab, form feed and carriage return end a word.
BLANKS = frozenset([0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but digits and lower-case letters (after folding) ends a word.
PUNCTUATION = frozenset([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    factors = np.full((2, length), 1, np.uint64)
    factors[0, 1:], factors[1, 1:] = np.uint64(BASE), np.uint64(INVERSE)
    return np.multiply.accumulate(factors[0]), np.multiply.accumulate(factors[1])


@lru_cache(maxsize=4)
def _tables(separators: frozenset[int], fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    folded = np.arange(256)
    if fold_case:
        folded[ord("A") : ord("Z") + 1] += 32
    in_word = ~np.isin(folded, list(separators))
    return in_word, mix(folded.astype(np.uint64) + np.uint64(1))


@dataclass
class Words:
    """Words of consecutive texts: text ``t`` owns ``hashes[first[t]:first[t + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def split_words(texts: pa.Array, separators: frozenset[int] = BLANKS, fold_case: bool = False,
                most_bytes: int | None = None) -> Words:
    """Locate and hash the words of every text; a null text has none.

    With ``most_bytes``, a word's hash covers its first bytes only.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    in_word, values = _tables(separators, fold_case)
    inside = in_word[data]
    follows = np.zeros(len(data) + 1, bool)
    follows[1:] = inside
    follows[offsets] = False
    starts = np.flatnonzero(inside & ~follows[:-1])
    continues = np.zeros(len(data) + 1, bool)
    continues[:-1] = inside
    continues[offsets] = False
    ends = np.flatnonzero(inside & ~continues[1:]) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        until = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK_BYTES, "right")))
        low, high = starts[at], ends[until - 1]
        up, down = _powers(max(BLOCK_BYTES, 1 << int(high - low - 1).bit_length()))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * up[: high - low], out=sums[1:])
        begin, end = starts[at:until] - low, ends[at:until] - low
        if most_bytes:
            end = np.minimum(end, begin + most_bytes)
        hashes[at:until] = mix((sums[end] - sums[begin]) * down[begin])
        at = until
    return Words(hashes, np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash of every ``width`` consecutive words, by position of the first one."""
    count = max(0, len(hashes) - width + 1)
    total = np.full(count, np.uint64(seed), np.uint64)
    for k in range(width):
        total = (total * np.uint64(BASE)) + hashes[k : k + count]
    return mix(total)


def text_slices(texts: pa.Array, most_bytes: int = 8 * BLOCK_BYTES):
    """Yield (first, last) row ranges of about ``most_bytes`` of text, to bound memory."""
    sizes = np.cumsum(np.asarray(pc.binary_length(texts.fill_null("")), np.int64))
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        until = max(at + 1, int(np.searchsorted(sizes, before + most_bytes, "right")))
        yield at, until
        at = until
