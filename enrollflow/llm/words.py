"""Vectorised word and shingle hashes of texts, for use inside Arrow batches.

Words are the runs of characters other than ASCII white space, with A-Z lower-cased.
Hashes are 64 bits wide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
POSITION_BASE = 0x9E3779B97F4A7C15
SHINGLE_CODES = np.random.default_rng(12).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_powers = np.ones(1, np.uint64)


def powers(n: int) -> np.ndarray:
    """The first ``n`` or more powers of the position base, kept for the next call."""
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 256), POSITION_BASE, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Whole texts as bytes (null: empty) in runs of about ``size`` bytes, with the first one's row."""
    values = texts.cast(pa.large_binary())
    first, held, block = 0, 0, []
    for i, value in enumerate(values):
        text = value.as_py() or b""
        block.append(text)
        held += len(text)
        if held >= size:
            yield first, block
            first, held, block = i + 1, 0, []
    if block:
        yield first, block


def word_hashes(block: list[bytes], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and where each text's words begin (with the end)."""
    data = np.frombuffer(b" ".join([*block, b""]), np.uint8)
    if lower:
        data = LOWER[data]
    inside = ~SPACE[data]
    edge = np.diff(inside.view(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    text_ends = np.cumsum([len(t) + 1 for t in block])
    bounds = np.concatenate([[0], np.searchsorted(starts, text_ends)])
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    return run_hashes(data[inside], ends - starts), bounds


def run_hashes(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hashes of words whose bytes stand one after the other in ``letters``."""
    offsets = np.cumsum(lengths) - lengths
    places = np.arange(len(letters)) - np.repeat(offsets, lengths)
    codes = BYTE_CODES[letters] * powers(int(lengths.max()))[places]
    return mixed(np.add.reduceat(codes, offsets) + lengths.astype(np.uint64))


def shingle_sets(block: list[bytes], width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words.

    A text of fewer words has its whole sequence as the only one; without words the set is empty.
    """
    words, bounds = word_hashes(block)
    n = max(0, len(words) - width + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(width):
        runs += words[k : k + n] * SHINGLE_CODES[k]
    runs = mixed(runs)
    for lo, hi in zip(bounds, bounds[1:]):
        if hi - lo >= width:
            yield np.unique(runs[lo : hi - width + 1])
        elif hi > lo:
            few = words[lo:hi] * SHINGLE_CODES[: hi - lo]
            yield mixed(np.array([few.sum() + np.uint64(hi - lo)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
