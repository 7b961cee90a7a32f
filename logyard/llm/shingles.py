"""Hashes of word n-grams, computed for whole texts at once with numpy.

A text's bytes get one polynomial prefix sum modulo 2**64; the hash of any run
of words is then a difference of two sums, so the cost does not depend on the
run's length. Two different runs share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

import numpy as np

#: Words hashed together; a longer text is taken in overlapping blocks.
BLOCK_WORDS = 100_000
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2 ** 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (one to one)."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < size:
        size = max(size, 1 << 16)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def run_hashes(words: list[bytes], width: int) -> np.ndarray:
    """One 64-bit hash per run of ``width`` consecutive words, in text order.
    Fewer words than that make a single run; no words make none. Words hold no
    white space."""
    if not words:
        return np.empty(0, np.uint64)
    if len(words) > BLOCK_WORDS + width:
        return np.concatenate([run_hashes(words[i:i + BLOCK_WORDS + width - 1], width)
                               for i in range(0, len(words) - width + 1, BLOCK_WORDS)])
    raw = np.frombuffer(b" ".join(words), np.uint8)
    up, down = _power_tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * up[:len(raw)], out=sums[1:])
    gaps = np.flatnonzero(raw == 32)
    runs = max(1, len(words) - width + 1)
    starts = np.concatenate(([0], gaps + 1))[:runs]
    ends = np.concatenate((gaps, [len(raw)]))[-runs:]
    return mixed((sums[ends] - sums[starts]) * down[starts])


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """The sorted distinct run hashes of a text's words, which are separated by
    ASCII white space and compared with A-Z lower-cased; null has none."""
    return np.unique(run_hashes(text.lower().split(), width)) if text else np.empty(0, np.uint64)
