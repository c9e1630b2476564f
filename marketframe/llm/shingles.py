"""Word shingles of texts as sorted arrays of 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
WHITE = b" \t\n\v\f\r"
_rng = np.random.default_rng(20240501)
# A random number for each byte, equal for A-Z and a-z, and one for each place in a shingle.
BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
BYTE_CODES[ord("A"):ord("Z") + 1] = BYTE_CODES[ord("a"):ord("z") + 1]
PLACE_CODES = _rng.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
IS_WHITE = np.isin(np.arange(256), list(WHITE))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, and where each text starts and the last one ends."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes, none reaching over the bounds of a text."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[bounds] = True
    before, after = np.append(False, inside), np.append(inside, False)
    return np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))


def run_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, most: int | None = None) -> np.ndarray:
    """A 64-bit hash of each run of bytes, or of its first ``most`` bytes; A-Z count as a-z."""
    lengths = ends - starts
    if most is not None:
        lengths = np.minimum(lengths, most)
    if not len(starts):
        return np.empty(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    weights = mix(np.arange(1, int(lengths.max()) + 1, dtype=np.uint64)) | np.uint64(1)
    values = BYTE_CODES[raw[np.repeat(starts, lengths) + place]] * weights[place]
    return mix(np.add.reduceat(values, first))


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, ascending; of fewer words, the whole sequence is one."""
    raw, bounds = text_bytes(texts)
    starts, ends = runs(~IS_WHITE[raw], bounds)
    hashes = run_hashes(raw, starts, ends)
    joined = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        joined += hashes[k:k + len(joined)] * PLACE_CODES[k]
    joined = mix(joined)
    first = np.searchsorted(starts, bounds)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= words:
            yield np.unique(joined[a:b - words + 1])
        elif b > a:
            yield mix(np.sum(hashes[a:b] * PLACE_CODES[:b - a], keepdims=True) + np.uint64(b - a))
        else:
            yield np.empty(0, np.uint64)
