"""Hashes of the words and word sequences of many texts at once, as numpy arrays.

Inside a task, the texts of a batch lie in one byte buffer, and array
operations hash all their words without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

_RANDOM = np.random.default_rng(20_240_229)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE_VALUES = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 2**64)

#: Bytes handled at once; a longer word is handled whole.
PIECE = 1 << 18

#: Texts whose words are hashed at once where only one set is needed at a time.
TEXTS = 100

#: Lower-cases A-Z and turns ASCII white space (tab to carriage return, and blank) into blanks.
WORD_BYTES = bytes(32 if c in b"\t\n\x0b\x0c\r " else c + 32 if 65 <= c <= 90 else c for c in range(256))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


_UP, _DOWN = _powers(_BASE, 2 * PIECE), _powers(_BASE_INVERSE, 2 * PIECE)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _piece_hashes(piece: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and starts of the words of a buffer whose words are parted by blanks."""
    data = np.frombuffer(piece, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], data != 32, [False]])))
    starts, ends = edges[::2], edges[1::2]
    up, down = (_UP, _DOWN) if len(data) <= len(_UP) else (_powers(_BASE, len(data)), _powers(_BASE_INVERSE, len(data)))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_BYTE_VALUES[data] * up[: len(data)])])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts


def hash_words(texts: Sequence[str | None], table: bytes = WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in order, and where each text's words begin (one entry more than texts).

    ``table`` maps each byte of the UTF-8 text, separators to a blank.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass").translate(table) for t in texts]
    bounds = np.cumsum([0, *(len(t) + 1 for t in encoded)])
    buffer = b" ".join(encoded)
    hashes, starts, at = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)], 0
    while at < len(buffer):
        end = len(buffer) if at + PIECE >= len(buffer) else buffer.find(b" ", at + PIECE)
        end = len(buffer) if end < 0 else end
        found, places = _piece_hashes(buffer[at:end])
        hashes.append(found)
        starts.append(places + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def shingle_sets(texts: Sequence[str | None], width: int) -> Iterator[np.ndarray]:
    """Each text's sorted set of hashed ``width``-word sequences.

    A text of fewer words gives its whole sequence as one; a text without words gives none.
    """
    texts = list(texts)
    for first in range(0, len(texts), TEXTS):
        words, bounds = hash_words(texts[first : first + TEXTS])
        for begin, end in zip(bounds, bounds[1:]):
            own = words[begin:end]
            n = min(width, len(own))
            if not n:
                yield own
                continue
            total = np.full(len(own) - n + 1, n, dtype=np.uint64)
            for i in range(n):
                total += own[i : len(own) - n + 1 + i] * _PLACE_VALUES[i]
            yield np.unique(mix(total))


def batches(sets: Iterable[np.ndarray], elements: int) -> Iterator[list[np.ndarray]]:
    """Consecutive sets grouped so that each group but the last has at least so many elements."""
    group, size = [], 0
    for one in sets:
        group.append(one)
        size += len(one)
        if size >= elements:
            yield group
            group, size = [], 0
    if group:
        yield group
