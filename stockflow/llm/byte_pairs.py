"""Byte-level byte-pair encoding and decoding, with the results of the tiktoken library.

A text is cut into pieces by a split pattern, and each distinct piece of a
batch is encoded once. Pieces of similar length form the rows of a padded
matrix; each round, every row merges its leftmost pair of least rank, until no
pair of a row is in the vocabulary.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How texts are cut before merging: contractions, letters, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Greatest piece lengths of the matrices; longer pieces are merged one by one through a heap.
WIDTHS = (4, 8, 16, 32, 64, 128, 256)
#: Characters cut into pieces at once.
STRETCH = 1 << 20
#: Memory for encoded pieces in a worker, in bytes, and what a piece takes besides its letters and tokens.
REMEMBERED, ENTRY = 48 << 20, 200

_NONE = np.int32(2**31 - 1)


class PairTable:
    """A hash table from pairs of token ids to the id, and so the rank, of the merged token."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        keys, first = np.unique(self._key(left, right), return_index=True)
        values = merged[first].astype(np.int32)
        self.mask = (1 << max(4, int(4 * len(keys)).bit_length())) - 1
        self.keys = np.full(self.mask + 1, -1, dtype=np.int64)
        self.values = np.full(self.mask + 1, _NONE, dtype=np.int32)
        slots = self._slot(keys)
        while len(keys):
            free = self.keys[slots] == -1
            _, winners = np.unique(np.where(free, slots, -1), return_index=True)
            winners = winners[free[winners]]
            self.keys[slots[winners]], self.values[slots[winners]] = keys[winners], values[winners]
            rest = np.ones(len(keys), dtype=bool)
            rest[winners] = False
            keys, values, slots = keys[rest], values[rest], (slots[rest] + 1) & self.mask

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 32) | right.astype(np.int64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        spread = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> np.uint64(32)).astype(np.int64) & self.mask

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; the greatest integer for pairs that don't merge."""
        keys = self._key(left, right)
        out = np.full(len(keys), _NONE, dtype=np.int32)
        open_rows, slots = np.arange(len(keys)), self._slot(keys)
        while len(open_rows):
            there = self.keys[slots]
            hit = there == keys[open_rows]
            out[open_rows[hit]] = self.values[slots[hit]]
            on = ~hit & (there != -1)
            open_rows, slots = open_rows[on], (slots[on] + 1) & self.mask
        return out


class Vocabulary:
    """Token ranks of a byte-pair vocabulary, read from lines of base64 token and rank."""

    def __init__(self, lines: bytes):
        parts = [line.split() for line in lines.splitlines() if line.strip()]
        self.rank_of = {base64.b64decode(token): int(rank) for token, rank in parts}
        self.token_of = {rank: token for token, rank in self.rank_of.items()}
        of = self.rank_of.get
        pairs = [
            (of(token[:i]), of(token[i:]), rank)
            for token, rank in self.rank_of.items()
            for i in range(1, len(token))
            if token[:i] in self.rank_of and token[i:] in self.rank_of
        ]
        self.pairs = PairTable(*np.array(pairs, dtype=np.int64).reshape(-1, 3).T)
        self.bytes_to_ids = np.array([of(bytes([b]), -1) for b in range(256)], dtype=np.int32)
        self.split = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, tuple[int, ...]] = {}
        self.known_bytes = 0

    def _merge_matrix(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Encode pieces of similar length together."""
        sizes = np.array([len(p) for p in pieces])
        width = int(sizes.max())
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), dtype=np.uint8).reshape(-1, width)
        columns = np.arange(width)
        ids = np.where(columns < sizes[:, None], self.bytes_to_ids[data], -1)
        ids = np.pad(ids, ((0, 0), (0, 1)), constant_values=-1)
        ranks = self.pairs.ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), width)
        done: list[tuple[int, ...]] = [()] * len(pieces)
        active = np.arange(len(pieces))
        while len(active):
            at = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(at)), at]
            ended = merged == _NONE
            for row in np.flatnonzero(ended):
                done[active[row]] = tuple(ids[row][ids[row] >= 0].tolist())
            go = ~ended
            active, ids, ranks, at, merged = active[go], ids[go], ranks[go], at[go], merged[go]
            if not len(active):
                break
            # Close the gap that the right half of each merged pair leaves.
            later = columns[None, :] > at[:, None]
            ids[:, :-1] = np.where(later, ids[:, 1:], ids[:, :-1])
            ranks[:, :-1] = np.where(later[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = _NONE
            rows = np.arange(len(at))
            ids[rows, at] = merged
            ranks[rows, at] = self.pairs.ranks(merged, ids[rows, at + 1])
            left = at > 0
            ranks[rows[left], at[left] - 1] = self.pairs.ranks(ids[rows[left], at[left] - 1], merged[left])
        return done

    def _merge_long(self, piece: bytes) -> tuple[int, ...]:
        """Encode one long piece: the same merges in the same order, found through a heap."""
        ids = self.bytes_to_ids[np.frombuffer(piece, dtype=np.uint8)]
        ranks = self.pairs.ranks(ids[:-1], ids[1:])
        heap = [(int(ranks[i]), int(i)) for i in np.flatnonzero(ranks != _NONE)]
        heapq.heapify(heap)
        ids, rank_at = ids.tolist(), ranks.tolist() + [int(_NONE)]
        before, after = list(range(-1, len(ids) - 1)), list(range(1, len(ids) + 1))
        merge = self.token_of

        def renew(i: int) -> None:
            j = after[i]
            rank = int(_NONE) if j == len(ids) else self.rank_of.get(merge[ids[i]] + merge[ids[j]], int(_NONE))
            rank_at[i] = rank
            if rank != _NONE:
                heapq.heappush(heap, (rank, i))

        while heap:
            rank, i = heapq.heappop(heap)
            if ids[i] < 0 or rank_at[i] != rank:
                continue
            gone = after[i]
            ids[i], ids[gone], rank_at[gone] = rank, -1, int(_NONE)
            after[i] = after[gone]
            if after[gone] < len(ids):
                before[after[gone]] = i
            renew(i)
            if before[i] >= 0:
                renew(before[i])
        return tuple(i for i in ids if i >= 0)

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces not seen before."""
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            data = piece.encode("utf-8", "surrogatepass")
            rank = self.rank_of.get(data)
            if rank is not None:
                self.known[piece] = (rank,)
            elif len(data) > WIDTHS[-1]:
                self.known[piece] = self._merge_long(data)
            else:
                by_width.setdefault(next(w for w in WIDTHS if len(data) <= w), []).append((piece, data))
        for group in by_width.values():
            for begin in range(0, len(group), 4096):
                part = group[begin : begin + 4096]
                self.known.update(zip((p for p, _ in part), self._merge_matrix([d for _, d in part])))

    def _stretches(self, text: str) -> Iterator[str]:
        """Cut a text where white space follows something else: a piece always ends there."""
        begin = 0
        while len(text) - begin > STRETCH:
            gap = regex.compile(r"(?<=\S)\s").search(text, begin + STRETCH)
            if not gap:
                break
            yield text[begin : gap.start()]
            begin = gap.start()
        yield text[begin:]

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The token ids of each text."""
        out: list[list[np.ndarray]] = []
        cut: list[tuple[int, list[str]]] = []
        size = 0

        def finish() -> None:
            pieces = set(chain.from_iterable(p for _, p in cut))
            if self.known_bytes > REMEMBERED:
                self.known.clear()
                self.known_bytes = 0
            new = pieces.difference(self.known)
            self._learn(new)
            self.known_bytes += sum(ENTRY + len(piece) + 36 * len(self.known[piece]) for piece in new)
            for row, own in cut:
                out[row].append(np.fromiter(chain.from_iterable(map(self.known.__getitem__, own)), dtype=np.int32))
            cut.clear()

        for row, text in enumerate(texts):
            out.append([])
            for stretch in self._stretches(text or ""):
                cut.append((row, self.split.findall(stretch)))
                size += len(stretch)
                if size >= STRETCH:
                    finish()
                    size = 0
        finish()
        return [np.concatenate(parts) for parts in out]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.token_of.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def vocabulary(lines: bytes) -> Vocabulary:
    """The vocabulary of a rank file's content, built once per worker."""
    return Vocabulary(lines)


def encode_texts(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``token_ids``) for every row; ``ranks`` is the content of a rank file.

    Special tokens in a text are ordinary text. Null and empty texts have no tokens.
    """

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = vocabulary(ranks)
        for frame in frames:
            for begin in range(0, len(frame), 500):
                part = frame.iloc[begin : begin + 500]
                yield pd.DataFrame({key: part[key], "token_ids": words.encode(part["_text"])})

    rows = docs.select(key, F.col(text).alias("_text"))
    return rows.mapInPandas(encode, f"`{key}` {docs.schema[key].dataType.simpleString()}, token_ids array<int>")


def token_digests(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every row and decode it again: ``key``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    The first digest is of the ids as unsigned 32-bit integers, the least
    significant byte first, the second of the decoded bytes. Tokens don't leave the
    task. Null and empty texts have no tokens, rows that repeat a key are encoded one
    by one, and an empty table gives an empty one.
    """

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = vocabulary(ranks)
        for frame in frames:
            for begin in range(0, len(frame), 500):
                part = frame.iloc[begin : begin + 500]
                tokens = words.encode(part["_text"])
                yield pd.DataFrame({
                    key: part[key], "n_tokens": [len(ids) for ids in tokens],
                    "ids_sha256": [sha256(ids.astype("<u4").tobytes()).hexdigest() for ids in tokens],
                    "decoded_sha256": [sha256(words.decode(ids)).hexdigest() for ids in tokens],
                })

    rows = docs.select(key, F.col(text).alias("_text"))
    return rows.mapInPandas(digest, f"`{key}` {docs.schema[key].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def decode_tokens(tokens: DataFrame, ranks: bytes, ids: str = "token_ids") -> DataFrame:
    """``tokens`` with ``decoded``, the bytes its token ids stand for; null ids give null."""

    @F.pandas_udf("binary")
    def decode(series: pd.Series) -> pd.Series:
        words = vocabulary(ranks)
        return series.map(words.decode, na_action="ignore")

    return tokens.withColumn("decoded", decode(ids))
