"""Stretches of a text that repeat a word sequence over and over, found in a grammar of the text.

Re-Pair compresses the words of a text: word pairs that occur more than once
become a new symbol, most frequent first, then pairs of symbols, and so on. What
no longer repeats is joined in twos up to the whole text. Every run crosses the
middle of some symbol, so each symbol is searched once, around its middle. What is
found there holds at all places where the symbol stands, and pieces of one run
that came from different symbols are merged.

A task compresses many texts together. Their words have numbers of their own, so
no pair of words repeats across texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.word_hashes import mix

#: A run has at least so many words, and repeats its sequence at least so many times.
LEAST_WORDS, LEAST_TIMES = 6, 4
#: Words compressed together; a longer text is compressed by itself.
GROUP = 1 << 16

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: begin, middle and end of places in a text, or begin, end and period of runs.
Triple = tuple[np.ndarray, np.ndarray, np.ndarray]


def _repeated(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of non-overlapping pairs that repeat, and a number for each distinct pair.

    Where pairs overlap, the more frequent one wins; among equal pairs in a row, every other one.
    """
    pairs = symbols[:-1] << 31 | symbols[1:]
    spread = mix(pairs.view(np.uint64))
    bins = (spread >> np.uint64(44)).astype(np.int64)  # a pair alone in its bin doesn't repeat
    often = np.flatnonzero(np.bincount(bins)[bins] > 1)
    _, number, times = np.unique(pairs[often], return_inverse=True, return_counts=True)
    again = times[number] > 1
    often, number = often[again], number[again]
    weight = np.zeros(len(pairs) + 2, dtype=np.int64)  # one place more on either side
    weight[often + 1] = times[number] << 32 | (spread[often] >> np.uint64(32)).astype(np.int64)

    first = np.flatnonzero(weight[1:] != weight[:-1]) + 1  # stretches of equal weight
    heaviest = (weight[first] > weight[first - 1]) & (weight[first] > np.append(weight[first[1:]], 0))
    stretch = np.searchsorted(first, often + 1, side="right") - 1
    chosen = heaviest[stretch] & ((often + 1 - first[stretch]) % 2 == 0)
    return often[chosen], np.unique(number[chosen], return_inverse=True)[1]


def _symbols(words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[Triple, np.ndarray]]:
    """The places of each round's new symbols, and the number of the symbol at each place."""
    symbols, begins, ends = words, np.arange(len(words)), np.arange(1, len(words) + 1)
    free = int(words.max(initial=0)) + 1

    def join(at: np.ndarray, number: np.ndarray) -> Triple:
        nonlocal symbols, begins, ends, free
        places = begins[at], begins[at + 1], ends[at + 1]
        stay = np.ones(len(symbols), dtype=bool)
        stay[at + 1] = False
        symbols, ends = symbols.copy(), ends.copy()
        symbols[at], ends[at] = free + number, places[2]
        free += int(number.max(initial=0)) + 1
        symbols, begins, ends = symbols[stay], begins[stay], ends[stay]
        return places

    while len(symbols) > 1:
        at, number = _repeated(symbols)
        if not len(at):
            break
        yield join(at, number), number
    while True:  # join what is left in twos, up to one symbol a text
        first = np.searchsorted(begins, bounds[:-1])
        own = np.searchsorted(bounds, begins, side="right") - 1
        last = np.append(own[1:] != own[:-1], True)
        at = np.flatnonzero(((np.arange(len(begins)) - first[own]) % 2 == 0) & ~last)
        if not len(at):
            return
        yield join(at, np.arange(len(at))), np.arange(len(at))


class _Words:
    """Word numbers, with sums that tell whether two stretches look equal."""

    def __init__(self, words: np.ndarray):
        self.words = words
        factors = np.full(len(words) + 1, _BASE)
        factors[0] = 1
        self.powers = np.multiply.accumulate(factors)
        self.sums = np.append(np.uint64(0), np.cumsum(mix(words.view(np.uint64)) * self.powers[:-1]))

    def repeats(self, at: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Which stretches of ``period`` words from ``at`` seem to follow themselves; misses none."""
        near = np.flatnonzero(self.words[at] == self.words[at + period])
        a, p = at[near], period[near]
        middle = self.sums[a + p]
        return near[(middle - self.sums[a]) * self.powers[p] == self.sums[a + 2 * p] - middle]

    def run(self, at: int, period: int, begin: int, end: int) -> tuple[int, int]:
        """The longest stretch within begin and end, around ``at``, whose words repeat after ``period``."""
        other = np.flatnonzero(self.words[begin : end - period] != self.words[begin + period : end]) + begin
        k = np.searchsorted(other, at)
        return int(other[k - 1]) + 1 if k else begin, int(other[k] if k < len(other) else end - period) + period


def _around_middles(text: _Words, begins: np.ndarray, middles: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(place, begin, end, period) of the runs that cross the middle of each place, within it.

    A run of four periods has two of them on one side of the middle. So its
    sequence stands there twice, right after or right before the middle.
    """
    found = []
    sizes = ends - begins
    for before, room in ((False, ends - middles), (True, middles - begins)):
        reach = np.where(sizes >= LEAST_WORDS, np.minimum(room // 2, sizes // LEAST_TIMES), 0)
        place = np.repeat(np.arange(len(reach)), reach)
        period = np.arange(1, len(place) + 1) - np.repeat(np.cumsum(reach) - reach, reach)
        hits = text.repeats(middles[place] - 2 * period * before, period)
        place, period = place[hits], period[hits]
        edges = np.append(np.flatnonzero(np.diff(place, prepend=-1)), len(place))
        for low, high in zip(edges, edges[1:]):
            i, periods = int(place[low]), period[low:high]
            while len(periods):
                p = int(periods[0])
                begin, end = text.run(int(middles[i]) - 2 * p * before, p, int(begins[i]), int(ends[i]))
                if end - begin >= max(LEAST_WORDS, LEAST_TIMES * p):
                    found.append((i, begin, end, p))
                # Multiples of a period say nothing new within its run.
                inside = (middles[i] - 2 * periods >= begin) if before else (middles[i] + 2 * periods <= end)
                periods = periods[(periods > p) & ~((periods % p == 0) & inside)]
    return found


def _merge(begins: np.ndarray, ends: np.ndarray, periods: np.ndarray) -> Triple:
    """One run for all pieces of a run: they have its period and share at least one period of words."""
    order = np.lexsort((begins, periods))
    begins, ends, periods = begins[order], ends[order], periods[order]
    span = int(ends.max(initial=0)) + 1
    reached = np.maximum.accumulate(ends + periods * span) - periods * span
    new = np.ones(len(begins), dtype=bool)
    new[1:] = (periods[1:] != periods[:-1]) | (reached[:-1] - begins[1:] < periods[1:])
    first = np.flatnonzero(new)
    ends = np.maximum.reduceat(ends, first) if len(first) else ends
    order = np.lexsort((periods[first], begins[first]))
    return begins[first][order], ends[order], periods[first][order]


def find_runs(words: np.ndarray, bounds: np.ndarray) -> Triple:
    """Begin, end and smallest period of all runs, by begin and period.

    ``words`` holds the word numbers of several texts, which have none in common;
    text i lies from ``bounds[i]`` to ``bounds[i + 1]``.
    """
    text = _Words(words)
    pieces = [np.zeros((0, 3), dtype=np.int64)]
    for (begins, middles, ends), number in _symbols(words, bounds):
        _, first = np.unique(number, return_index=True)
        found = _around_middles(text, begins[first], middles[first], ends[first])
        if not found:
            continue
        order = np.argsort(number, kind="stable")
        edges = np.searchsorted(number[order], np.arange(len(first) + 1))
        for symbol, begin, end, period in found:
            places = begins[order[edges[symbol] : edges[symbol + 1]]]
            shift = places - begins[first[symbol]]
            pieces.append(np.column_stack([begin + shift, end + shift, np.full(len(shift), period)]))
    return _merge(*np.concatenate(pieces).T)


def _searched(group: list[list[bytes]]) -> tuple[list[list[dict]], list[bytes]]:
    """The runs of each text, and its words without the repeats."""
    fresh, numbers = count(), []
    for words in group:
        seen: dict[bytes, int] = {}
        numbers.append(np.fromiter(map(seen.setdefault, words, fresh), dtype=np.int64, count=len(words)))
    bounds = np.cumsum([0, *map(len, group)])
    begins, ends, periods = find_runs(np.concatenate(numbers), bounds)
    runs: list[list[dict]] = [[] for _ in group]
    dropped = np.zeros(bounds[-1] + 1, dtype=np.int64)
    for own, begin, end, period in zip(np.searchsorted(bounds, begins, side="right") - 1, begins, ends, periods):
        runs[own].append({"start": int(begin - bounds[own]), "length": int(end - begin), "period": int(period)})
        dropped[begin + period] += 1
        dropped[end] -= 1
    kept = np.cumsum(dropped) == 0
    left = [
        b" ".join(words if not own else [w for w, k in zip(words, kept[begin : begin + len(words)]) if k])
        for words, own, begin in zip(group, runs, bounds)
    ]
    return runs, left


def _groups(texts: Iterable[bytes | None]) -> Iterator[list[list[bytes]]]:
    group, size = [], 0
    for text in texts:
        group.append((text or b"").split())  # bytes are split at ASCII white space only
        size += len(group[-1])
        if size >= GROUP:
            yield group
            group, size = [], 0
    if group:
        yield group


def word_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's runs of repeated words: ``key``, ``n_words``, ``runs`` and ``collapsed``.

    Words are parted by ASCII white space. A run is a longest stretch of at least
    six words that repeats its first words, ``period`` of them, at least four times;
    the last time may break off. ``runs`` lists (start, length, period), counted in
    words from 0, by start and then period. ``collapsed`` is the text with the first
    time of each run only, its words joined by single blanks.

    Null, empty and blank texts have no words, no runs and an empty ``collapsed``.
    Each row is searched by itself, also where keys are null or repeat. An empty
    table gives an empty one.
    """
    runs = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for group in _groups(t.as_py() for t in batch.column(1)):
                found, left = _searched(group)
                columns = [
                    batch.column(0).slice(at, len(group)), pa.array(map(len, group), pa.int64()),
                    pa.array(found, runs), pa.array(left, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["key", "n_words", "runs", "collapsed"])
                at += len(group)

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    found = rows.mapInArrow(search, f"key {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed binary")
    return found.select(F.col("key").alias(key), "n_words", "runs", F.col("collapsed").cast("string").alias("collapsed"))
