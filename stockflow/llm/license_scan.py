"""Licence wording found by templates with markup.

A template is a line of words, from a short phrase to a whole licence. ``[...]`` marks words that may be left out and
``{n}`` a place where up to n words of any kind may stand, such as a name. Each
template is compiled into an automaton over words; a text has the licence where
the automaton accepts, that is, where all mandatory words stand exactly.
Case, punctuation and line breaks don't matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.license_texts import WHOLE_TEXTS

#: Phrases that name a licence by themselves.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)

#: Wording of public licences, by label.
TEMPLATES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
            "and associated documentation files {4} to deal in the software without restriction"),
    ("mit", "released under [the terms of] the mit license"),
    ("apache-2", "licensed under the apache license version 2 [0]"),
    ("bsd", "redistribution and use in source and binary forms with or without modification "
            "are permitted provided that the following conditions are met"),
    ("gpl", "under the [terms of the] gnu [lesser] general public license [as published by the free software foundation] "
            "[either] version {1}"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "licensed under [a] creative commons attribution noncommercial [sharealike] {2} [international] license"),
    ("cc-by-nc", "licensed under [the] cc by nc [4 0]"),
    ("cc0", "dedicated to the public domain {6} cc0"),
    ("all-rights-reserved", "all rights reserved"),
    *WHOLE_TEXTS,
)

#: Lower-cases A-Z and turns every other ASCII character but a-z and 0-9 into a blank.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: runs of ASCII letters and digits, in lower case, and all non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()


class Automaton:
    """A template compiled into states: each has a word to read, any word, or free moves to other states."""

    def __init__(self, template: str):
        self.reads: list[bytes | None] = []
        self.free: list[set[int]] = [set()]
        opened: list[int] = []
        for mark in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template):
            here = len(self.free) - 1
            if mark == "[":
                opened.append(here)
            elif mark == "]":
                self.free[opened.pop()].add(here)
            elif mark[0] == "{":
                n = int(mark[1:-1])
                for i in range(n):
                    self.free[here + i].add(here + n)
                    self._read(None)
            else:
                self._read(mark.encode())
        self.reads.append(b"")
        self.end = len(self.free) - 1
        self.mandatory_start = self.reads[0]

    def _read(self, word: bytes | None) -> None:
        self.reads.append(word)
        self.free.append(set())

    def _reach(self, states: set[int]) -> set[int]:
        todo, seen = list(states), set(states)
        while todo:
            for state in self.free[todo.pop()] - seen:
                seen.add(state)
                todo.append(state)
        return seen

    def match(self, words: Sequence[bytes], start: int) -> int | None:
        """The end of the longest accepted run of words from ``start``; None if there is none."""
        states, accepted, at = self._reach({0}), None, start
        while True:
            if self.end in states:
                accepted = at
            if at == len(words):
                return accepted
            states = self._reach({s + 1 for s in states if s != self.end and self.reads[s] in (None, words[at])})
            if not states:
                return accepted
            at += 1


@lru_cache(maxsize=8)
def _compiled(templates: tuple[tuple[str, str], ...]) -> dict[bytes, list[tuple[str, Automaton]]]:
    """Automata by the word each begins with."""
    by_word: dict[bytes, list[tuple[str, Automaton]]] = {}
    for label, template in templates:
        automaton = Automaton(template)
        by_word.setdefault(automaton.mandatory_start, []).append((label, automaton))
    return by_word


def find_phrases(words: Sequence[bytes], phrases: Sequence[tuple[str, str]]) -> list[tuple[int, int, str]]:
    """All places (start, end, label) where the words of a phrase stand one after another."""
    found, joined = [], b" " + b" ".join(words) + b" "
    for phrase, label in phrases:
        wanted = b" " + phrase.encode() + b" "
        at, start, counted = joined.find(wanted), 0, 0
        while at >= 0:
            start += joined.count(b" ", counted, at)
            counted = at
            found.append((start, start + phrase.count(" ") + 1, label))
            at = joined.find(wanted, at + 1)
    return found


def find_templates(words: Sequence[bytes], templates: tuple[tuple[str, str], ...]) -> list[tuple[int, int, str]]:
    """All places (start, end, label) where a template's automaton accepts."""
    found, by_word = [], _compiled(templates)
    for first in by_word.keys() & set(words):
        at = -1
        for _ in range(words.count(first)):
            at = words.index(first, at + 1)
            for label, automaton in by_word[first]:
                end = automaton.match(words, at)
                if end is not None:
                    found.append((at, end, label))
    return found


def scan_licenses(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    phrases: tuple[tuple[str, str], ...] = PHRASES,
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
) -> DataFrame:
    """Every row's licence wording: ``key``, ``n_words``, ``phrases``, ``templates`` and ``covered``.

    ``phrases`` and ``templates`` are arrays of (start, end, label) in words,
    end exclusive, in order; ``covered`` is how many words lie in either. Null
    and empty texts have no words. A template must begin with a mandatory word.
    Rows that repeat a key are scanned one by one; an empty table gives an empty one.
    """

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for row_text in frame["_text"]:
                words = words_of(row_text)
                named, worded = sorted(find_phrases(words, phrases)), sorted(find_templates(words, templates))
                covered, upto = 0, 0
                for start, end, _ in sorted(named + worded):
                    covered += max(0, end - max(start, upto))
                    upto = max(upto, end)
                rows.append((len(words), named, worded, covered))
            out = pd.DataFrame(rows, columns=["n_words", "phrases", "templates", "covered"])
            out.insert(0, key, frame[key].to_numpy())
            yield out

    places = "array<struct<start: long, end: long, label: string>>"
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(key, F.col(text).alias("_text"))
    return rows.mapInPandas(scan, f"`{key}` {kind}, n_words long, phrases {places}, templates {places}, covered long")
