"""Repeated word sequences against a search through all periods."""

from __future__ import annotations

import random

from stockflow.llm import word_runs as wr


def by_brute_force(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run: for each period, the longest stretches that keep it."""
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            stretch = words[start : start + length]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts() -> list[str | None]:
    draw = random.Random(4)
    texts: list[str | None] = [None, "", " \n\t ", "a", "a a a a a a", "a a a a a", "É É É É É É", "x y " * 6]
    for _ in range(400):
        words: list[str] = []
        while len(words) < draw.choice([5, 30, 90]):
            part = [str(draw.randrange(draw.choice([1, 2, 5]))) for _ in range(draw.choice([1, 2, 3, 5, 8]))]
            words += part * draw.choice([1, 1, 2, 3, 4, 5, 7])
        texts.append(draw.choice([" ", "\n ", "\t"]).join(words))
    return texts


def test_runs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i % 300, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    want = []
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = by_brute_force(words)
        want.append((i % 300, len(words), runs, collapsed(words, runs)))
    got = [(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in wr.word_runs(docs).collect()]
    assert sorted(got) == sorted(want)
    assert sum(len(r[2]) for r in want) > 200


def test_long_texts(spark):
    """Made-up texts of one word, of a long repeated passage, and of one repeat inside another."""
    passage = " ".join(map(str, range(4000)))
    inner = " ".join(["b"] * 50 + ["c"])
    docs = spark.createDataFrame(
        [("one", "a " * 200_000), ("passage", f"start {passage} " + f"{passage} " * 4), ("inner", " ".join([inner] * 100))], "doc_id string, text string"
    )
    got = {r.doc_id: r for r in wr.word_runs(docs).collect()}
    assert [tuple(r) for r in got["one"].runs] == [(0, 200_000, 1)] and got["one"].collapsed == "a"
    assert [tuple(r) for r in got["passage"].runs] == [(1, 20_000, 4000)] and got["passage"].collapsed == f"start {passage}"
    assert len(got["inner"].runs) == 101 and (0, 5100, 51) in [tuple(r) for r in got["inner"].runs]
    assert got["inner"].collapsed == "b c"


def test_no_documents(spark):
    assert wr.word_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
