"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest

from stockflow.llm import exact_dedup, near_dedup
from stockflow.llm.components import connected_components

SCHEMA = "doc_id long, text string, kept string, n int"


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def components(nodes, links) -> dict[int, int]:
    least = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up texts: copies, near copies in a chain, long ones, and empty or missing ones."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    base = draw.choices(words, k=120)
    rows = [None, "", " \n", "one", "One", "two words", "É a É", "é a é", "x" * 30_000, "X" * 30_000]
    for step in range(12):
        rows.append(" ".join(base))
        base[5 * step] = f"new{step}"
    rows += [" ".join(draw.choices(words, k=40)) for _ in range(20)]
    rows += [rows[12]] * 3 + [" ".join(draw.choices(words, k=9000)) + " Ende."] * 2
    return [(i, t, "other", i) for i, t in enumerate(rows)]


def test_equal_texts(spark, texts):
    groups: dict[str, list[int]] = {}
    for i, text, *_ in texts:
        groups.setdefault(lowered(text), []).append(i)
    want = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    docs = spark.createDataFrame(texts, SCHEMA)
    assert {tuple(r) for r in exact_dedup.equal_texts(docs).collect()} == want
    left = exact_dedup.drop_equal_texts(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(max(ids) for ids in groups.values())


def test_repeated_rows_leave_one(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "b"), (None, "c"), (None, "c")], "doc_id long, text string")
    left = exact_dedup.drop_equal_texts(docs).collect()
    assert sorted(left, key=str) == sorted([(1, "a"), (1, "b"), (None, "c")], key=str)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = lowered(text).split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def by_brute_force(texts: list[tuple], width: int, percent: int) -> set[tuple]:
    sets = {i: shingles(t, width) for i, t, *_ in texts}
    links = [
        (a, b) for a, b in itertools.combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    least = components(sets, links)
    return {(i, len(s), least[i], least[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_near_duplicates(spark, texts, width, percent):
    found = near_dedup.near_duplicates(spark.createDataFrame(texts, SCHEMA), width=width, percent=percent)
    assert {tuple(r) for r in found.collect()} == by_brute_force(texts, width, percent)


@pytest.mark.parametrize("block", [700, 500_000])
def test_pairs_within_a_crowd_sharing_a_passage(spark, monkeypatch, block):
    """Made-up texts with one long passage in common, of which only every two belong together."""
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    draw = random.Random(5)
    passage, texts = [f"p{i}" for i in range(150)], []
    for pair in range(25):
        own = [f"{pair}-{i}" for i in range(25)]
        texts += [" ".join(passage + own), " ".join(passage + own + [f"end{pair}"])]
    draw.shuffle(texts)
    texts = [(i, t, "other", i) for i, t in enumerate(texts)]
    want = by_brute_force(texts, 3, 85)
    assert sum(kept for *_, kept in want) == 25
    found = near_dedup.near_duplicates(spark.createDataFrame(texts, SCHEMA), width=3, percent=85)
    assert {tuple(r) for r in found.collect()} == want


def test_signatures_are_measured_once(spark):
    sketches = [(1, bytes(140)), (2, bytes(140)), (3, bytes(range(1, 141)))]
    signed = spark.createDataFrame(sketches, "key long, sketch binary")
    checked = near_dedup._check_signatures(spark.createDataFrame([(1, 2), (1, 3)], "a long, b long"), signed, 0.8)
    assert [tuple(r) for r in checked.collect()] == [(1, 2, 1.0)]
    plan = checked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") + plan.count("MapInPandas") == 1


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.equal_texts(none).count() == 0
    assert near_dedup.drop_near_duplicates(none).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 200), (200, 300), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {tuple(r) for r in found} == {(i, 1) for i in range(1, 61)} | {(100, 100), (200, 100), (300, 100)}
