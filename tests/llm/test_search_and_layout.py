"""Vector search against plain inner products; shards and batches."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from stockflow.llm import packing, sharding, vector_search


def test_top_matches(spark):
    draw = np.random.default_rng(5)
    vectors = [[float(x) for x in v] for v in np.round(draw.normal(size=(150, 7)), 1)]
    vectors[20] = vectors[21] = vectors[40]
    rows = list(enumerate(vectors)) + [(150, None), (151, [None] * 7), (152, [float("nan")] * 7), (153, [float("inf")] * 7), (154, [])]
    found = vector_search.top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0)
    whole = np.floor(np.array(vectors + [[0.0] * 7], dtype=np.float32).astype(float) * 1024).astype(int)
    ids, want = [*range(150), 154], set()
    for query in range(0, 150, 20):
        scores = sorted((-int(s), i) for s, i in zip(whole @ whole[query], ids) if i != query)[:10]
        want |= {(query, rank, i, -s) for rank, (s, i) in enumerate(scores, start=1)}
    assert {tuple(r) for r in found.collect()} == want


def test_large_components_and_repeated_keys(spark):
    rows = [(1, [3e7, 1.0], "x"), (2, [1.0, -1e9], "x"), (3, [0.5, 2.0], "x"), (3, [0.5, 2.0], "x"), (None, [1.0, 1.0], "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = {tuple(r) for r in vector_search.top_matches(vectors, F.col("vec_id") == 3).collect()}
    ints = {i: [int(np.floor(1024 * x)) for x in v] for i, v, _ in rows if i}
    scores = {i: sum(a * b for a, b in zip(ints[3], ints[i])) for i in (1, 2)}
    assert {(3, i, s) for _, _, i, s in found} == {(3, i, s) for i, s in scores.items()}
    assert vector_search.top_matches(vectors.limit(0), F.lit(True)).count() == 0


def test_shards_are_even_and_gapless(spark, tmp_path):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 97 + 1).alias("size"), F.lit("x").alias("shard"))
    found = sharding.shard_rows(rows, "doc_id", "size", 7, str(tmp_path)).toPandas()
    totals = found.groupby("shard")["size"].sum()
    assert len(totals) == 7 and totals.max() - totals.min() <= 2
    for _, places in found.groupby("shard")["place"]:
        assert sorted(places) == list(range(len(places)))
    first, second = (sharding.load_map(spark, str(tmp_path), v) for v in (1, 2))
    assert (first == sharding.even_map(7)).all() and (first != second).mean() < 0.2

    # The same rows leave the stored map as it is; one shard more takes its share from the others.
    again = sharding.shard_rows(rows, "doc_id", "size", 7, str(tmp_path)).toPandas()
    assert sharding.stored_version(spark, str(tmp_path)) == 2 and again.equals(found)
    grown = sharding.shard_rows(rows, "doc_id", "size", 8, str(tmp_path)).toPandas()
    both = found.merge(grown, on="doc_id")
    assert sharding.stored_version(spark, str(tmp_path)) == 3 and (both["shard_x"] != both["shard_y"]).mean() < 0.2
    totals = grown.groupby("shard")["size"].sum()
    assert len(totals) == 8 and totals.max() - totals.min() <= 2


def test_shards_of_odd_tables(spark, tmp_path):
    rows = spark.createDataFrame([(None, 5), (None, None), (1, 7), (1, 7)], "doc_id long, size long")
    assert sharding.shard_rows(rows.limit(0), "doc_id", "size", 3, str(tmp_path / "empty")).count() == 0
    found = sharding.shard_rows(rows, "doc_id", "size", 2, str(tmp_path / "odd")).collect()
    assert len(found) == 4 and len({r.shard for r in found if r.doc_id is None}) == 1


def test_added_shards_take_slots_from_others():
    sizes = np.arange(1, 401)
    before = sharding.rebalance(sharding.even_map(4, 400), sizes, 4)
    after = sharding.rebalance(before, sizes, 5)
    loads = np.bincount(after, weights=sizes)
    assert len(loads) == 5 and loads.max() - loads.min() <= 1


def test_boundaries_have_the_least_padding():
    longest, counts = [1, 3, 4, 9, 10, 30], [5, 1, 7, 2, 8, 1]

    def padded(chosen):
        return sum(n * min(b for b in chosen if b >= length) for length, n in zip(longest, counts))

    best = min(padded([*chosen, 30]) for chosen in combinations(longest[:-1], 2))
    assert padded(packing.choose_boundaries(longest, counts, 3)) == best
    assert packing.choose_boundaries([], [], 3) == []


def test_batches_keep_the_budget(spark):
    rows = spark.range(2000).select("id", F.when(F.col("id") > 5, F.col("id") % 50).alias("n"), F.lit("old").alias("batch"))
    rows = rows.union(spark.createDataFrame([(5000, 900, "old"), (None, 3, "old")], "id long, n long, batch string"))
    found = packing.pack(rows, "id", "n", token_budget=400, buckets=4).toPandas()
    assert len(found) == 2002
    for (_, padded, _), batch in found.groupby(["bucket", "padded_length", "batch"]):
        assert batch["n"].max() <= padded and (len(batch) * padded <= 400 or len(batch) == 1)
        assert sorted(batch["batch_row"]) == list(range(len(batch)))
    assert packing.pack(rows.limit(0), "id", "n").count() == 0
