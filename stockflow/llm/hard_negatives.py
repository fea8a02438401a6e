"""Hard negatives for contrastive training: near misses of each anchor's best matches.

Blocks of candidate vectors meet groups of anchors, and Strassen's multiplication
of their integers gives all inner products of a meeting exactly. Each meeting keeps
only short heaps of best rows, which merge into one heap per anchor. A first
pass finds an anchor's positives, its best rows of the same label. Their scores set
the windows in which the second pass looks for negatives, rows of other labels
that score somewhat lower.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.vector_search import usable
from stockflow.llm.written import written

SCALE = 256
#: Candidates and anchors that meet in one task, and candidates multiplied at once.
BLOCK_ROWS, ANCHOR_ROWS, TILE_ROWS = 8192, 2048, 1024
#: Matrices with a side up to this are multiplied directly.
SMALL = 32


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` with all rows of ``b``, by Strassen's seven half-size products.

    Sides of odd length are filled up with zeros. All sums are whole numbers of 64
    bits, so the results are exact as long as they fit in these.
    """
    if min(*a.shape, len(b)) <= SMALL:
        return np.einsum("ik,jk->ij", a, b)
    n, m = len(a), len(b)
    a, b = (np.pad(x, ((0, x.shape[0] % 2), (0, x.shape[1] % 2))) for x in (a, b))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b21), (b12, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))  # of the second matrix turned
    p1 = inner_products(a11 + a22, b11 + b22)
    p2 = inner_products(a21 + a22, b11)
    p3 = inner_products(a11, b12 - b22)
    p4 = inner_products(a22, b21 - b11)
    p5 = inner_products(a11 + a12, b22)
    p6 = inner_products(a21 - a11, b11 + b12)
    p7 = inner_products(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:n, :m]


class Heap:
    """The ``k`` rows of greatest score met so far, ties to smaller ids."""

    def __init__(self, k: int):
        self.k = k
        self.scores = self.ids = np.zeros(0, dtype=np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        if len(self.ids) == self.k:  # most rows are below all that the heap holds
            high = scores >= self.scores[-1]
            scores, ids = scores[high], ids[high]
        if not len(ids):
            return
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        if len(ids) > self.k:
            high = scores >= np.partition(scores, -self.k)[-self.k]
            scores, ids = scores[high], ids[high]
        best = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[best], ids[best]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    if all(len(v) == width for v in vectors):
        return np.concatenate([*vectors, np.zeros(0, dtype=np.int64)]).reshape(-1, width)
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _tiles(anchors: pd.DataFrame, block: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(scores by anchor and candidate, candidate ids, candidate labels), tile by tile."""
    width = max(map(len, [*anchors["ints"], *block["ints"]]), default=0)
    asked = _matrix(anchors["ints"], width)
    for begin in range(0, len(block), TILE_ROWS):
        tile = block.iloc[begin : begin + TILE_ROWS]
        yield inner_products(asked, _matrix(tile["ints"], width)), tile["id"].to_numpy(), tile["label"].to_numpy()


def _frame(found: list[tuple], schema: str) -> pd.DataFrame:
    return pd.DataFrame(found, columns=[c.split()[0] for c in schema.split(", ")], dtype=np.int64)


def _meet(
    rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int,
    search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str,
) -> DataFrame:
    """Apply ``search`` to each block of rows with each group of anchors, every meeting in a task of its own."""
    blocks, groups = max(1, ceil(n_rows / BLOCK_ROWS)), max(1, ceil(n_anchors / ANCHOR_ROWS))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    candidates = rows.withColumn("block", dealt(blocks)).withColumn("group", every(groups))
    asked = anchors.withColumn("group", dealt(groups)).withColumn("block", every(blocks))
    return candidates.groupBy("block", "group").cogroup(asked.groupBy("block", "group")).applyInPandas(search, schema)


def _heaps(found: DataFrame, by: list[str], k: int) -> DataFrame:
    """Merge the heaps of all blocks: the ``k`` best rows for each ``by``, with their rank."""
    best_first = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
    key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """The best-scoring near misses for each anchor and each of its positives.

    Components become whole numbers, floor(256 * x); a score is their inner
    product with the anchor and must fit in 64 bits. An anchor's positives are its
    ``positives`` best other rows of the same label. Negatives are the
    ``negatives`` best rows of other labels that score between ``window`` percent of
    the positive. Ties go to the smaller key. Returns anchor_id, positive_id, rank
    (from 1), negative_id, positive_score and negative_score.

    Rows without a key, label or vector, and vectors with null or non-finite
    components, take no part. Shorter vectors count as filled up with zeros. Of
    rows that repeat a key, only the least by label and vector counts. Anchors
    without a positive, or without a negative in the window, have no rows; an
    empty table gives an empty one.
    """
    ints = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    known = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & usable(vector)).select(
        F.col(key).cast("long").alias("id"), F.struct(F.col(label).cast("long").alias("label"), ints.alias("ints")).alias("row"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    )
    rows = written(known.groupBy("id").agg(F.min("row").alias("row"), F.max("asks").alias("asks")).select("id", "row.*", "asks"), "vectors")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("asks")).first()
    anchors, rows = rows.where("asks").drop("asks"), rows.drop("asks")

    found_positive = "anchor_id long, id long, score long"

    def same_label(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found, alike = [], dict(iter(block.groupby("label")))
        for own, group in asked.groupby("label"):
            heaps = [Heap(positives) for _ in range(len(group))]
            for scores, ids, _ in _tiles(group, alike[own]) if own in alike else ():
                for anchor, row, heap in zip(group["id"], scores, heaps):
                    others = ids != anchor
                    heap.add(row[others], ids[others])
            found += [(a, i, s) for a, heap in zip(group["id"], heaps) for i, s in zip(heap.ids, heap.scores)]
        return _frame(found, found_positive)

    best = _heaps(_meet(rows, anchors, n_rows, n_anchors, same_label, found_positive), ["anchor_id"], positives)
    windows = best.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    asked = written(anchors.join(windows, "id").select("id", "label", "ints", "positives.id", "positives.score").toDF(
        "id", "label", "ints", "positive_ids", "positive_scores"), "positives")

    found_negative = "anchor_id long, positive_id long, positive_score long, id long, score long"

    def other_labels(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        low, high = window
        # Whole scores between the two shares of each positive score.
        ranges = [[(-(-low * int(s) // 100), high * int(s) // 100) for s in row] for row in asked["positive_scores"]]
        heaps = [[Heap(negatives) for _ in row] for row in ranges]
        for scores, ids, labels in _tiles(asked, block):
            for own, row, spans, row_heaps in zip(asked["label"], scores, ranges, heaps):
                near = np.flatnonzero((row >= min(s[0] for s in spans)) & (row <= max(s[1] for s in spans)) & (labels != own))
                row, near_ids = row[near], ids[near]
                for (least, most), heap in zip(spans, row_heaps):
                    inside = (row >= least) & (row <= most)
                    heap.add(row[inside], near_ids[inside])
        found = [
            (anchor, p, s, i, score)
            for anchor, ps, ss, row_heaps in zip(asked["id"], asked["positive_ids"], asked["positive_scores"], heaps)
            for p, s, heap in zip(ps, ss, row_heaps)
            for i, score in zip(heap.ids, heap.scores)
        ]
        return _frame(found, found_negative)

    mined = _heaps(_meet(rows, asked, n_rows, n_anchors, other_labels, found_negative), ["anchor_id", "positive_id"], negatives)
    return mined.select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
