"""Exact top-k search over a bit-sliced index.

Vectors are quantised to integers. A block of rows stores each dimension as bit
slices: one bitmap over the rows per binary digit. The inner products of a query
with all rows of the block are sums of shifted slices, computed with bitmap
arithmetic. The slices of each block are built and written once. The best rows are then selected from the most significant slice of
the sum downward, and rows that tie at the boundary are settled by their ids.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.written import written

SCALE = 1024
#: Rows of a block and queries of a group that meet in one task.
BLOCK_ROWS, QUERY_ROWS = 32_768, 128


def quantised(vector: str, scale: int = SCALE) -> Column:
    """floor(scale * x) of every component x."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~odd


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    width = max((len(v) for v in vectors), default=0)
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def digits_of(values: np.ndarray) -> int:
    """Binary digits that hold all values once half their range is added."""
    return int(np.abs(values).max(initial=0)).bit_length() + 1


def slices_of(values: np.ndarray, digits: int) -> bytes:
    """For each dimension and digit, a bitmap over the rows, in 64-bit words."""
    shifted = np.zeros((values.shape[1], -(-len(values) // 64) * 64), dtype=np.int64)
    shifted[:, : len(values)] = values.T + (1 << (digits - 1))
    return np.stack([np.packbits((shifted >> d & 1).astype(np.uint8), axis=1, bitorder="little") for d in range(digits)], axis=1).tobytes()


class BitSlices:
    """Bit slices of a block of ``n`` integer vectors."""

    def __init__(self, n: int, digits: int, slices: bytes):
        self.n, self.digits, self.offset = n, digits, 1 << (digits - 1)
        words = -(-n // 64)
        plain = np.frombuffer(slices, dtype=np.uint64).reshape(-1, digits, words) if words else np.zeros((0, digits, 0), dtype=np.uint64)
        self.slices = np.stack([plain, ~plain])  # the complement stands for negative weights
        self.rows = np.packbits(np.arange(words * 64) < n, bitorder="little").view(np.uint64)

    def inner_products(self, query: np.ndarray) -> tuple[np.ndarray, int]:
        """Slices of (inner product - base) for all rows, least significant first, and base."""
        query = np.pad(query, (0, max(0, self.slices.shape[1] - len(query))))[: self.slices.shape[1]]
        weights, negative = np.abs(query), (query < 0).astype(np.int64)
        top = int(weights.max(initial=0)).bit_length()
        dims, shifts = np.nonzero(weights[:, None] >> np.arange(top) & 1)
        sums: list[np.ndarray] = []
        carried = np.zeros((0, len(self.rows)), dtype=np.uint64)
        while len(sums) < top + self.digits or len(carried):
            digit = len(sums) - shifts
            here = (digit >= 0) & (digit < self.digits)
            bits = np.concatenate([carried, self.slices[negative[dims[here]], dims[here], digit[here]]])
            carries = [carried[:0]]
            while len(bits) > 2:
                third = len(bits) // 3
                a, b, c = bits[:third], bits[third : 2 * third], bits[2 * third : 3 * third]
                either = a ^ b
                carries.append((a & b) | (c & either))
                bits = np.concatenate([either ^ c, bits[3 * third :]])
            if len(bits) == 2:
                carries.append(bits[:1] & bits[1:])
                bits = bits[:1] ^ bits[1:]
            sums.append(bits[0] if len(bits) else np.zeros(len(self.rows), dtype=np.uint64))
            carried = np.concatenate(carries)
        base = -self.offset * sum(map(int, query)) - ((1 << self.digits) - 1) * sum(map(int, weights[query < 0]))
        return np.array(sums), base

    def best(self, sums: np.ndarray, k: int, ids: np.ndarray, left_out: int) -> np.ndarray:
        """Places of the ``k`` rows with the greatest sums, ties to smaller ids, without those of id ``left_out``."""
        chosen, open_rows = np.zeros_like(self.rows), self.rows.copy()
        for place in np.flatnonzero(ids == left_out):
            open_rows[place >> 6] &= ~(np.uint64(1) << np.uint64(place & 63))
        for bits in sums[::-1]:
            high = open_rows & bits
            if int(np.bitwise_count(chosen | high).sum()) > k:
                open_rows = high
            else:
                chosen, open_rows = chosen | high, open_rows & ~bits
        tied = self._places(open_rows)
        chosen_places = self._places(chosen)
        return np.concatenate([chosen_places, tied[np.argsort(ids[tied], kind="stable")][: k - len(chosen_places)]])

    @staticmethod
    def _places(bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))

    @staticmethod
    def values(sums: np.ndarray, places: np.ndarray, base: int) -> np.ndarray:
        """The numbers that stand in the slices at some places, plus ``base``; exact where the result fits in 64 bits."""
        bits = sums[:64, places >> 6] >> (places & 63).astype(np.uint64) & np.uint64(1)
        total = (bits << np.arange(len(bits), dtype=np.uint64)[:, None]).sum(axis=0, dtype=np.uint64)
        return (total + np.uint64(base % 2**64)).view(np.int64)


def top_matches(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query row's ``k`` rows of greatest integer inner product: query_id, rank, ``key``, score.

    Every row but the query's own is a candidate; ties go to the smaller key.
    Vectors that are null or hold null or non-finite components, and rows with a
    null key, take no part. Shorter vectors count as filled up with zeros. Rows
    that repeat a key are separate candidates. Components up to 2^52 / 1024 and
    scores that fit in 64 bits are exact. An empty table gives an empty one. Each
    block of rows meets each group of queries in a task of its own.
    """
    rows = written(
        vectors.where(F.col(key).isNotNull() & usable(vector)).select(
            F.col(key).cast("long").alias("id"), quantised(vector).alias("ints"), F.coalesce(is_query, F.lit(False)).alias("asks")
        ),
        "quantised",
    )
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, groups = max(1, ceil(n_rows / BLOCK_ROWS)), max(1, ceil(n_queries / QUERY_ROWS))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def build(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        values = _matrix(block["ints"])
        digits = digits_of(values)
        return pd.DataFrame({"block": key, "ids": [block["id"].to_numpy()], "digits": [digits], "slices": [slices_of(values, digits)]})

    index = rows.select("id", "ints", dealt(blocks).alias("block")).groupBy("block").applyInPandas(
        build, "block int, ids array<bigint>, digits int, slices binary")
    indexed = written(index, "bit-slices").withColumn("group", every(groups))
    asked = rows.where("asks").select("id", "ints", dealt(groups).alias("group")).withColumn("block", every(blocks))

    def search(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((0, 3), dtype=np.int64)]
        for ids, digits, slices in zip(block["ids"], block["digits"], block["slices"]):
            part = BitSlices(len(ids), digits, slices)
            for query_id, query in zip(queries["id"], queries["ints"]):
                sums, base = part.inner_products(np.asarray(query, dtype=np.int64))
                places = part.best(sums, k, ids, query_id)
                found.append(np.column_stack([np.full(len(places), query_id), ids[places], BitSlices.values(sums, places, base)]))
        return pd.DataFrame(np.concatenate(found), columns=["query_id", "id", "score"])

    parts = (
        indexed.groupBy("block", "group").cogroup(asked.groupBy("block", "group"))
        .applyInPandas(search, "query_id long, id long, score long")
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = parts.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
