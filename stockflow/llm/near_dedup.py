"""Near duplicates by MinHash.

A document is the set of its word sequences. The minima of many universal
hashes of the set form its signature; documents that agree on all values of
some band meet in a bucket. Candidates are checked by their signatures, then on
the full sets, and the links that hold are joined into connected components.

Only one document of each distinct set is compared. Members of a bucket first
meet its hubs, the smallest set and the least key, which joins most groups.
What is then left are buckets whose members lie in different components. These are
compared across components, block by block, so that no link between documents that
share a bucket is missed: first by their signatures, then those that resemble any
other by their full sets. A block returns only links that join two components, so
the number of links never exceeds that of the members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.components import connected_components
from stockflow.llm.word_hashes import TEXTS, batches, mix, shingle_sets
from stockflow.llm.written import written

#: 28 bands of 5 minima: of pairs at a similarity of 0.8, all but about 2 in 100,000 meet in a bucket.
BANDS, BAND_ROWS = 28, 5
HASHES = BANDS * BAND_ROWS
#: Signatures may fall short of the similarity asked for by this much, four deviations.
MARGIN = 0.13
#: Texts signed at once.
PART = 1000
#: Word sequences of a block; two blocks of a bucket's members are compared in one task.
BLOCK = 500_000
#: Rounds in which larger buckets draw further hubs, before they are compared block by block.
HUB_ROUNDS = 3

_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _RANDOM.integers(0, 2**63, HASHES, dtype=np.uint64)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The minima of every hash over each set, a row of 32-bit values per non-empty set."""
    sets = [s for s in sets if len(s)]
    if not sets:
        return np.zeros((0, HASHES), dtype=np.uint32)
    values = np.concatenate(sets)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    out = np.empty((len(sets), HASHES), dtype=np.uint32)
    for i in range(HASHES):
        out[:, i] = np.minimum.reduceat(values * _FACTORS[i] + _TERMS[i], starts) >> np.uint64(32)
    return out


def band_values(minima: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each band's minima, a row per signature."""
    bands = minima.astype(np.uint64).reshape(-1, BANDS, BAND_ROWS)
    total = np.zeros(bands.shape[:2], dtype=np.uint64)
    for i in range(BAND_ROWS):
        total = mix(total + bands[:, :, i])
    return total.view(np.int64)


def _signed(docs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """Per row: key, n_shingles, a digest of its set, a value per band, and a sketch of its signature.

    The sketch keeps one byte of each minimum. Empty sets have neither values nor a sketch.
    """

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in (whole.iloc[begin : begin + PART] for whole in frames for begin in range(0, len(whole), PART)):
            sizes, digests, bands, sketches = [], [], [], []
            for group in batches(shingle_sets(frame["text"], width), 1 << 15):
                minima = signatures(group)
                rows = iter(zip(band_values(minima), minima.astype(np.uint8)))
                for one in group:
                    sizes.append(len(one))
                    digests.append(hashlib.blake2b(one.tobytes(), digest_size=16).digest())
                    values, sketch = next(rows) if len(one) else (None, None)
                    bands.append(values)
                    sketches.append(None if sketch is None else sketch.tobytes())
            yield pd.DataFrame({"key": frame["key"], "n_shingles": sizes, "digest": digests, "bands": bands, "sketch": sketches})

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInPandas(sign, "key long, n_shingles long, digest binary, bands array<bigint>, sketch binary")


def _alike(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (one == other).mean(axis=-1)


def _matrix(sketches: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), dtype=np.uint8).reshape(-1, HASHES)


def _check_signatures(pairs: DataFrame, signed: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) whose signatures are similar enough, and how ``alike`` these are.

    Measured and filtered in one step: Spark would move a filter on a measured column
    below it and measure every pair twice, with two Python workers for each task.
    """

    def check(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            measured = frame[["a", "b"]].assign(alike=_alike(_matrix(frame["sketch_a"]), _matrix(frame["sketch_b"])))
            yield measured[measured["alike"] >= similarity - MARGIN]

    one, other = (signed.select(F.col("key").alias(k), F.col("sketch").alias(f"sketch_{k}")) for k in "ab")
    both = pairs.select("a", "b").join(one, "a").join(other, "b").select("a", "b", "sketch_a", "sketch_b")
    return both.mapInPandas(check, "a long, b long, alike double")


def _sets_of(keys: DataFrame, docs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """(key, shingles) of the documents with these keys."""

    def collect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for begin in range(0, len(frame), TEXTS):
                part = frame.iloc[begin : begin + TEXTS]
                yield pd.DataFrame({"key": part["key"], "shingles": [s.view(np.int64) for s in shingle_sets(part["text"], width)]})

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).join(keys, "key", "left_semi")
    return written(rows.mapInPandas(collect, "key long, shingles array<bigint>").dropDuplicates(["key"]), "sets")


def _check_sets(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets have a similarity of at least ``percent`` / 100."""
    one, other = (sets.select(F.col("key").alias(k), F.col("shingles").alias(f"set_{k}")) for k in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return pairs.join(one, "a").join(other, "b").where(100 * common >= percent * union).select("a", "b")


def _with_hubs(buckets: DataFrame, order: Column) -> DataFrame:
    """Distinct pairs (a, b) of each member of a bucket and the member that comes first in ``order``."""
    hubs = buckets.groupBy("band", "value").agg(F.min_by("key", order).alias("hub"))
    pairs = buckets.join(hubs, ["band", "value"]).where(F.col("key") != F.col("hub"))
    return pairs.select(F.least("key", "hub").alias("a"), F.greatest("key", "hub").alias("b")).distinct()


def _mixed(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """The members of buckets that span several components, with their component and the bucket's word sequences."""
    members = buckets.join(classes, F.col("key") == F.col("node"), "left").select(*buckets.columns, F.coalesce("component", "key").alias("component"))
    mixed = members.groupBy("band", "value").agg(
        F.min("component").alias("least"), F.max("component").alias("greatest"), F.sum("n_shingles").alias("elements")
    )
    return members.join(mixed.where("least != greatest").select("band", "value", "elements"), ["band", "value"])


MEMBER = "meeting long, key long, component long, own int, within boolean"


def _meetings(mixed: DataFrame) -> DataFrame:
    """Cut large buckets into blocks, and let every two blocks meet; within a block, its members meet too."""
    blocks = F.ceil(F.col("elements") / BLOCK).cast("int")
    return (
        mixed.withColumn("own", F.pmod(F.xxhash64("key"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .select(F.xxhash64("band", "value", "low", "high").alias("meeting"), "key", "component", "own", F.expr("low = high").alias("within"))
    )


def _each_meeting(members: DataFrame, compare: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``compare`` to the members of each meeting."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        begun = None  # the last meeting of a batch may go on in the next
        for frame in frames:
            frame = frame if begun is None else pd.concat([begun, frame], ignore_index=True)
            edges = np.flatnonzero(np.diff(frame["meeting"])) + 1
            begun = frame.iloc[edges[-1] if len(edges) else 0 :]
            done = [compare(frame.iloc[a:b]) for a, b in zip([0, *edges], edges) if b - a > 1]
            if done:
                yield pd.concat(done)
        if begun is not None and len(begun) > 1:
            yield compare(begun)

    return members.repartition("meeting").sortWithinPartitions("meeting").mapInPandas(run, schema)


def _across(members: pd.DataFrame) -> Iterator[tuple[int, Callable[[np.ndarray], np.ndarray]]]:
    """Each place in a meeting, and a function for the later places that it must be compared with."""
    own, within = members["own"].to_numpy(), members["within"].to_numpy()
    for i in range(len(members) - 1):
        yield i, lambda component: np.flatnonzero((component[i + 1 :] != component[i]) & (within[i] | (own[i + 1 :] != own[i]))) + i + 1


def _alike_members(members: pd.DataFrame, least: float) -> pd.DataFrame:
    """The members whose signature is similar enough to that of one from another component."""
    sketches, component, alike = _matrix(members["sketch"]), members["component"].to_numpy(), np.zeros(len(members), dtype=bool)
    for i, others in _across(members):
        near = others(component)
        near = near[_alike(sketches[near], sketches[i]) >= least]
        alike[near] = True
        alike[i] |= len(near) > 0
    return members.loc[alike, [c.split()[0] for c in MEMBER.split(", ")]]


def _joining_links(members: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between members whose sets are similar enough, without those inside a component joined before."""
    keys, component, sizes = members["key"].to_numpy(), members["component"].to_numpy().copy(), members["shingles"].map(len).to_numpy()
    ends = np.cumsum(sizes)
    starts = ends - sizes
    _, shingles = np.unique(np.concatenate(list(members["shingles"])), return_inverse=True)
    mine, found = np.zeros(len(shingles), dtype=np.int64), []
    for i, others in _across(members):
        near = others(component)
        near = near[100 * np.minimum(sizes[near], sizes[i]) >= percent * np.maximum(sizes[near], sizes[i])]
        if not len(near):
            continue
        first = near[0]
        mine[shingles[starts[i] : ends[i]]] = 1
        common = np.add.reduceat(mine[shingles[starts[first] :]], starts[first:] - starts[first])[near - first]
        mine[shingles[starts[i] : ends[i]]] = 0
        for k in near[100 * common >= percent * (sizes[near] + sizes[i] - common)]:
            if component[k] != component[i]:
                found.append((min(keys[i], keys[k]), max(keys[i], keys[k])))
                component[component == component[k]] = component[i]
    return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)


def _apart(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs whose ends are not in one component."""
    one, other = (classes.select(F.col("node").alias(k), F.col("component").alias(f"component_{k}")) for k in "ab")
    joined = pairs.join(one, "a", "left").join(other, "b", "left")
    return joined.where(F.coalesce("component_a", "a") != F.coalesce("component_b", "b")).select(*pairs.columns)


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document with the component of near duplicates it belongs to.

    Documents are linked when their sets of ``width``-word sequences (A-Z in
    lower case, words parted by ASCII white space) have a Jaccard similarity of
    at least ``percent`` / 100. Returns ``key``, ``n_shingles``, ``component_id``
    (the least key in reach) and ``kept`` (true on that document). Null and
    wordless texts have no set and link with nothing. Keys are whole numbers;
    rows with a null key stay as they are, with a null component. Rows that
    repeat a key are one document.
    """
    similarity = percent / 100
    signed = written(_signed(docs, key, text, width), "signatures")
    linkable = signed.where(F.col("key").isNotNull() & F.col("sketch").isNotNull())
    same = written(linkable.groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")), "same-sets")
    copies = linkable.select("key", "digest").join(same.where("n > 1"), "digest").where("key != first").select("key", "first")
    distinct = linkable.join(same.select("first").distinct(), F.col("key") == F.col("first"), "left_semi")
    distinct = written(distinct.select("key", "n_shingles", "bands", "sketch").dropDuplicates(["key"]), "distinct-sets")

    banded = distinct.select("key", "n_shingles", F.posexplode("bands").alias("band", "value"))
    shared = banded.groupBy("band", "value").agg(F.count("*").alias("n")).where("n > 1").select("band", "value")
    buckets = written(banded.join(shared, ["band", "value"]), "buckets")

    classes = connected_components(copies, "key", "first")
    known: list[DataFrame] = []  # sets of the documents met so far; the texts are not read for them again

    def sets_for(keys: DataFrame) -> DataFrame:
        """The sets of all documents met so far, and of those with these keys."""
        for sets in known:
            keys = keys.join(sets.select("key"), "key", "left_anti")
        keys = written(keys, "keys")
        if not keys.isEmpty() or not known:
            known.append(_sets_of(keys, docs, key, text, width))
        return reduce(DataFrame.union, known)

    def joined(links: DataFrame) -> bool:
        """Join the components that the links (a, b) connect; whether there were any."""
        nonlocal classes
        links = written(links, "links")
        if links.isEmpty():
            return False
        classes = connected_components(classes.select("node", "component").union(links), "node", "component")
        return True

    def joined_pairs(pairs: DataFrame) -> bool:
        """Join the components of the pairs that hold on the full sets; whether there were any."""
        pairs = written(pairs.select("a", "b"), "pairs")
        if pairs.isEmpty():
            return False
        return joined(_check_sets(pairs, sets_for(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()), percent))

    # A document's most similar hub comes first; this spares most other pairs the check on full sets.
    hubs = _with_hubs(buckets, F.col("n_shingles")).union(_with_hubs(buckets, F.col("key"))).distinct()
    near = written(_check_signatures(hubs, distinct, similarity), "near-hubs")
    joined_pairs(near.groupBy("b").agg(F.max_by("a", F.struct("alike", "a")).alias("a")))
    joined_pairs(_apart(near, classes))

    mixed = written(_mixed(buckets, classes), "mixed-buckets")
    for turn in range(HUB_ROUNDS):
        crowded = mixed.where(F.col("elements") > BLOCK)
        if crowded.isEmpty():
            break
        hubs = _apart(_with_hubs(crowded, F.xxhash64("key", "band", F.lit(turn))), classes)
        if not joined_pairs(_check_signatures(hubs, distinct, similarity)):
            break
        mixed = written(_mixed(buckets, classes), "mixed-buckets")

    members = _meetings(mixed).join(distinct.select("key", "sketch"), "key")
    alike = written(_each_meeting(members, partial(_alike_members, least=similarity - MARGIN), MEMBER), "alike-members")
    if not alike.isEmpty():
        members = alike.join(sets_for(alike.select("key").distinct()), "key")
        joined(_each_meeting(members, partial(_joining_links, percent=percent), "a long, b long").distinct())

    return (
        signed.select("key", "n_shingles")
        .join(classes, F.col("key") == F.col("node"), "left")
        .withColumn("component_id", F.coalesce("component", "key"))
        .select(F.col("key").alias(key), "n_shingles", "component_id", F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def drop_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """``docs`` with one document of each component of near duplicates, the one with the least key."""
    dropped = near_duplicates(docs, key, text, width, percent).where(~F.col("kept")).select(F.col(key).alias("__key")).distinct()
    return docs.join(dropped, F.col(key) == F.col("__key"), "left_anti")
