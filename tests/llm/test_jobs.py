"""The jobs on stored texts, vectors and pages against plain Python over the same tables."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pytest
import tiktoken

from stockflow.llm import jobs
from stockflow.llm.byte_pairs import SPLIT_PATTERN

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root) -> str:
    return f"{data_root}/{request.param}"


def table(folder: str, name: str, columns: str) -> list[tuple]:
    return duckdb.sql(f"SELECT {columns} FROM read_parquet('{folder}/{name}.parquet')").fetchall()


def texts(folder: str) -> list[tuple[int, str]]:
    return [(i, t or "") for i, t in table(folder, "documents", "doc_id, text")]


def rows(df, *columns: str) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_shards(spark, folder):
    found = jobs.document_shards(spark, folder).collect()
    want = [(i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts(folder)]
    assert sorted(((r.doc_id, r.size, r.text_crc32) for r in found), key=str) == sorted(want, key=str)
    loads, slots = Counter(), defaultdict(list)
    for r in found:
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert set(loads) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(loads.values()) - min(loads.values()) <= max(size for _, size, _ in want)


def private(text: str) -> list[tuple[int, int, str]]:
    """(kind number, start, end) of the plain finds."""
    def digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    def luhn(value: str) -> bool:
        n = [int(c) for c in reversed(digits(value))]
        return 16 <= len(n) <= 19 and (sum(n[::2]) + sum(sum(divmod(2 * x, 10)) for x in n[1::2])) % 10 == 0

    forms = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", luhn),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15),
    ]
    return [(k, m.start(), m.end()) for k, (form, holds) in enumerate(forms) for m in re.finditer(form, text) if holds(m[0])]


def test_private_spans(spark, folder):
    kinds, want = ("email", "ip", "card", "phone"), []
    for i, text in texts(folder):
        finds = sorted(private(text))
        counts = [sum(k == n for k, *_ in finds) for n in range(4)]
        want.append((i, *counts, sha(",".join(f"{kinds[k]}:{start}:{end}" for k, start, end in finds))))
    found = jobs.private_spans(spark, folder)
    assert rows(found, "doc_id", *(f"n_{k}" for k in kinds), "base_sha256") == sorted(want, key=str)
    assert all(sha(",".join(s for s in r.spans.split(",") if s.split(":")[0] in kinds)) == r.base_sha256 for r in found.collect())


def test_licences(spark, folder):
    phrases, want = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}, []
    for i, text in texts(folder):
        words, places = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER)), []
        for phrase, label in phrases.items():
            n = len(phrase.split())
            places += [(k, label) for k in range(len(words) - n + 1) if words[k : k + n] == phrase.split()]
        starts = [k for k, _ in places]
        want.append((i, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))))
    found = jobs.document_licenses(spark, folder)
    assert rows(found, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == sorted(want, key=str)
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) for r in found.collect())


def test_tokens(spark, folder):
    lines = (Path(os.environ["TOKENIZER_DIR"]) / jobs.RANK_FILE).read_bytes().splitlines()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = []
    for i, text in texts(folder):
        ids = encoding.encode_ordinary(text)
        want.append((i, len(ids), sha(np.array(ids, dtype="<u4").tobytes()), sha(text)))
    assert rows(jobs.document_tokens(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted(want, key=str)


def test_nearest_vectors(spark, folder):
    vectors = {i: v for i, v in table(folder, "embeddings", "vec_id, embedding") if v is not None and None not in v and np.isfinite(v).all()}
    ids = np.array(list(vectors))
    ints = np.floor(np.array(list(vectors.values()), dtype=float) * 1024).astype(int)
    want = []
    for query in ids[ids % 100 == 0]:
        scores = ints @ ints[ids == query][0]
        best = [k for k in np.lexsort((ids, -scores)) if ids[k] != query][:10]
        want += [(int(query), rank, int(ids[k]), int(scores[k])) for rank, k in enumerate(best, 1)]
    assert rows(jobs.nearest_vectors(spark, folder), "query_id", "rank", "vec_id", "score") == sorted(want, key=str)


def test_archived_pages(spark, folder):
    pages = {i: (h or "").encode() for i, h in table(folder, "pages", "page_id, html")}
    first: dict[bytes, int] = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    want = [
        (i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), *(("response", None) if first[p] == i else ("revisit", first[p])))
        for i, p in pages.items()
    ]
    assert rows(jobs.archived_pages(spark, folder), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == sorted(want, key=str)


def test_equal_documents(spark, folder):
    groups = defaultdict(list)
    for i, text in texts(folder):
        groups[text.translate(LOWER)].append(i)
    want = [(i, max(ids), len(ids), i == max(ids), sha(text)) for text, ids in groups.items() for i in ids]
    assert rows(jobs.equal_documents(spark, folder), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == sorted(want, key=str)


def test_near_duplicate_documents(spark, folder):
    sets = {}
    for i, text in texts(folder):
        words = text.translate(LOWER).encode().split()
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    least = {i: i for i in sets}

    def root(i: int) -> int:
        while least[i] != i:
            i = least[i]
        return i

    for a, b in itertools.combinations((i for i in sets if sets[i]), 2):
        small, large = sorted((len(sets[a]), len(sets[b])))
        if 100 * small >= 85 * large:
            common = len(sets[a] & sets[b])
            if 100 * common >= 85 * (small + large - common):
                low, high = sorted((root(a), root(b)))
                least[high] = low
    want = [(i, len(s), root(i), root(i) == i) for i, s in sets.items()]
    assert rows(jobs.near_duplicate_documents(spark, folder), "doc_id", "n_shingles", "component_id", "kept") == sorted(want, key=str)


def test_document_rules(spark, folder):
    want = []
    for i, text in texts(folder):
        words = [w.decode() for w in text.encode().split()]
        lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        times = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(8)})
        failed = len(words) < 20 or 100 * repeated > 30 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        want.append((i, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated, failed))
    found = jobs.document_rules(spark, folder)
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert rows(found, *columns) == sorted(want, key=str)
    assert not any(r.kept and (r.base_failed or r.broken) for r in found.collect())
