"""Tokens against the tiktoken library, licence wording, personal data and quality."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql import functions as F

from stockflow.llm import byte_pairs, license_scan, private_data, quality_classifier

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken").read_bytes()


def test_tokens_equal_those_of_tiktoken(spark, ranks):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    reference = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    draw = random.Random(1)
    texts = [
        None, "", "Hello  world's\n\n end ", "日本語 текст 🙂🙂", "a" * 3000, " " * 700 + "x", "<|endoftext|>",
        "".join(draw.choices("abcdefghij", k=5000)), "".join(draw.choices("ab \n1!é", k=4000)),
    ]
    tokens = byte_pairs.encode_texts(spark.createDataFrame(list(enumerate(texts)), SCHEMA), ranks)
    for row in byte_pairs.decode_tokens(tokens, ranks).collect():
        text = texts[row.doc_id] or ""
        assert row.token_ids == reference.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_token_digests(spark, ranks):
    texts = [None, "", "twice", "twice", "É's  1234 \n\n!? " * 300]
    words = byte_pairs.Vocabulary(ranks)
    want = []
    for text in texts:
        ids = words.encode([text])[0].tolist()
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        want.append((7, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    docs = spark.createDataFrame([(7, t) for t in texts], SCHEMA)
    assert sorted(tuple(r) for r in byte_pairs.token_digests(docs, ranks).collect()) == sorted(want)
    assert byte_pairs.token_digests(docs.limit(0), ranks).count() == 0


def test_forgetting_pieces_changes_nothing(ranks, monkeypatch):
    texts = [f"piece{i} other{i % 7}" for i in range(50)]
    whole = [ids.tolist() for ids in byte_pairs.Vocabulary(ranks).encode(texts)]
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 300)
    monkeypatch.setattr(byte_pairs, "STRETCH", 20)
    assert [ids.tolist() for ids in byte_pairs.Vocabulary(ranks).encode(texts)] == whole


def test_cutting_long_texts_changes_nothing(ranks, monkeypatch):
    words = byte_pairs.Vocabulary(ranks)
    text = "It's  a\n\n long   text, isn't it? " * 50
    whole = words.encode([text])[0].tolist()
    monkeypatch.setattr(byte_pairs, "STRETCH", 7)
    assert words.encode([text, None])[0].tolist() == whole


@pytest.mark.parametrize(
    "text, end",
    [("a b d", 3), ("a b c d", 4), ("a b x d", None), ("a b c", None), ("a b c d e f d", 4), ("b d", None)],
)
def test_optional_words(text, end):
    assert license_scan.Automaton("a b [c] d").match(text.encode().split(), 0) == end


def test_replaceable_words():
    automaton = license_scan.Automaton("by {2} all rights [are] reserved")
    assert automaton.match(b"by Jo Doe all rights reserved".split(), 0) == 6
    assert automaton.match(b"by all rights are reserved".split(), 0) == 5
    assert automaton.match(b"by Jo van Doe all rights reserved".split(), 0) is None


def test_license_scan(spark):
    texts = [None, "", "Under the MIT-License; cc by nc CC BY-NC!", "licensed under the Apache License, Version 2.0", "mit license"]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).orderBy("doc_id").collect()
    assert [r.n_words for r in found] == [0, 0, 10, 8, 2]
    assert [[tuple(p) for p in r.phrases] for r in found] == [
        [], [], [(0, 4, "mit"), (4, 7, "cc-by-nc"), (7, 10, "cc-by-nc")], [(3, 7, "apache-2")], []
    ]


#: A licence text with a made-up holder.
MIT = """Copyright (c) 2020 Jo Doe

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL JO DOE BE LIABLE
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR
IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""


def test_whole_licences(spark):
    """A whole text counts only if every mandatory word is there; names may differ, and each template accepts its own words."""
    texts = [MIT, MIT.replace("free of charge", "for a fee"), f"# {MIT}\n{MIT}", ("under the MIT license " * 20_000)]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), SCHEMA), templates=license_scan.WHOLE_TEXTS)
    rows = {r.doc_id: r for r in found.collect()}
    assert [len(rows[i].templates) for i in range(4)] == [1, 0, 2, 0] and rows[0].templates[0].end == rows[0].n_words
    assert len(rows[3].phrases) == 20_000 and rows[3].phrases[-1].start == 4 * 19_999
    for label, template in license_scan.WHOLE_TEXTS:
        words = re.sub(r"[\[\]]|\{\d+\}", " ", template).encode().split()
        assert license_scan.find_templates(words, ((label, template),)) == [(0, len(words), label)]
    assert license_scan.scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0


def private_docs() -> list[tuple[int, str | None]]:
    """Made-up contact data: strict numbers behind "tel:" teach the pattern that finds loose ones."""
    rows = [f"write to user{i}@mail.example.com or tel: +1 212 555 01{i:02d} now" for i in range(20)]
    rows += ["my tel: 0301 555 0199, thanks", "order 0301 555 0199 9", "", None, "10.0.0.255 and 1.2.3.256", "4111 1111 1111 1111."]
    rows += ["a@b.c+d@e.f", "é +49 (30) 1234567 4111111111111111", "1" * 5000 + "a" * 5000 + "@"]
    return list(enumerate(rows))


def test_private_data(spark):
    docs = private_docs()
    spans = private_data.find_private(spark.createDataFrame(docs, SCHEMA)).collect()
    found = {(r.doc_id, r.kind, dict(docs)[r.doc_id][r.start : r.end], r.learned) for r in spans}
    assert (20, "phone", "0301 555 0199", True) in found
    assert {f for f in found if f[0] > 20} == {
        (24, "ip", "10.0.0.255", False), (25, "card", "4111 1111 1111 1111", False),
        (26, "email", "a@b.c", False), (26, "email", "+d@e.f", False),
    }


def test_masking_leaves_the_rest(spark):
    docs = spark.createDataFrame(private_docs(), SCHEMA).withColumn("row", F.lit(1)).withColumn("text_hash", F.lit("own"))
    clean = private_data.mask_private(docs)
    assert clean.columns == docs.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[3] == "write to <email> or tel: <phone> now"
    assert texts[20] == "my tel: <phone>, thanks"
    assert texts[22] == "" and texts[23] is None and texts[24] == "<ip> and 1.2.3.256"


def test_quality_on_held_out_labels(spark, data_root):
    """Trained without labels, the classifier agrees with people on at least 97 of 100 documents."""
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    rated = docs.select("doc_id", quality_classifier.quality_scorer(docs).alias("score")).join(labels, "doc_id")
    good, bad = (rated.where(F.col("quality") == q).select(F.avg((F.col("score") >= 0.5).cast("int"))).first()[0] for q in (1, 0))
    assert good >= 0.99 and bad <= 0.1


def test_quality_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, " "), (3, "A plain sentence."), (3, "A plain sentence.")], SCHEMA)
    assert [r.doc_id for r in quality_classifier.keep_good(docs).collect()] == [3, 3]
    assert quality_classifier.keep_good(docs.limit(0)).count() == 0


def test_learned_patterns_need_one_kind(spark):
    rows = [(["the *"], i, k) for i, k in enumerate(["email", "ip", "card", "phone"] * 5)] + [(["the *"], 99, "loose")]
    mentions = spark.createDataFrame(rows, "contexts array<string>, instance long, kind string")
    assert private_data.learned_patterns(mentions).count() == 0


def test_found_identifiers_lead_to_new_patterns(spark):
    """Made-up numbers: those of a strict form teach "tel:", numbers found there teach "ring", and that finds one more."""
    rows = [f"tel: +1 212 555 01{i:02d} x" for i in range(80)]
    rows += [f"tel: 0301 555 01{i:02d} y" for i in range(12)]
    rows += [f"please ring 0301 555 01{i:02d} z" for i in range(12)] + ["please ring 0999 123 4567 z", "about 0888 123 4567 z"]
    rows += [f'key = "{i:02d}ab77cd{i:02d}ef55gh"' for i in range(20)] + ['key = "hunter2"', "room hunter2b"]
    found = {(rows[r.doc_id][r.start : r.end], r.kind, r.learned) for r in private_data.find_private(spark.createDataFrame(list(enumerate(rows)), SCHEMA)).collect()}
    assert ("0999 123 4567", "phone", True) in found and ("hunter2", "secret", True) in found
    assert not any(value in ("0888 123 4567", "hunter2b") for value, *_ in found)
    assert ("00ab77cd00ef55gh", "secret", False) in found


def test_private_data_of_odd_tables(spark):
    """An empty table, and made-up rows that repeat, or repeat a key with another text."""
    rows = [(1, "a@b.co"), (1, "a@b.co"), (1, "none"), (None, "c@d.eu 10.0.0.1")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert private_data.find_private(docs.limit(0)).count() == 0 and private_data.mask_private(docs.limit(0)).count() == 0
    assert sorted((r.doc_id or 0, r.kind, r.start) for r in private_data.find_private(docs).collect()) == [
        (0, "email", 0), (0, "ip", 7), (1, "email", 0), (1, "email", 0)
    ]
    assert sorted(r.text for r in private_data.mask_private(docs).collect()) == ["<email>", "<email>", "<email> <ip>", "none"]


def test_words_follow_the_ascii_rule():
    text = "Ab1_c-Éx`y{z K"
    assert [w.decode() for w in license_scan.words_of(text)] == re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode())
