"""Quality rules: counts against plain Python, and limits that follow a group."""

from __future__ import annotations

import random
from collections import Counter

from stockflow.llm import quality_rules as qr

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"
BLANK = " \t\n\x0b\x0c\r"


def counts(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = [w.decode() for w in text.encode().split()]
    lines = [line for line in text.split("\n") if line.strip(BLANK)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_counts(spark):
    draw = random.Random(6)
    texts = [None, "", " \n ", "a", "é é b\r\nc\x0bd # | #", "same\nsame \nsame\n\n \n same", "x " * 5000, "a b c d e f g h", "a " * 9]
    for _ in range(300):
        words = [draw.choice("abcdefgh") * draw.choice([1, 1, 2]) for _ in range(draw.choice([7, 30, 120]))]
        part = words[: draw.choice([3, 8, 20])]
        texts.append("".join(w + draw.choice([" ", " ", " ", "\n", " <b>"]) for w in words + part * draw.choice([0, 1, 2])))
    texts.append(" ".join(map(str, range(60_000))) + " | " + " ".join(map(str, range(500, 520))))
    docs = spark.createDataFrame([(i % 200, t, None, "s", "other") for i, t in enumerate(texts)], SCHEMA)
    got = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in qr.quality_rules(docs).collect()]
    want = [(i % 200, *c, c[0] < 20 or 100 * c[4] > 30 * c[0]) for i, c in enumerate(map(counts, texts))]
    assert sorted(got) == sorted(want)


def test_limits_follow_language_and_source(spark):
    """Made-up groups: one of long words, one of table rows, ordinary ones, and a small source without limits of its own."""
    draw = random.Random(7)

    def text(length: int, bars: int = 0) -> str:
        words = ["".join(draw.choices("aeioubdgk", k=draw.choice([length - 1, length, length + 1]))) for _ in range(50)]
        return " ".join(w + "|" * (i < bars) for i, w in enumerate(words))

    groups = [("long", "a", 12, 0), ("plain", "a", 5, 0), ("plain", "tables", 5, 20), (None, None, 5, 0)]
    rows = [(text(length, bars), lang, source) for lang, source, length, bars in groups for _ in range(120)]
    odd = [
        (text(12), "plain", "a", ["word_length"]), (text(5), "long", "a", ["word_length"]), (text(5, 20), "plain", "a", ["symbols"]),
        (text(12), None, None, ["word_length"]), (text(12), "long", "a", []), (text(12), "long", "small", []), (text(5), "long", "small", ["word_length"]),
        (" ".join(w for i in range(25) for w in [f"word{i:02}"[-5:]] * 2), "plain", "a", ["stuttered_words"]),
    ]
    docs = spark.createDataFrame([(i, t, lang, s, "") for i, (t, lang, s, *_) in enumerate(rows + odd)], SCHEMA)
    got = {r.doc_id: (r.kept, r.broken) for r in qr.quality_rules(docs).collect()}
    assert all(got[i][0] for i in range(len(rows)))
    assert [got[len(rows) + i] for i in range(len(odd))] == [(not broken, broken) for *_, broken in odd]


def test_no_documents(spark):
    assert qr.quality_rules(spark.createDataFrame([], SCHEMA)).count() == 0
