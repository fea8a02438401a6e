"""A quality classifier trained without labels.

Several crude labellers vote on every document: good, bad or no opinion.
Expectation-maximisation finds how far each can be trusted from how their votes
agree over the whole collection. The posterior of each vote pattern then labels
a bounded sample of documents, on which a linear scorer over hashed features is
trained. The scorer rates every document from its text alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.word_hashes import TEXTS, hash_words

#: Documents that the scorer is trained on, at most.
TRAINING_ROWS = 8000
#: Hashed features of a document.
FEATURES = 2048
#: Documents below this quality are rejected.
LEAST_QUALITY = 0.5

NONE, GOOD, BAD = 0, 1, 2

#: Kinds of bytes: 0 lower case, 1 upper case, 2 digit, 3 white space, 4 beyond ASCII, 5 sentence marks, from 8 on every other sign by itself.
_SHAPES = np.array(
    [
        4 if c >= 128 else 0 if 97 <= c <= 122 else 1 if 65 <= c <= 90 else 2 if 48 <= c <= 57
        else 3 if c in b" \t\n\r\v\f" else 5 if c in b".,;:?'\"()-" else 8 + c
        for c in range(256)
    ],
    dtype=np.uint64,
)

_ODD = [c for c in range(33, 127) if _SHAPES[c] >= 8]

#: Measures of a text: the value up to which it is ordinary, and the value from which the labeller of this defect
#: votes bad. Below that it has no opinion. One more labeller votes good where all measures are ordinary.
DEFECTS = (
    ("capital letters per letter", 0.2, 0.6),
    ("odd signs per word", 0.1, 0.5),
    ("exclamation marks per word", 0.05, 0.4),
    ("table bars per word", 0.02, 0.25),
    ("words equal to the one before", 0.1, 0.4),
    ("words that end in a sign other than a sentence mark", 0.05, 0.4),
)


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def _repeats(words: np.ndarray) -> int:
    return int((words[1:] == words[:-1]).sum())


def measures_of(text: str | None, words: np.ndarray) -> np.ndarray:
    """The measures of a text with these word hashes; in short texts they lean to the ordinary."""
    data = _bytes(text)
    counts, shapes = np.bincount(data, minlength=256), _SHAPES[data]
    n_words = len(words) + 8
    upper, lower = counts[65:91].sum(), counts[97:123].sum()
    ends = int(((shapes[:-1] >= 8) & (shapes[1:] == 3)).sum())
    return np.array([
        upper / (upper + lower + 30), counts[_ODD].sum() / n_words, counts[ord("!")] / n_words, counts[ord("|")] / n_words,
        _repeats(words) / n_words, ends / n_words,
    ])


def features_of(text: str | None, words: np.ndarray) -> np.ndarray:
    """Hashed shares of the runs of 1, 2 and 4 shapes in a text, and of words equal to the one before."""
    shapes = _SHAPES[_bytes(text)]
    runs = []
    for width in (1, 2, 4):
        key = np.full(max(0, len(shapes) - width + 1), width, dtype=np.uint64)
        for i in range(width):
            key = key * np.uint64(257) + shapes[i : i + len(key)]
        runs.append(key)
    hashed = np.concatenate(runs) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(53)
    features = np.bincount(hashed.astype(np.int64) % (FEATURES - 1), minlength=FEATURES).astype(np.float32)
    features[-1] = 20 * _repeats(words)  # a place of its own, with the weight of a few words' letters
    return np.sqrt(features / (features.sum() + 400))


def _of_each(texts: Sequence[str | None], measure: Callable[[str | None, np.ndarray], np.ndarray]) -> Iterator[np.ndarray]:
    for first in range(0, len(texts), TEXTS):
        part = texts[first : first + TEXTS]
        words, bounds = hash_words(part)
        for text, begin, end in zip(part, bounds, bounds[1:]):
            yield measure(text, words[begin:end])


def votes_of(measures: np.ndarray) -> np.ndarray:
    """Each labeller's vote on a text."""
    ordinary, bad = np.array([(o, b) for _, o, b in DEFECTS]).T
    return np.append(np.where(measures >= bad, BAD, NONE), GOOD if (measures <= ordinary).all() else NONE)


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability of each vote pattern that its documents are bad, by expectation-maximisation.

    ``patterns`` has a row of votes per pattern and ``counts`` its documents. It
    starts by believing every bad vote. Each labeller is taken beforehand to be
    right more often than not, with the weight of 0.1 percent of the documents.
    """
    share = counts / max(1, counts.sum())
    belief = np.where((patterns == BAD).any(axis=1), 0.98, 0.02)
    onehot = np.stack([patterns == v for v in (NONE, GOOD, BAD)], axis=2).astype(float)
    trust = 0.001 * np.array([[[0.3, 0.6, 0.1]], [[0.3, 0.1, 0.6]]])
    for _ in range(rounds):
        weights = np.stack([(1 - belief) * share, belief * share])
        chances = np.einsum("cp,plv->clv", weights, onehot) + trust
        chances /= chances.sum(axis=2, keepdims=True)
        prior = (weights.sum(axis=1) + 0.005) / (weights.sum() + 0.01)
        likelihood = np.log(prior)[:, None] + np.einsum("plv,clv->cp", onehot, np.log(chances))
        belief = 1 / (1 + np.exp(np.clip(likelihood[0] - likelihood[1], -500, 500)))
    return belief


def fit_scorer(features: np.ndarray, target: np.ndarray, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic scorer for soft labels, by gradient descent with momentum.

    The bias is fixed to the share of bad documents, which rates a text too short to tell.
    """
    share = float(np.clip(target.mean(), 1e-3, 0.3))
    weights, bias = np.zeros(features.shape[1], dtype=np.float32), float(np.log(share / (1 - share)))
    speed = np.zeros_like(weights)
    for _ in range(steps):
        error = (1 / (1 + np.exp(-np.clip(features @ weights + bias, -30, 30))) - target) / len(target)
        speed = 0.9 * speed - 2.0 * (features.T @ error.astype(np.float32) + 1e-4 * weights)
        weights += speed
    return weights, bias


def quality_scorer(docs: DataFrame, key: str = "doc_id", text: str = "text", training_rows: int = TRAINING_ROWS) -> Column:
    """Train on ``docs`` and return the quality, from 0 to 1, as a column of ``text``.

    The votes of all documents are counted; ``training_rows`` bounds only the
    sample that the scorer is trained on, drawn evenly by a hash of the key. Null
    and wordless texts have a quality of 0. Where the labellers find nothing bad,
    all other documents have a quality near 1.
    """

    @F.pandas_udf("string")
    def vote(series: pd.Series) -> pd.Series:
        return pd.Series(["".join(map(str, votes_of(m))) for m in _of_each(series, measures_of)], dtype=object)

    @F.pandas_udf("binary")
    def featurise(series: pd.Series) -> pd.Series:
        return pd.Series([f.tobytes() for f in _of_each(series, features_of)], dtype=object)

    readable = docs.where(F.col(text).rlike(r"\S")).select(key, text)
    patterns = readable.select(vote(text).alias("votes")).groupBy("votes").agg(F.count("*").alias("n")).collect()
    votes = np.array([[int(v) for v in p.votes] for p in patterns]).reshape(-1, len(DEFECTS) + 1)
    counts = np.array([p.n for p in patterns], dtype=float)
    belief = dict(zip((p.votes for p in patterns), fit_votes(votes, counts)))

    share = min(1.0, training_rows / max(1.0, counts.sum()))
    drawn = F.xxhash64(key, F.lit("training")) <= F.lit(int(share * (2**64 - 2**12)) - 2**63)
    rows = readable.where(drawn).select(vote(text).alias("votes"), featurise(text).alias("features")).limit(training_rows).collect()
    features = np.frombuffer(b"".join(bytes(r.features) for r in rows), dtype=np.float32).reshape(-1, FEATURES)
    target = np.array([belief.get(r.votes, 0.0) for r in rows])
    weights, bias = fit_scorer(features, target) if target.sum() >= 1 else (np.zeros(FEATURES, dtype=np.float32), -10.0)

    @F.pandas_udf("double")
    def rate(series: pd.Series) -> pd.Series:
        marks = np.array([float(f @ weights) for f in _of_each(series, features_of)]) + bias
        return pd.Series(1 / (1 + np.exp(np.clip(marks, -30, 30))))

    return F.when(F.col(text).rlike(r"\S"), rate(text)).otherwise(0.0)


def keep_good(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents whose quality is below 0.5."""
    return docs.where(quality_scorer(docs, key, text) >= LEAST_QUALITY)
