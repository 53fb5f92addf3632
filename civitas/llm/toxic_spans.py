"""Toxic spans by a linear-chain conditional random field.

Documents are labelled as a whole, so tokens get their labels first: a token is toxic when it
stands in a toxic document and carries a word or word beginning that clearly favours toxic
documents.  The field learns from these tokens to tag words by their form.  Its marginals
give each word a probability; a document scores by the evidence of all its words together.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.llm.quality_prior import LogisticModel
from civitas.llm.text import text_slices

# Labelled documents the field is fitted on, at most; a third of them toxic.
TRAINING_ROWS = 3_000
# Tokens per chain: long documents are cut into consecutive chains.
CHAIN = 64
CACHED_WORDS = 400_000
MARKS = ".,;:!?\"'()[]{}<>*%$&#|-_"


def word_features(word: str) -> list[str]:
    """A word's form: its beginnings and, marked by a closing line, the whole."""
    w = word.strip(MARKS).lower()
    return [w + "|"] + [w[:k] for k in (3, 4, 5, 6) if len(w) > k]


def feature_counts(docs: list[list[str]]) -> Counter:
    """In how many documents each feature occurs."""
    known: dict[str, list[str]] = {}
    counts: Counter = Counter()
    for words in docs:
        counts.update({f for w in set(words)
                       for f in known.get(w) or known.setdefault(w, word_features(w))})
    return counts


def toxic_features(bad: Counter, good: Counter, base: float) -> set[str]:
    """Features that favour toxic documents: nine in ten of the documents with one are toxic,
    and so many that chance does not explain it for any of the features looked at.

    ``base`` is the share of toxic documents.
    """
    needed = math.log(len(bad) + 1) + 8
    out = set()
    for f, n in bad.items():
        rate = n / (n + good[f])
        surprise = n * math.log(rate / base) + (good[f] and good[f] * math.log(
            (1 - rate) / (1 - base)))
        if rate >= 0.9 and surprise >= needed:
            out.add(f)
    return out


def _chains(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Row and column of every token when documents are cut into chains, and the chain count."""
    per_doc = -(-lengths // CHAIN)
    inner = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    first = np.repeat(np.cumsum(per_doc) - per_doc, lengths)
    return first + inner // CHAIN, inner % CHAIN, int(per_doc.sum())


class WordScores(dict):
    """How much each word's form speaks for the toxic state; computed once per word."""

    def __init__(self, weights: dict[str, float], bias: float):
        super().__init__()
        self.weights, self.bias = weights, bias

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        get = self.weights.get
        score = self.bias
        for f in word_features(word):
            score += get(f, 0.0)
        self[word] = score
        return score

    def __reduce__(self):
        return WordScores, (self.weights, self.bias)


class ChainField:
    """A binary linear-chain conditional random field over words described by their features."""

    def __init__(self, features: list[str]) -> None:
        self.features = features
        self.weights = np.zeros(len(features))
        self.bias = -3.0
        self.change = np.zeros((2, 2))
        self.known = WordScores({}, self.bias)

    def marginals(self, scores: np.ndarray, lengths: np.ndarray,
                  changes: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Probability of the toxic state per token and, if asked for, the expected state changes,
        by the forward and backward recursions over all chains at once."""
        row, col, n = _chains(lengths)
        odds = np.zeros((CHAIN, n))
        odds[col, row] = np.exp(np.clip(scores, -30, 30))
        (a, b), (c, d) = np.exp(self.change)
        # Odds of the toxic state given the words before and with (ahead), and after (back).
        ahead, back = np.empty_like(odds), np.ones_like(odds)
        ahead[0] = odds[0]
        for t in range(1, CHAIN):
            ahead[t] = odds[t] * (b + d * ahead[t - 1]) / (a + c * ahead[t - 1])
        for t in range(CHAIN - 2, -1, -1):
            after = odds[t + 1] * back[t + 1]
            # Places behind the last word of a chain say nothing.
            back[t] = np.where(odds[t + 1] > 0, (c + d * after) / (a + b * after), 1.0)
        joint = ahead * back
        p = (joint / (1 + joint))[col, row]
        if not changes:
            return p, None
        before, after = ahead[:-1], odds[1:] * back[1:]
        pair = np.stack([np.full_like(before, a), b * after, c * before, d * before * after])
        pair *= (odds[1:] > 0) / pair.sum(0)
        return p, pair.sum((1, 2)).reshape(2, 2)

    def fit(self, docs: list[list[str]], tags: list[np.ndarray], steps: int = 40) -> None:
        """Maximise the likelihood of the tags by gradient steps scaled per weight."""
        words = sorted({w for d in docs for w in d})
        number = {w: i for i, w in enumerate(words)}
        token = np.array([number[w] for d in docs for w in d], np.int64)
        lengths, y = np.array([len(d) for d in docs], np.int64), np.concatenate(tags)
        place = {f: i for i, f in enumerate(self.features)}
        pairs = np.array([(i, place[f]) for i, w in enumerate(words) for f in word_features(w)
                          if f in place], np.int64).reshape(-1, 2)
        owner, flat = pairs[:, 0], pairs[:, 1]
        row, _, _ = _chains(lengths)
        linked = row[1:] == row[:-1]
        seen = np.bincount(2 * y[:-1][linked] + y[1:][linked], minlength=4).reshape(2, 2)
        squares, rest = np.full(len(place), 1e-8), np.full(5, 1e-8)
        for _ in range(steps):
            emit = np.bincount(owner, self.weights[flat], len(words)) + self.bias
            p, moved = self.marginals(emit[token], lengths, changes=True)
            miss = np.bincount(token, y - p, len(words))
            g = np.bincount(flat, miss[owner], len(place)) - 0.1 * self.weights
            squares += g * g
            self.weights += 0.5 * g / np.sqrt(squares)
            g = np.append((seen - moved).ravel() - 0.1 * self.change.ravel(), miss.sum())
            rest += g * g
            move = 0.3 * g / np.sqrt(rest)
            self.change += move[:4].reshape(2, 2)
            self.bias += move[4]
        self.known = WordScores({f: float(w) for f, w in zip(self.features, self.weights)
                                 if abs(w) > 1e-3}, self.bias)


class ToxicityModel:
    """The field, and how the marginals of a document's words turn into its score."""

    def __init__(self, texts: list[str], toxic: np.ndarray):
        docs = [t.split() for t in texts]
        bad_docs = [d for d, y in zip(docs, toxic) if y]
        bad = feature_counts(bad_docs)
        good = feature_counts([d for d, y in zip(docs, toxic) if not y])
        seeds = toxic_features(bad, good, float(np.mean(toxic)))
        # Toxic documents hold enough ordinary words to learn both states from.
        self.field = ChainField(sorted(f for f, n in bad.items() if n + good[f] >= 5))
        self.field.fit(bad_docs, [np.array([not seeds.isdisjoint(word_features(w)) for w in d],
                                           np.int64) for d in bad_docs])
        self.calibration = LogisticModel(self._summary(self._tag(docs), docs), toxic, ridge=0.1)

    def _tag(self, docs: list[list[str]]) -> list[np.ndarray]:
        lengths = np.array([len(d) for d in docs], np.int64)
        if not lengths.sum():
            return [np.empty(0)] * len(docs)
        scores = np.fromiter(map(self.field.known.__getitem__, chain.from_iterable(docs)), float,
                             int(lengths.sum()))
        return np.split(self.field.marginals(scores, lengths)[0], np.cumsum(lengths)[:-1])

    @staticmethod
    def _summary(marginals: list[np.ndarray], docs: list[list[str]]) -> np.ndarray:
        sums = np.array([(m * m).sum() for m in marginals])
        return np.c_[np.log1p(sums), np.sqrt(sums / (np.array([len(d) for d in docs]) + 20))]

    def score(self, texts: list[str]) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
        """Toxicity of each text (0 to 1) and the character offsets of its toxic spans."""
        docs = [t.split() for t in texts]
        marginals = self._tag(docs)
        return (self.calibration.probability(self._summary(marginals, docs)),
                [toxic_spans(t, m >= 0.5) for t, m in zip(texts, marginals)])


def toxic_spans(text: str, tagged: np.ndarray) -> list[tuple[int, int]]:
    """Start and end offset of every run of tagged words."""
    if not tagged.any():
        return []
    words = [m.span() for m in re.finditer(r"\S+", text)]
    edges = np.flatnonzero(np.diff(np.r_[0, tagged.astype(np.int8), 0]))
    return [(words[a][0], words[b - 1][1]) for a, b in edges.reshape(-1, 2)]


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic",
                 rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents, a third of them toxic, chosen by a hash.

    Without any documents the model knows no toxic words.
    """
    known = labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("y"))
    chosen = [known.filter(F.col("y") == y).orderBy(F.xxhash64("id")).limit(n)
              for y, n in ((1, rows // 3), (0, rows - rows // 3))]
    sample = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("t")
                         ).join(chosen[0].union(chosen[1]), "id").orderBy("id").toPandas()
    if sample.empty and docs.isEmpty():
        return ToxicityModel(["clean words", "other words"], np.array([0, 1]))
    if sample["y"].nunique() < 2:
        raise ValueError("the labelled documents need both classes")
    return ToxicityModel(sample["t"].tolist(), sample["y"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``score`` (0 to 1) and ``spans``, the start and end
    character offsets of its toxic passages.

    Only the text enters the score.  A null or empty text scores as one without toxic words.
    Repeated rows score alike; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def tag(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for piece in text_slices(pdf["text"]):
                part = pdf.iloc[piece]
                scores, spans = shared.value.score(part["text"].tolist())
                yield pd.DataFrame({"id": part["id"], "score": scores, "spans": [
                    [{"start": a, "end": b} for a, b in s] for s in spans]})

    schema = f"id {dict(docs.dtypes)[id_col]}, score double, spans array<struct<start int, end int>>"
    return docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")
                       ).mapInPandas(tag, schema).withColumnRenamed("id", id_col)
