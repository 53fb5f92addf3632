"""Document quality by hierarchical empirical Bayes.

A classifier turns the look of a text (its byte histogram, repetition, line shape) into
evidence.  Hosts and the paths below them have their own rates of good documents, estimated from
that evidence and shrunk: a path towards its host, a host towards the whole corpus, the more
the fewer documents it has.  A document's posterior combines both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.session import stored

# Labelled documents the classifier is fitted on, at most.
TRAINING_ROWS = 20_000
EDGE = 1e-4


def features(text: str) -> np.ndarray:
    """Shape of a text: shares of byte classes, repetition of words and lines, word length."""
    data = text.encode("utf-8", "surrogatepass")
    size = max(len(data), 1)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / size
    words = text.split()
    n = max(len(words), 1)
    lines = text.split("\n")
    return np.concatenate([
        np.sqrt(counts[32:127]),
        [np.sqrt(counts[:32].sum()), np.sqrt(counts[127:].sum()), np.sqrt(counts[65:91].sum()),
         np.sqrt(counts[48:58].sum()), np.sqrt(counts[33:48].sum() + counts[58:65].sum()
                                               + counts[91:97].sum() + counts[123:127].sum()),
         len(set(words)) / n, len(set(lines)) / len(lines), min(size / n, 40) / 10,
         np.log1p(n) / 5, np.log1p(n) ** 2 / 50, n / (n + 20)]])


def matrix(texts: pd.Series) -> np.ndarray:
    return np.array([features(t or "") for t in texts]).reshape(len(texts), -1)


class LogisticModel:
    """Logistic regression by Newton steps with a ridge penalty."""

    def __init__(self, x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25):
        self.base_rate = float(y.mean())
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-6
        z = self._scaled(x)
        self.weights = np.zeros(z.shape[1])
        penalty = np.full(z.shape[1], ridge)
        penalty[-1] = 1e-6
        for _ in range(steps):
            p = 1 / (1 + np.exp(-z @ self.weights))
            gradient = z.T @ (y - p) - penalty * self.weights
            hessian = (z * (p * (1 - p) + 1e-6)[:, None]).T @ z + np.diag(penalty)
            self.weights += np.linalg.solve(hessian, gradient)

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return np.c_[np.clip((x - self.mean) / self.scale, -8, 8), np.ones(len(x))]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._scaled(x) @ self.weights, -30, 30)))


def fit_evidence(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "quality",
                 rows: int = TRAINING_ROWS) -> LogisticModel:
    """Fit the document classifier on at most ``rows`` labelled documents, chosen by a hash.

    Only their feature vectors reach the driver.  The chosen labels are few, so they go to the texts, not the
    texts to them.  Without any documents the model knows nothing and rates all texts alike.
    """
    wanted = labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("y")).orderBy(
        F.xxhash64("id"), "y").limit(rows)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"y": pdf["y"], "x": list(matrix(pdf["text"]))})

    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(wanted), "id").mapInPandas(measure, "y double, x array<double>").toPandas()
    if sample.empty and docs.isEmpty():
        return LogisticModel(matrix(pd.Series(["", ""])), np.array([0.0, 1.0]))
    if sample["y"].nunique() < 2:
        raise ValueError("the labelled documents need both classes")
    return LogisticModel(np.stack(sample["x"]), sample["y"].to_numpy())


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(EDGE)), F.lit(1 - EDGE))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, mean: str) -> float:
    """How many documents a group's prior is worth: the between-group variance of the rates, by
    the method of moments, against the variance within.  Few or equal groups give a strong prior."""
    m = groups.agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("g"), F.sum(F.col("n") ** 2).alias("n2"),
        F.sum(F.col("n") * (F.col("good") / F.col("n") - F.col(mean)) ** 2).alias("between"),
        F.sum(F.col("square") - F.col("good") ** 2 / F.col("n")).alias("within")).first()
    if not m["n"] or m["g"] < 2 or m["n"] <= m["g"]:
        return 1000.0
    within = max(m["within"] / (m["n"] - m["g"]), 1e-9)
    spread = (m["between"] - (m["g"] - 1) * within) / (m["n"] - m["n2"] / m["n"])
    return float(min(max(within / max(spread, 1e-9), 1.0), 1000.0))


def quality_posteriors(docs: DataFrame, model: LogisticModel, text_col: str = "text",
                       host: Column | None = None, path: Column | None = None) -> DataFrame:
    """The documents with all their columns and ``quality_score``, the posterior probability (0
    to 1) that each is good; a column of that name is replaced.

    ``host`` and ``path`` group the documents into sites and their sections (by default the
    columns ``source`` and ``lang``); nulls form a group of their own.  A document's own evidence
    is left out of its group's rate, so it does not count twice.

    A null or empty text has the evidence of an empty document.  Repeated rows score alike.
    An empty table gives an empty result.
    """
    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probability(matrix(texts)) if len(texts) else [], dtype=float)

    scored = docs.select(
        F.struct("*").alias("doc"), (F.col("source") if host is None else host).alias("host"),
        (F.col("lang") if path is None else path).alias("path"),
        evidence(F.col(text_col)).alias("p"))
    sites = stored(scored.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("n"), F.sum("p").alias("good"),
        F.sum(F.col("p") ** 2).alias("square")), "site-quality")
    corpus = sites.agg(F.sum("good") / F.sum("n")).first()[0]
    hosts = sites.groupBy(F.col("host").alias("h")).agg(
        *[F.sum(c).alias(f"h_{c}") for c in ("n", "good", "square")])
    host_strength = _strength(
        hosts.toDF("h", "n", "good", "square").withColumn("mean", F.lit(corpus)), "mean")
    rated = sites.join(hosts, F.col("host").eqNullSafe(F.col("h")))
    path_strength = _strength(rated.withColumn("mean", F.col("h_good") / F.col("h_n")), "mean")

    def shrunk(good: str, n: str, strength: float, towards: Column) -> Column:
        """The group's rate without this document, pulled towards its parent's."""
        return (F.col(good) - F.col("p") + strength * towards) / (F.col(n) - 1 + strength)

    prior = shrunk("good", "n", path_strength,
                   shrunk("h_good", "h_n", host_strength, F.lit(corpus)))
    base = F.lit(model.base_rate)
    log_odds = _logit(F.col("p")) - _logit(base) + _logit(prior)
    rates = rated.select(F.col("host").alias("r_host"), F.col("path").alias("r_path"),
                         "n", "good", "h_n", "h_good")
    return scored.join(rates, F.col("host").eqNullSafe(F.col("r_host"))
                       & F.col("path").eqNullSafe(F.col("r_path"))).select(
        *[F.col("doc")[c].alias(c) for c in docs.columns if c != "quality_score"],
        (1 / (1 + F.exp(-log_odds))).alias("quality_score"))
