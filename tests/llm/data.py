"""Small made-up documents for the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import types as T

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
    # Names that the operators use inside.
    T.StructField("id", T.StringType()), T.StructField("node", T.StringType()),
    T.StructField("score", T.DoubleType()), T.StructField("row", T.LongType())])


def documents(spark, texts, source="a"):
    """A documents table from texts, or from (id, text) pairs."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", source if isinstance(source, str) else source(i),
                                   len(t or ""), "x", "y", 0.5, 7) for i, t in rows], DOCUMENTS)


def prose(n: int, seed: int = 0, vocabulary: int = 3000) -> str:
    """``n`` words drawn from invented ones."""
    rng = random.Random(seed)
    return " ".join("".join(random.Random(rng.randrange(vocabulary)).choices(
        "abcdefghijklmnoprstuvw", k=3 + rng.randrange(vocabulary) % 6)) for _ in range(n))


ODD = [(1, None), (2, ""), (3, " \n\t "), (None, "no id here"), (5, prose(30, 5)),
       (5, prose(30, 5)), (6, "\U0001f600 é ß İ ﬃ \x00   x"), (7, "word " * 40_000)]
