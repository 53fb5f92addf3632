"""Near-duplicate documents by BagMinHash signatures over word shingles.

A document is a bag: its five-word shingles with their counts.  The weight axis is cut into ranges
(0, 1], (1, 2], (2, 4], ...  For every shingle and range a Poisson process, seeded by both alone,
produces points in time; each point carries a level and a signature place.  A document takes the
points whose level lies below its count, and keeps the earliest per place.  Two documents agree in a
place with the probability of their weighted Jaccard similarity, and a document of any length
needs few points, since a shingle is done once its next point comes too late for every place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.llm.links import link_groups, shared_buckets
from civitas.llm.text import gram_hashes, mix, text_slices, word_hashes
from civitas.session import stored

WORDS = 5
BANDS, ROWS = 21, 6
PLACES = BANDS * ROWS
_HASH_BITS = 44
# Signatures of similar documents agree in about as many places as the documents do; pairs this much
# below the wanted similarity (over five standard deviations) aren't compared word by word.
SLACK = 0.2


def shingle_bags(texts: list[str], words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys (text number above, shingle hash below) and counts of all texts' shingles.

    A text with fewer words than a shingle has one shingle of all its words.
    """
    hashes, bounds = word_hashes(texts)
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(texts)), sizes)
    whole = gram_hashes(hashes, words)
    whole = whole[owner[:len(whole)] == owner[words - 1:]] if len(whole) else whole
    docs = np.repeat(np.arange(len(texts)), np.maximum(sizes - words + 1, 0))
    short = np.flatnonzero((sizes > 0) & (sizes < words))
    extra = [gram_hashes(hashes[bounds[i]:bounds[i + 1]], int(sizes[i])) for i in short]
    keys = np.concatenate([docs, short]).astype(np.uint64) << np.uint64(_HASH_BITS)
    keys |= np.concatenate([whole, *extra]) >> np.uint64(64 - _HASH_BITS)
    return np.unique(keys, return_counts=True)


def signatures(keys: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """BagMinHash signature of each of ``n`` bags: the earliest time per place."""
    doc = (keys >> np.uint64(_HASH_BITS)).astype(np.int64)
    shingle = keys & np.uint64((1 << _HASH_BITS) - 1)
    # One process per shingle and weight range that the count reaches into.
    ranges = np.where(counts > 1, np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64), 0) + 1
    at = np.repeat(np.arange(len(keys)), ranges)
    level = np.arange(len(at)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.maximum(low, 1.0)
    seed = mix(shingle[at] * np.uint64(64) + level.astype(np.uint64))
    doc, reach = doc[at], (counts[at] - low) / width
    time = np.zeros(len(at))
    out = np.full(n * PLACES, np.inf)
    latest = np.full(n, np.inf)
    step = 0
    while len(doc):
        step = (step + 0x9E3779B97F4A7C15) % (1 << 64)
        draw = mix(seed + np.uint64(step))
        uniform = ((draw >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)
        time = time - np.log(uniform) / (PLACES * width)
        live = time < latest[doc]
        doc, seed, width, reach, time = (x[live] for x in (doc, seed, width, reach, time))
        draw = mix(draw[live])
        taken = (draw >> np.uint64(32)).astype(float) / (1 << 32) < reach
        place = (draw & np.uint64(0xFFFFFFFF)).astype(np.int64) * PLACES >> 32
        np.minimum.at(out, doc[taken] * PLACES + place[taken], time[taken])
        latest = out.reshape(n, PLACES).max(1)
    return out.reshape(n, PLACES)


def band_keys(times: np.ndarray) -> np.ndarray:
    """One key per signature and band, from the places of the band and its number."""
    odd = mix(np.arange(PLACES, dtype=np.uint64)) | np.uint64(1)
    return mix((mix(times) * odd).reshape(-1, BANDS, ROWS).sum(2)).view(np.int64)


def bag_similarity(left: list[str], right: list[str], words: int = WORDS) -> np.ndarray:
    """Weighted Jaccard similarity of the shingle bags of each pair of texts."""
    (a, x), (b, y) = shingle_bags(left, words), shingle_bags(right, words)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = np.bincount((a[i] >> np.uint64(_HASH_BITS)).astype(np.int64),
                         np.minimum(x[i], y[j]), len(left))
    total = sum(np.bincount((k >> np.uint64(_HASH_BITS)).astype(np.int64), c, len(left))
                for k, c in ((a, x), (b, y)))
    return shared / np.maximum(total - shared, 1)


def bag_table(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per document with words: its id, a hash of its whole bag, its band keys, and one byte of each
    place of its signature."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for piece in text_slices(pdf["text"], 1_000_000):
                part = pdf.iloc[piece]
                keys, counts = shingle_bags(part["text"].tolist())
                doc = (keys >> np.uint64(_HASH_BITS)).astype(np.int64)
                found, first = np.unique(doc, return_index=True)
                if not len(found):
                    continue
                bag = np.add.reduceat(mix(mix(keys << np.uint64(64 - _HASH_BITS))
                                          + counts.astype(np.uint64)), first)
                times = signatures(keys, counts, len(part))[found].view(np.uint64)
                bands = band_keys(times)
                yield pd.DataFrame({"node": part["node"].to_numpy()[found],
                                    "bag": bag.view(np.int64), "bands": list(bands),
                                    "places": [r.tobytes() for r in mix(times).astype(np.uint8)]})

    return docs.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("node"), F.coalesce(text_col, F.lit("")).alias("text")
    ).mapInPandas(sign, "node long, bag long, bands array<long>, places binary")


def shingle_sets(texts: DataFrame) -> DataFrame:
    """Every shingle of each text (``node``, ``text``): ``node``, its number of shingles ``size``, and
    ``shingle``, with a hash of its own for each time that the text repeats it."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for piece in text_slices(pdf["text"], 1_000_000):
                part = pdf.iloc[piece]
                keys, counts = shingle_bags(part["text"].tolist())
                doc = (keys >> np.uint64(_HASH_BITS)).astype(np.int64)
                at = np.repeat(np.arange(len(keys)), counts)
                copy = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
                yield pd.DataFrame({
                    "node": part["node"].to_numpy()[doc[at]],
                    "size": np.bincount(doc, counts, len(part)).astype(np.int64)[doc[at]],
                    "shingle": mix(mix(keys[at] << np.uint64(64 - _HASH_BITS))
                                   + copy.astype(np.uint64)).view(np.int64)})

    return texts.select("node", "text").mapInPandas(split, "node long, size long, shingle long")


def rare_shingle_pairs(texts: DataFrame, nodes: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs (``a``, ``b``) of a stray node and one of another component that may reach the similarity.

    The shingles of each text are ordered from the rarest among these texts to the most common.  Similar texts
    share one of their first shingles, and enough can follow it in both; texts whose own edits come first
    never meet.  No pair of similar texts is lost.  ``nodes`` has ``node``, ``root`` and ``stray``.
    """
    sets = stored(shingle_sets(texts.join(nodes.select("node").hint("merge"), "node")), "shingles")
    common = sets.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    # Shingles of one text alone come first and can't be shared; only their number matters.
    ordered = sets.join(common, "shingle").groupBy("node", "size").agg(
        F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
    needed = F.ceil(F.col("size") * min_similarity - 1e-9)
    leading = F.greatest(F.size("shared") - needed + 1, F.lit(0)).cast("int")
    first = ordered.select("node", "size", F.size("shared").alias("n"), F.posexplode(
        F.slice("shared", F.lit(1), leading)).alias("at", "s")).select(
        "node", "size", F.col("s.shingle").alias("shingle"), (F.col("n") - F.col("at")).alias("left"))
    first = stored(first.join(nodes, "node"), "rare-shingles")
    a, b = first.filter("stray").alias("a"), first.alias("b")
    wanted = min_similarity / (1 + min_similarity) * (F.col("a.size") + F.col("b.size")) - 1e-9
    return a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.root") != F.col("b.root"))
                  & (F.least("a.left", "b.left") >= wanted)).select(
        F.greatest("a.node", "b.node").alias("a"), F.least("a.node", "b.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    min_similarity: float = 0.8) -> DataFrame:
    """One row per document: its id, ``class_id``, the smallest id of its group, and ``kept``,
    true for that document.

    Documents are linked when the weighted Jaccard similarity of their shingle bags reaches
    ``min_similarity``; groups are the connected documents.  Copies with the same bag are
    represented by one of them.

    Documents without words (null and empty texts too) and rows with a null id are alone.
    Repeated rows of one id share its group.  An empty table gives an empty result.
    """
    bags = stored(bag_table(docs, id_col, text_col), "bags")
    same = bags.groupBy("bag").agg(F.min("node").alias("same_as"))
    shared = shared_buckets(bags.join(same, "bag").filter("node = same_as").select(
        F.explode("bands").alias("bucket"), "node"))
    texts = stored(docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).alias(
        "text")).join(shared.select("node").distinct().hint("merge"), "node").dropDuplicates(
        ["node"]), "document-texts")
    places = bags.select("node", "places").dropDuplicates(["node"])

    @F.pandas_udf("double")
    def agreement(left: pd.Series, right: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(s), np.uint8).reshape(-1, PLACES) for s in (left, right))
        return pd.Series((x == y).mean(1))

    @F.pandas_udf("struct<a: array<long>, b: array<long>>")
    def close_nodes(*columns: pd.Series) -> pd.DataFrame:
        out = []
        for a, a_root, x, b, b_root, y in zip(*columns):
            x, y = (np.frombuffer(b"".join(s), np.uint8).reshape(-1, PLACES) for s in (x, y))
            i, j = np.nonzero(((x[:, None] == y).mean(2) >= min_similarity - SLACK)
                              & (a_root[:, None] != b_root))
            out.append((a[i], b[j]))
        return pd.DataFrame(out, columns=["a", "b"])

    def near(left: str, right: str) -> Column:
        found = close_nodes(*[f"{side}.{part}" for side in (left, right)
                              for part in ("node", "root", "sketch")])
        return F.arrays_zip(found["a"], found["b"])

    @F.pandas_udf("double")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = [bag_similarity(left.iloc[p].tolist(), right.iloc[p].tolist())
               for p in text_slices(left, 1_000_000)]
        return pd.Series(np.concatenate(out))

    def verify(pairs: DataFrame) -> DataFrame:
        close = stored(pairs.join(places.toDF("a", "x"), "a").join(places.toDF("b", "y"), "b").filter(
            agreement("x", "y") >= min_similarity - SLACK).select("a", "b"), "document-pairs")
        return close.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b").filter(
            similar("x", "y") >= min_similarity).select("a", "b")

    groups = link_groups(shared, verify, places.toDF("node", "sketch"), near,
                         lambda nodes: rare_shingle_pairs(texts, nodes, min_similarity))
    classes = bags.select("node", "bag").join(same, "bag").join(
        groups, F.col("same_as") == groups["node"], "left").select(
        bags["node"].alias("of"), F.coalesce("root", "same_as").alias("class_id")).distinct()
    ids = docs.select(F.col(id_col).alias("id"))
    return ids.join(classes, F.col("id") == F.col("of"), "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id")).withColumn(
        "kept", F.col(id_col).eqNullSafe(F.col("class_id")))
