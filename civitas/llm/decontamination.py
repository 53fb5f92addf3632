"""Benchmark decontamination: find test items inside training documents, edited copies included.

A copy with few edited words keeps at least one of enough disjoint word n-grams of its item.  The
n-grams that are rarest in the corpus serve as these seeds: where one occurs in a
document, the passage around it is aligned with the item by the Smith-Waterman algorithm.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.llm.text import gram_hashes, text_slices, word_hashes

# Test items searched for at once; more items take further blocks, each over all documents.
# Fewest words of an item whose copy can be told from chance.
MIN_WORDS = 5
BLOCK_ITEMS = 20_000
MATCH, MISMATCH, GAP = 2, -1, -1


def similarity(item: np.ndarray, passage: np.ndarray) -> float:
    """Smith-Waterman score of the best local alignment as a share of the item's full score.

    Each replaced, dropped or inserted word costs at most one and a half of the item's words.
    """
    reach = np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        step = np.where(passage == word, MATCH, MISMATCH)
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + step)
        # A gap along the row: the best earlier cell, less one for each word skipped.
        row = np.maximum.accumulate(new - GAP * reach) + GAP * reach
        best = max(best, int(row.max()))
    return best / (MATCH * len(item))


def rarest_seeds(counts: np.ndarray, n: int, wanted: int) -> list[int]:
    """Starts of ``wanted`` disjoint n-grams with the smallest total count."""
    size = len(counts)
    cost = np.full((wanted + 1, size + n), np.inf)
    cost[0] = 0
    for k in range(1, wanted + 1):
        for i in range(size - 1, -1, -1):
            cost[k, i] = min(cost[k, i + 1], counts[i] + cost[k - 1, i + n])
    out, i = [], 0
    for k in range(wanted, 0, -1):
        while cost[k, i] == cost[k, i + 1]:
            i += 1
        out.append(i)
        i += n
    return out


class ItemIndex:
    """Seeds of a block of test items and the search for them."""

    def __init__(self, ids: list, texts: list[str], max_edits: float):
        self.ids, self.max_edits = ids, max_edits
        hashes, bounds = word_hashes(texts)
        self.items = [hashes[a:b] for a, b in zip(bounds, bounds[1:])]
        self.seeds: dict[int, dict[int, list[tuple[int, int]]]] = {}
        self.sorted: dict[int, np.ndarray] = {}

    def plan(self, item: np.ndarray) -> tuple[int, int]:
        """Seed length and number of seeds: one more than the edits allowed."""
        wanted = int(self.max_edits * len(item)) + 1
        return len(item) // wanted, wanted

    def grams(self) -> dict[int, np.ndarray]:
        """All n-grams that may become seeds, by length."""
        found = defaultdict(list)
        for item in self.items:
            if len(item):
                n = self.plan(item)[0]
                found[n].append(gram_hashes(item, n))
        return {n: np.unique(np.concatenate(g)) for n, g in found.items()}

    def choose(self, counts: dict[int, int]) -> None:
        """Fix the seeds, given how often each n-gram occurs in the corpus."""
        seeds = defaultdict(lambda: defaultdict(list))
        for k, item in enumerate(self.items):
            if len(item):
                n, wanted = self.plan(item)
                grams = gram_hashes(item, n).tolist()
                for at in rarest_seeds(np.array([counts.get(g, 0) for g in grams], float),
                                       n, wanted):
                    seeds[n][grams[at]].append((k, at))
        self.seeds = {n: dict(s) for n, s in seeds.items()}
        self.sorted = {n: np.array(sorted(s), np.uint64) for n, s in self.seeds.items()}

    def search(self, texts: list[str]) -> list[list[dict]]:
        """For each text the items it contains, with their best scores."""
        words, bounds = word_hashes(texts)
        found: list[dict[int, float]] = [{} for _ in texts]
        tried = set()
        for n, seeds in self.sorted.items():
            grams = gram_hashes(words, n)
            hits = members(grams, seeds)
            docs = np.searchsorted(bounds, hits, "right") - 1
            for at, doc in zip(hits.tolist(), docs.tolist()):
                for k, inner in self.seeds[n][int(grams[at])]:
                    item = self.items[k]
                    start = at - inner
                    # Seeds of one copy lie on nearly the same diagonal: align it once.
                    slack = int(self.max_edits * len(item)) + 1
                    if found[doc].get(k) == 1.0 or (doc, k, start) in tried:
                        continue
                    tried.add((doc, k, start))
                    low, high = max(bounds[doc], start - slack), start + len(item) + slack
                    score = similarity(item, words[low:min(high, bounds[doc + 1])])
                    if score >= 1 - 1.5 * self.max_edits - 1e-9:
                        found[doc][k] = max(score, found[doc].get(k, 0.0))
        return [[{"item_id": self.ids[k], "score": s} for k, s in sorted(f.items())]
                for f in found]


def members(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Positions of the values that occur in the sorted array ``wanted``."""
    # A table of the upper bits rules most values out before the exact search.
    table = np.zeros(1 << 20, bool)
    table[wanted >> np.uint64(44)] = True
    near = np.flatnonzero(table[values >> np.uint64(44)])
    at = np.minimum(np.searchsorted(wanted, values[near]), len(wanted) - 1)
    return near[wanted[at] == values[near]]


def count_grams(docs: DataFrame, text_col: str, grams: dict[int, np.ndarray]) -> dict[int, int]:
    """How often the n-grams occur in all documents; at most one row per n-gram returns."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for piece in text_slices(pdf["text"]):
                words, _ = word_hashes(pdf["text"].iloc[piece].tolist())
                for n, wanted in grams.items():
                    found = gram_hashes(words, n)
                    values, times = np.unique(found[members(found, wanted)], return_counts=True)
                    yield pd.DataFrame({"gram": values.astype(np.int64), "n": times})

    rows = docs.select(F.coalesce(text_col, F.lit("")).alias("text")).mapInPandas(
        count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    return dict(zip(rows["gram"].to_numpy(np.int64).astype(np.uint64).tolist(), rows["n"]))


def leak_finder(docs: DataFrame, items: DataFrame, text_col: str = "text",
                item_id_col: str = "item_id", item_text_col: str = "text",
                max_edits: float = 0.2, min_words: int = MIN_WORDS,
                block_items: int = BLOCK_ITEMS) -> Column:
    """A column for ``docs``: the test items found in each text, as an array of ``item_id`` and
    ``score`` (1 for a whole and unedited copy).

    Every copy in which at most ``max_edits`` of the item's words are replaced, dropped or added
    in between is found.  The items are sent to the executors in blocks of bounded size.

    Items of fewer than ``min_words`` words, such as a mere "Yes", stand in many texts by chance and are
    found nowhere.  Null and empty texts contain nothing; repeated items are each reported.
    """
    kind = dict(items.dtypes)[item_id_col]
    found = F.array().cast(f"array<struct<item_id {kind}, score double>>".replace(" ", ":", 0))
    rows = (r for r in items.select(item_id_col, F.coalesce(item_text_col, F.lit(""))).toLocalIterator()
            if len(word_hashes([r[1]])[0]) >= min_words)
    while block := [row for _, row in zip(range(block_items), rows)]:
        found = F.concat(found, _block_finder(docs, text_col, kind, block, max_edits))
    return found


def _block_finder(docs: DataFrame, text_col: str, kind: str, block: list,
                  max_edits: float) -> Column:
    index = ItemIndex([r[0] for r in block], [r[1] for r in block], max_edits)
    index.choose(count_grams(docs, text_col, index.grams()))
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf(f"array<struct<item_id: {kind}, score: double>>")
    def search(texts: pd.Series) -> pd.Series:
        out = [shared.value.search(texts.iloc[piece].tolist()) for piece in text_slices(texts)]
        return pd.Series([found for part in out for found in part], dtype=object)

    return search(F.coalesce(text_col, F.lit("")))


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
               text_col: str = "text", **options) -> DataFrame:
    """One row per document and test item found in it: the id, ``item_id`` and ``score``.

    Takes the options of ``leak_finder``.  Repeated documents are reported as often as they occur.
    """
    return docs.select(F.col(id_col), F.explode(
        leak_finder(docs, items, text_col, **options)).alias("leak")).select(id_col, "leak.*")
