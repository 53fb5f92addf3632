"""Repeated passages: find every long string that occurs twice anywhere in the corpus.

Each string of the wanted length contains at least one seed, a shorter string chosen by the text
around it alone, so two copies of the string have the same seed at the same place.  Passages are
gathered and aligned by their seeds, and equal passages are merged.  The aligned passages of a seed
are indexed by a run-length Burrows-Wheeler transform: column by column from the right, the
passages are kept in the order of the text that follows, and the characters before them form runs.
Inside a run the match with the neighbouring passage simply grows by one; only at the ends of runs is
it worked out anew.  The match lengths stream out column by column and mark the long matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.llm.text import mix, text_slices
from civitas.session import stored

LENGTH = 400
SEED = 128
# Characters of passages indexed at once.
BLOCK_BYTES = 4_000_000
# Seeds with more occurrences are spread over tasks by the strings around them.
FREQUENT = 50_000
_BASE = 0x9E3779B97F4A7C15
_PAD = 256


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by prefix and suffix minima of blocks."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def seeds(texts: list[bytes], length: int = LENGTH, seed: int = SEED
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seeds of all texts: text number, start byte and hash.

    Every string of ``length`` bytes within a text contains one: the leftmost of its
    ``seed``-byte strings with the smallest hash.
    """
    ends = np.cumsum([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    empty = np.empty(0, np.int64)
    if len(data) < length:
        return empty, empty, empty
    powers, inverse = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers[:-1], out=sums[1:])
    hashes = mix((sums[seed:] - sums[:-seed]) * inverse[:len(data) - seed + 1])
    place = np.arange(len(hashes), dtype=np.uint64)
    low = np.uint64(0xFFFFFFFF)
    least = sliding_minimum((hashes & ~low) | place, length - seed + 1) & low
    starts = np.arange(len(least))
    inside = starts + length <= ends[np.searchsorted(ends, starts, "right")]
    at = np.unique(least[inside]).astype(np.int64)
    text = np.searchsorted(ends, at, "right")
    return text, at - (ends[text] - np.array([len(t) for t in texts])[text]), hashes[at].view(
        np.int64)


_tables: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64; kept for the next call."""
    if len(_tables.get("powers", ())) < n:
        for name, base in (("powers", _BASE), ("inverse", pow(_BASE, -1, 1 << 64))):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _tables[name] = np.cumprod(table)
    return _tables["powers"][:n], _tables["inverse"][:n]


def matching_starts(passages: np.ndarray, group: np.ndarray, length: int,
                    columns: int) -> np.ndarray:
    """Which strings of ``length`` symbols that start in the first ``columns`` columns occur at the
    same column of another row of the same group.

    ``passages`` holds the aligned rows, sorted by ``group``; ``_PAD`` marks places without text.
    """
    n, width = passages.shape
    found = np.zeros((n, columns), bool)
    # Rows in the order of the text that follows, and the match of each with the row before it.
    order, match = np.arange(n), np.zeros(n, np.int32)
    columnwise = np.ascontiguousarray(passages.T)
    for column in range(width - 1, -1, -1):
        symbol = columnwise[column][order]
        run = group[order] * (_PAD + 1) + symbol
        moved = np.argsort(run, kind="stable")
        sorted_run = run[moved]
        same = np.r_[False, sorted_run[1:] == sorted_run[:-1]] & (symbol[moved] != _PAD)
        new = np.zeros(n, np.int32)
        inner = same & (np.diff(moved, prepend=-2) == 1)
        new[inner] = match[moved[inner]] + 1
        ends = np.flatnonzero(same & ~inner)
        if len(ends):
            # Where a run begins, the match reaches as far as the least one since the last such row.
            spans = np.stack([moved[ends - 1] + 1, moved[ends] + 1], 1).ravel()
            new[ends] = np.minimum.reduceat(np.append(match, 0), spans)[::2] + 1
        order, match = order[moved], new
        if column < columns:
            long = match >= length
            found[order[long], column] = True
            found[order[np.flatnonzero(long) - 1], column] = True
    return found


def runs(flags: np.ndarray, start: int) -> list[dict]:
    """First and last place of every run of true flags, counted from ``start``."""
    edges = np.flatnonzero(np.diff(np.r_[0, flags.astype(np.int8), 0])).reshape(-1, 2)
    return [{"first": int(a) + start, "last": int(b) - 1 + start} for a, b in edges]


def aligned(passages: list[bytes], before: np.ndarray, lead: int, width: int) -> np.ndarray:
    """Passages as rows of symbols whose seeds start at column ``lead``."""
    rows = np.full((len(passages), width), _PAD, np.int16)
    for row, passage, b in zip(rows, passages, before):
        row[lead - b:lead - b + len(passage)] = np.frombuffer(passage, np.uint8)
    return rows


def texts_with_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       length: int = LENGTH, seed: int = SEED,
                       frequent: int = FREQUENT) -> DataFrame:
    """The texts in which a string starts that occurs more than once: their ``row`` key, ``data``
    bytes, and an array ``found`` of ``first`` and ``last`` start bytes.

    ``length`` is in UTF-8 bytes.  Strings may overlap and may repeat within one document, and never
    cross documents.
    """
    lead = length - seed
    width, columns = lead + length, lead + 1
    rows = docs.select(_row_key(id_col, text_col).alias("row"),
                       F.encode(F.coalesce(text_col, F.lit("")), "UTF-8").alias("data"))

    def find_seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for piece in text_slices(pdf["data"], 500_000):
                part = pdf.iloc[piece]
                text, start, value = seeds(part["data"].tolist(), length, seed)
                yield pd.DataFrame({"row": part["row"].to_numpy()[text], "start": start,
                                    "seed": value})

    every = stored(rows.mapInPandas(find_seeds, "row long, start long, seed long"), "seeds")
    counts = every.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    chosen = every.join(counts, "seed").groupBy("row").agg(F.collect_list(F.struct(
        "start", "seed", (F.col("n") > frequent).alias("frequent"))).alias("seeds"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row, data, found in zip(pdf["row"], pdf["data"], pdf["seeds"]):
                starts = np.array([s["start"] for s in found])
                before = np.minimum(starts, lead)
                yield pd.DataFrame({
                    "row": row, "start": starts, "seed": [s["seed"] for s in found],
                    "frequent": [s["frequent"] for s in found], "before": before,
                    "passage": [data[s - b:s + length] for s, b in zip(starts, before)]})

    # The passages are cut from these texts twice, for the index and for the way back from it.
    texts = stored(rows.join(chosen.hint("merge"), "row"), "texts-with-seeds")
    passages = texts.mapInPandas(
        cut, "row long, start long, seed long, frequent boolean, before int, passage binary"
    ).withColumn("content", F.xxhash64("before", "passage"))
    merged = passages.groupBy("seed", "frequent", "before", "passage", "content").agg(
        F.count(F.lit(1)).alias("copies"))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for pdf in batches:
            held.append(pdf)
            if sum(len(h) for h in held) * width < BLOCK_BYTES:
                continue
            block = pd.concat(held)
            last = block["seed"] == block["seed"].iloc[-1]
            held = [block[last]]
            if not last.all():
                yield mark(block[~last])
        if held:
            yield mark(pd.concat(held))

    def mark(block: pd.DataFrame) -> pd.DataFrame:
        group = block["seed"].to_numpy()
        group = np.cumsum(np.r_[0, group[1:] != group[:-1]])
        before = block["before"].to_numpy()
        sizes = block["passage"].str.len().to_numpy()
        found = np.zeros((len(block), columns), bool)
        several = np.bincount(group)[group] > 1
        if several.any():
            found[several] = matching_starts(
                aligned(block["passage"][several].tolist(), before[several], lead, width),
                group[several], length, columns)
        # A passage with copies repeats as a whole.
        place = np.arange(columns)
        found |= ((block["copies"].to_numpy() > 1)[:, None] & (place >= (lead - before)[:, None])
                  & (place + length <= (lead - before + sizes)[:, None]))
        return _marks(block, found, lead)

    marks = merged.filter("not frequent").repartition("seed").sortWithinPartitions(
        "seed").mapInPandas(index, _MARKS)
    places = marks.union(_frequent_marks(merged.filter("frequent"), length, lead))
    places = stored(places, "repeated-strings")
    found = passages.select("row", "start", "seed", "content").join(
        places, ["seed", "content"]).select("row", F.explode(F.transform("found", lambda r: F.struct(
            (r["first"] + F.col("start")).alias("first"),
            (r["last"] + F.col("start")).alias("last")))).alias("r")).groupBy("row").agg(
        F.collect_set("r").alias("found"))
    return texts.select("row", "data").join(found, "row")


_MARKS = "seed long, content long, found array<struct<first int, last int>>"


def _marks(block: pd.DataFrame, found: np.ndarray, lead: int) -> pd.DataFrame:
    any_found = found.any(1)
    return pd.DataFrame({
        "seed": block["seed"].to_numpy()[any_found],
        "content": block["content"].to_numpy()[any_found],
        "found": [runs(f, -lead) for f in found[any_found]]})


def _frequent_marks(merged: DataFrame, length: int, lead: int) -> DataFrame:
    """The same marks for seeds with very many occurrences: their strings are counted one by one
    over all tasks, so no task gathers the passages of a seed."""
    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for r in pdf.itertuples():
                data = np.frombuffer(r.passage, np.uint8)
                n = len(data) - length + 1
                if n <= 0:
                    continue
                powers, inverse = _powers(len(data) + 1)
                sums = np.r_[np.uint64(0), np.cumsum((data + np.uint64(1)) * powers[:-1])]
                yield pd.DataFrame({
                    "seed": r.seed, "content": r.content, "copies": r.copies,
                    "place": np.arange(n) - r.before,
                    "string": mix((sums[length:] - sums[:-length]) * inverse[:n]).view(np.int64)})

    each = merged.mapInPandas(
        strings, "seed long, content long, copies long, place int, string long")
    @F.pandas_udf("array<struct<first int, last int>>")
    def joined(places: pd.Series) -> pd.Series:
        return pd.Series([runs(np.bincount(p - p.min()) > 0, int(p.min())) for p in places])

    repeated = each.groupBy("seed", "place", "string").agg(F.sum("copies").alias("n")).filter(
        "n > 1").drop("n")
    # Neighbouring places become one range, as each range is a row for every copy of the passage.
    return each.join(repeated, ["seed", "place", "string"]).groupBy("seed", "content").agg(
        F.collect_set("place").alias("places")).select("seed", "content", joined("places").alias("found"))


def _row_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.coalesce(text_col, F.lit("")))


def covered(found: list, size: int, length: int) -> np.ndarray:
    """Start and end byte of the maximal runs covered by the strings starting in the ranges."""
    change = np.zeros(size + 1, np.int64)
    for r in found:
        change[r["first"]] += 1
        change[r["last"] + length] -= 1
    inside = np.cumsum(change[:-1]) > 0
    return np.flatnonzero(np.diff(np.r_[0, inside.astype(np.int8), 0])).reshape(-1, 2)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length: int = LENGTH, output: Callable[[Column], Column] = lambda data: data,
                   **options) -> DataFrame:
    """One row per document with what is left when every repeated string of ``length`` bytes is
    removed: ``n_bytes`` of the text, ``n_removed``, ``n_spans`` (maximal removed runs), their
    ``spans`` and ``kept``, the remaining bytes.

    Every occurrence goes, the first too.  ``output`` is applied to the remaining bytes where they
    are made; a hash, for instance, then moves instead of the text.

    A null text counts as empty.  Rows that repeat both id and text are one document: each is
    reported, and they don't make each other's text repeated.  An empty table gives an empty
    result; other columns are ignored.
    """
    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row, data, found in zip(pdf["row"], pdf["data"], pdf["found"]):
                spans = covered(found, len(data), length)
                edges = [0, *spans.ravel().tolist(), len(data)]
                left = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((row, len(data) - len(left), len(spans),
                            [{"start": int(a), "end": int(b)} for a, b in spans], left))
            yield pd.DataFrame(out, columns=["row", "n_removed", "n_spans", "spans", "left"])

    spans = "array<struct<start long, end long>>"
    # Rows that repeat a document find the same result.
    changed = texts_with_repeats(docs, id_col, text_col, length, **options).mapInPandas(
        remove, f"row long, n_removed long, n_spans long, spans {spans}, left binary").select(
        "row", "n_removed", "n_spans", "spans", output(F.col("left")).alias("left")
    ).dropDuplicates(["row"])
    data = F.encode(F.coalesce(text_col, F.lit("")), "UTF-8")
    return docs.select(F.col(id_col), _row_key(id_col, text_col).alias("row"), F.octet_length(
        data).cast("long").alias("n_bytes"), output(data).alias("whole")).join(
        changed, "row", "left").select(
        id_col, "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("spans", F.array().cast(spans)).alias("spans"),
        F.when(F.col("n_removed").isNull(), F.col("whole")).otherwise(F.col("left")).alias("kept"))
