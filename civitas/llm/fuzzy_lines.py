"""Fuzzy line deduplication: keep one of all lines that are equal up to small edits.

Lines are normalised to lower-case words and numbers, and get a SimHash fingerprint of their words'
parts.  Different lines meet when they agree in a block of the fingerprint and in the word that was
sampled for this block; a pair counts as equal when its edit similarity is high enough.  Everything
runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.llm.links import link_groups, near_pairs, shared_buckets
from civitas.session import stored

# Bit counters share a long, three at a time: sums up to two million parts stay apart.
LANES, LANE_BITS = 3, 21
BITS = LANES * LANE_BITS
# A word's parts: three letters each, the last one takes the rest.  A wrong letter changes one part.
PARTS, PART_LETTERS = 4, 3
# Lines of fewer words, or of longer ones on average, are taken as pairs of letters: short lines,
# and scripts without spaces.
FEWEST_WORDS, LONGEST_MEAN = 5, 15
# Lines with more fingerprint bits apart are not compared: unrelated ones differ in half of all bits,
# similar ones in less than a third.
FAR_APART = 27
# In longer lines the edits are counted in words, as the work grows with the square of the length.
LONG_LINE = 2000


def line_table(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """Lines of at least ``min_words`` words: ``doc``, ``line`` number, normal form and its key.

    The normal form has the line's words and numbers in lower case with one space between them;
    other signs are dropped.
    """
    text = F.regexp_replace(F.lower(F.coalesce(text_col, F.lit(""))), r"[^\p{L}\p{M}\p{N}\n]+", " ")
    lines = docs.select(F.col(id_col).alias("doc"), F.posexplode(F.split(text, "\n")).alias(
        "line", "words")).select("doc", "line", F.trim("words").alias("norm"))
    return lines.filter(F.substring_index("norm", " ", min_words - 1) != F.col("norm")).select(
        "doc", "line", "norm", F.xxhash64("norm").alias("node"))


def fingerprints(texts: DataFrame, blocks: int) -> DataFrame:
    """SimHash of each line (``node``, ``norm``) and its ``keys``, one for each block of bits.

    A key also holds a word, the one with the earliest of random times, which longer words tend to
    have.  Each block draws its own, so no single edit keeps two lines apart.
    """
    split = F.split("norm", " ")
    units = F.when((F.size(split) < FEWEST_WORDS) | (F.length("norm") > LONGEST_MEAN * F.size(split)),
                   F.regexp_extract_all("norm", F.lit("(?=(..))"), F.lit(1))).otherwise(split)

    def part(i: int) -> Column:
        letters = PART_LETTERS if i < PARTS - 1 else 1 << 30
        return F.when(F.length("word") > PART_LETTERS * i, F.xxhash64(
            F.substring("word", PART_LETTERS * i + 1, letters), F.lit(i))).otherwise(F.lit(0))

    words = texts.select("node", F.explode(units).alias("word")).select(
        "node", F.xxhash64("word").alias("h"), F.length("word").alias("n"),
        *[part(i).alias(f"part{i}") for i in range(PARTS)])

    def time(k: int) -> Column:
        return -F.log((F.shiftrightunsigned(F.xxhash64("h", F.lit(k)), 11) + 0.5) / (1 << 53)) / F.col("n")

    # Every 21st bit of a hash, each at the foot of its own counter.
    feet = F.lit(sum(1 << LANE_BITS * i for i in range(LANES)))
    sums = words.groupBy("node").agg(
        F.sum(F.least(F.ceil(F.col("n") / PART_LETTERS), F.lit(PARTS))).alias("parts"),
        *[F.try_sum(reduce(add, [F.shiftrightunsigned(f"part{i}", k).bitwiseAND(feet)
                                 for i in range(PARTS)])).alias(f"lane{k}") for k in range(LANE_BITS)],
        *[F.min(time(k)).alias(f"sample{k}") for k in range(blocks)])

    def bit(i: int) -> Column:
        count = F.shiftrightunsigned(F.col(f"lane{i % LANE_BITS}"), i - i % LANE_BITS).bitwiseAND(
            F.lit((1 << LANE_BITS) - 1).cast("long"))
        return F.shiftleft((count * 2 > F.col("parts")).cast("long"), i)

    edges = [BITS * k // blocks for k in range(blocks + 1)]
    return sums.withColumn("simhash", reduce(Column.bitwiseOR, map(bit, range(BITS)))).select(
        "node", "simhash", F.array(*[F.xxhash64(f"sample{k}", F.lit(k), F.shiftrightunsigned(
            "simhash", a).bitwiseAND(F.lit((1 << (b - a)) - 1).cast("long")))
            for k, (a, b) in enumerate(zip(edges, edges[1:]))]).alias("keys"))


def words_as_letters(norm: Column) -> Column:
    """The line with one letter in place of each word, the same for equal words."""
    return F.decode(F.unhex(F.array_join(F.transform(F.split(norm, " "), lambda w: F.hex(
        F.pmod(F.xxhash64(w), F.lit(20_000)) + 0x4E00)), "")), "UTF-16BE")


def duplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    min_similarity: float = 0.8, max_distance: int = 9,
                    min_words: int = 5) -> DataFrame:
    """The lines to drop: document id, ``line`` number from 0, and the occurrence that stays
    (``kept_doc``, ``kept_line``), the first of its group by document id and line.

    Two lines are linked when their edit similarity (1 less the edit distance over the longer
    length) reaches ``min_similarity`` and they meet: in one of ``max_distance + 1`` blocks of their
    fingerprints, as any two at most ``max_distance`` bits apart share, together with the word sampled
    for it.  Edits are letters, or words where a line is longer than ``LONG_LINE`` letters.  Groups are
    the connected lines.

    Lines with fewer than ``min_words`` words are left alone, so null and empty texts lose
    nothing.  Repeated rows of one document count as one occurrence of each line.
    An empty table gives an empty result; other columns are ignored.
    """
    lines = line_table(docs, id_col, text_col, min_words)
    # Dealt out by line once: the fingerprints are summed and joined where the texts lie.
    texts = lines.groupBy("node").agg(F.first("norm").alias("norm"))
    marks = stored(fingerprints(texts, max_distance + 1).join(texts, "node"), "line-fingerprints")
    shared = shared_buckets(marks.select(F.explode("keys").alias("bucket"), "node"))
    # Most lines meet no other and are not needed from here on.
    met = stored(marks.join(shared.select("node").distinct(), "node", "left_semi").select(
        "node", "simhash", F.length("norm").alias("length"), "norm"), "met-lines")
    brief = met.select("node", F.struct("simhash", "length").alias("sketch"))
    full = met.select("node", F.struct("simhash", "length", "norm").alias("sketch"))

    def allowed(x: Column, y: Column) -> Column:
        """Edits between lines of these lengths."""
        return F.floor(F.greatest(x, y) * (1 - min_similarity) + 1e-9).cast("int")

    def close(x: Column, y: Column) -> Column:
        """Whether fingerprints and lengths leave room for similar lines."""
        apart = F.bit_count(x["simhash"].bitwiseXOR(y["simhash"])) <= FAR_APART
        even = F.abs(x["length"] - y["length"]) <= allowed(x["length"], y["length"])
        return apart & (even | (F.greatest(x["length"], y["length"]) > LONG_LINE))

    def few_edits(x: Column, y: Column) -> Column:
        # The distance is only worked out as far as it may go.
        return F.call_function("levenshtein", x, y, allowed(F.length(x), F.length(y))) >= 0

    def similar(x: Column, y: Column) -> Column:
        return close(x, y) & F.when(
            F.greatest(x["length"], y["length"]) > LONG_LINE,
            few_edits(words_as_letters(x["norm"]), words_as_letters(y["norm"]))).otherwise(
            few_edits(x["norm"], y["norm"]))

    def verify(pairs: DataFrame) -> DataFrame:
        # Fingerprints and lengths rule out most pairs, before any text is moved.
        for sketches, test in ((brief, close), (full, similar)):
            pairs = pairs.join(sketches.toDF("a", "x"), "a").join(sketches.toDF("b", "y"), "b").filter(
                test(F.col("x"), F.col("y"))).select("a", "b")
        return pairs

    groups = link_groups(shared, verify, full, lambda left, right: near_pairs(left, right, similar))
    places = lines.select("doc", "line", "node").distinct().join(
        groups, "node", "left").select("doc", "line", F.coalesce("root", "node").alias("root"))
    firsts = places.groupBy("root").agg(F.min(F.struct("doc", "line")).alias("kept"),
                                        F.count(F.lit(1)).alias("n")).filter("n > 1")
    return places.join(firsts, "root").filter(
        ~F.struct("doc", "line").eqNullSafe(F.col("kept"))).select(
        F.col("doc").alias(id_col), "line", F.col("kept.doc").alias("kept_doc"),
        F.col("kept.line").alias("kept_line"))


def drop_lines(docs: DataFrame, lines: DataFrame, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """The documents without the given lines (id and ``line`` number)."""
    dropped = lines.groupBy(F.col(id_col).alias("_of")).agg(F.collect_set("line").alias("_lines"))
    text = F.when(F.col("_lines").isNull(), F.col(text_col)).otherwise(F.array_join(F.filter(
        F.split(text_col, "\n"), lambda _, i: ~F.array_contains("_lines", i)), "\n"))
    return docs.join(dropped, F.col(id_col) == F.col("_of"), "left").withColumn(
        text_col, text).select(docs.columns)
