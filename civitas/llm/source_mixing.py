"""Temperature mixing of sources: how often each document appears in a training mix.

Token shares of the sources are raised to an exponent between 0 (all sources alike) and 1
(as they are).  The smallest exponent that respects a repetition limit, or the largest that reaches
a target entropy, is found by repeated interval cuts.  The resulting weights are realised as
passes over each source: every pass visits the source's blocks of documents in a new order,
and the last pass stops where the source's token budget ends.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitas.session import stored

BLOCK_DOCS = 1000
# Exponents tried per cut and cuts made: the interval shrinks by CUTS each time.
CUTS, ROUNDS = 32, 5


def word_count(text: Column) -> Column:
    """Words between single spaces and line breaks, at least one."""
    return F.length(text) - F.length(F.translate(text, " \n", "")) + 1


def source_totals(docs: DataFrame, source_col: str, tokens: Column) -> DataFrame:
    """Documents and tokens per source; a null source is a source of its own."""
    return docs.select(F.col(source_col).alias("source"), tokens.cast("long").alias("n")).groupBy(
        "source").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("tokens"))


def fit_exponent(totals: DataFrame, max_repeats: float | None = None,
                 target_entropy: float | None = None) -> float:
    """The exponent for the sources' token shares.

    With ``max_repeats`` the smallest exponent at which no source is repeated more than that
    often while every source is used whole; with ``target_entropy`` (a share of the maximum, 0 to
    1) the largest exponent whose weights reach it, or 0.  Both quantities are monotone in the
    exponent, and one small aggregate per cut evaluates them.
    """
    if (max_repeats is None) == (target_entropy is None):
        raise ValueError("give either max_repeats or target_entropy")
    corpus = totals.agg(F.sum("tokens").alias("all"), F.min("tokens").alias("least"),
                        F.max("tokens").alias("most"), F.count(F.lit(1)).alias("sources")).first()
    if not corpus["all"] or corpus["least"] == corpus["most"]:
        return 1.0
    share = F.col("tokens") / F.lit(float(corpus["all"]))
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tried = [low + (high - low) * k / CUTS for k in range(CUTS + 1)]
        if max_repeats is not None:
            spread = corpus["most"] / max(corpus["least"], 1)
            fits = [spread ** (1 - a) <= max_repeats for a in tried]
            k = next((k for k, ok in enumerate(fits) if ok), CUTS)
            low, high = tried[max(k - 1, 0)], tried[k]
        else:
            sums = totals.filter("tokens > 0").select(
                F.explode(F.array(*map(F.lit, tried))).alias("a"), share.alias("p")).groupBy(
                "a").agg(F.sum(F.pow("p", "a")).alias("z"),
                         F.sum(F.pow("p", "a") * F.log("p")).alias("s")).collect()
            needed = target_entropy * math.log(corpus["sources"])
            fits = {r["a"]: math.log(r["z"]) - r["a"] * r["s"] / r["z"] >= needed for r in sums}
            k = max((k for k, a in enumerate(tried) if fits[a]), default=0)
            low, high = tried[k], tried[min(k + 1, CUTS)]
    return high if max_repeats is not None else low


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", max_repeats: float | None = 2.0,
                target_entropy: float | None = None, budget_tokens: float | None = None,
                tokens: Column | None = None, seed: int = 0) -> DataFrame:
    """The training mix: every drawn copy of a document as a row, with all its columns.

    ``pass`` counts the passes over the source.  ``place`` (0 to 1) is the copy's place in
    its source's stream; sorting the mix by it interleaves the sources in their target weights.
    Both replace columns of these names.

    Without ``budget_tokens`` the mix is the smallest that holds every document of every source,
    so nothing is lost and small sources repeat.  With a budget each source ends within one block
    of its share.  ``tokens`` measures a document; by default its words.

    A document's place follows from its block's start and a hash, so no pass sorts documents: only
    the table of blocks, a thousandth of the rows, is ordered.

    A null text counts as one word and a null source is a source of its own; repeated
    rows are drawn together.  An empty table gives an empty mix.
    """
    measure = F.coalesce(word_count(F.col(text_col)), F.lit(1)) if tokens is None else tokens
    rows = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("source"),
                       measure.cast("long").alias("n"), F.col(id_col).alias("id"))
    totals = stored(source_totals(docs, source_col, measure), "source-totals")
    exponent = fit_exponent(totals, max_repeats, target_entropy)
    # Tokens a source gets per unit of weight; the largest need of any source covers all of them.
    power = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    scale = totals.agg((F.lit(float(budget_tokens)) / F.sum(power) if budget_tokens
                        else F.max(F.col("tokens") / power)).alias("scale")).first()["scale"]
    quotas = totals.filter("tokens > 0").select(
        F.col("source").alias("of"), "tokens", F.ceil(F.col("docs") / BLOCK_DOCS).alias("blocks"),
        (power * F.lit(scale or 0.0) * (1 + 1e-12)).alias("quota"))
    placed = rows.join(quotas, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "block", F.pmod(F.xxhash64(F.lit(seed), "id"), "blocks"))

    def shuffled(*cols: str) -> Column:
        return F.xxhash64(F.lit(seed + 1), *cols)

    blocks = placed.groupBy("of", "block").agg(
        F.sum("n").alias("block_n"), F.first("tokens").alias("all_n"), F.first("quota").alias("q"))
    order = Window.partitionBy("of", "pass").orderBy(shuffled("pass", "block"), "block")
    starts = blocks.withColumn("pass", F.explode(F.sequence(
        F.lit(0), F.greatest(F.ceil(F.col("q") / F.col("all_n")) - 1, F.lit(0)).cast("int")))
    ).withColumn("start", F.col("pass") * F.col("all_n") + F.sum("block_n").over(order)
                 - F.col("block_n")).groupBy(
        F.col("of").alias("b_of"), F.col("block").alias("b_block")).agg(
        F.first("block_n").alias("block_n"),
        F.collect_list(F.struct("pass", "start")).alias("passes"))
    unit = F.pmod(F.xxhash64(F.lit(seed + 2), "id", "at.pass"), F.lit(1 << 30)) / float(1 << 30)
    drawn = placed.join(starts, F.col("of").eqNullSafe(F.col("b_of"))
                        & (F.col("block") == F.col("b_block"))).select(
        "doc", "id", "quota", "block_n", F.explode("passes").alias("at")).withColumn(
        "place", (F.col("at.start") + unit * F.col("block_n")) / F.col("quota"))
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("pass", "place")]
    return drawn.filter("place < 1").select(*kept, F.col("at.pass").alias("pass"), "place")
