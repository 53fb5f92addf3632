"""Merkle manifest of a dataset: a root over all rows, and for every row the proof that leads there.

Rows are leaves.  Within each part of the dataset they are ordered, and every ``fanout`` consecutive
nodes become one node of the next level until a single one remains, the part's root.  The parts'
roots form the top of the tree in the same way.

The tree is built by a butterfly exchange.  Leaves are dealt into aligned blocks, and each block
hashes its own subtree.  Then the blocks swap roots: in every round a block hears one block of each
neighbouring subtree, and hashes the common ancestor itself.  All blocks of a subtree know its root,
so questions spread evenly over them, and after the last round every block holds all the siblings
above it; nothing has to be passed down again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.operators.positions import numbered
from civitas.session import stored

FANOUT = 8
# Levels that a block of leaves hashes alone: a block has fanout ** LEVELS leaves.
LEVELS = 4
# The siblings of a node, joined, before and after it.
SIBLINGS = "array<struct<left: string, right: string>>"


def digest(*parts: Column) -> Column:
    """SHA-256, in lower-case hex digits, of the parts joined together."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in UTF-8 bytes, a colon and the value; ``-`` if null."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return digest(*map(field, values))


def subtree(leaves: Column, count: Column, fanout: int, levels: int) -> Column:
    """The levels of a block's subtree, leaves first; a level is left out once the whole part, of
    ``count`` leaves, has a single node."""
    def grow(built: Column, below: Column) -> Column:
        last = F.element_at(built, -1)
        runs = F.sequence(F.lit(0), F.ceil(F.size(last) / fanout).cast("int") - 1)
        above = F.transform(runs, lambda i: digest(F.array_join(
            F.slice(last, i * fanout + 1, fanout), "")))
        return F.when(count > below, F.concat(built, F.array(above))).otherwise(built)

    return F.aggregate(F.array(*[F.lit(fanout ** k) for k in range(levels)]), F.array(leaves), grow)


def exchange(nodes: DataFrame, fanout: int) -> DataFrame:
    """Every node (``part``, ``place``, ``count``, ``digest``) with its ``siblings`` on each level
    above, and ``digest`` replaced by the part's root."""
    nodes = stored(nodes.withColumn("siblings", F.array().cast(SIBLINGS)), "merkle-nodes")
    widest = nodes.agg(F.max("count")).first()[0] or 0
    place, count, span = F.col("place"), F.col("count"), 1
    while span < widest:
        # One node of each subtree below the common ancestor; all nodes of a subtree know its root.
        start = place - place % (span * fanout) + F.col("turn") * span
        asked = nodes.filter(count > span).select("part", "place", "count", F.explode(
            F.sequence(F.lit(0), F.lit(fanout - 1))).alias("turn")).filter(start < count).select(
            "part", "place", "turn",
            (start + place % F.least(F.lit(span), count - start)).alias("peer"))
        heard = asked.join(nodes.select("part", place.alias("peer"), "digest"), ["part", "peer"]).groupBy(
            "part", "place").agg(F.sort_array(F.collect_list(F.struct("turn", "digest"))).alias("heard"))
        own = F.floor(place / span) % fanout

        def joined(keep) -> Column:
            return F.array_join(F.transform(F.filter("heard", keep), lambda h: h["digest"]), "")

        nodes = stored(nodes.join(heard, ["part", "place"], "left").select(
            "part", "place", "count",
            F.when(F.col("heard").isNull(), F.col("digest")).otherwise(
                digest(joined(lambda h: F.lit(True)))).alias("digest"),
            F.when(F.col("heard").isNull(), F.col("siblings")).otherwise(F.concat("siblings", F.array(
                F.struct(joined(lambda h: h["turn"] < own).alias("left"),
                         joined(lambda h: h["turn"] > own).alias("right"))))).alias("siblings")),
            "merkle-nodes")
        span *= fanout
    return nodes


def manifest(rows: DataFrame, leaf: Column, claim: Column, part_col: str = "lang",
             id_col: str = "doc_id", fanout: int = FANOUT, levels: int = LEVELS) -> DataFrame:
    """One row per input row: its id, ``leaf``, the roots of its part (``subroot``) and of the dataset
    (``root``), ``proof_sha256`` over all siblings from the leaf to the root, and what follows if
    ``claim`` is taken for the leaf: ``folded_root``, and whether it is the root (``verified``).

    Parts are ordered by their UTF-8 bytes, the one of null first.  Rows of a part are ordered by id,
    null first, and rows of one id by leaf.  A part with a single row has its leaf for a root, and a
    proof without siblings is the digest of an empty text.  An empty table gives an empty result;
    other columns are ignored.
    """
    part = F.col(part_col).cast("string")
    leaves = stored(rows.select(
        F.coalesce(F.concat(F.lit("="), part), F.lit("")).alias("part"), F.col(id_col).alias("id"),
        leaf.alias("leaf"), claim.alias("claim")).withColumn(
        # Tells repeated rows apart, so that they spread over tasks as well.
        "copy", F.monotonically_increasing_id()), "leaves")
    size = fanout ** levels
    blocks = numbered(leaves, ["id", "leaf", "copy"], ["part"]).groupBy(
        "part", F.floor(F.col("place") / size).alias("place"), F.col("count").alias("leaves")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("place").alias("at"), "id", "leaf", "claim"))
                     ).alias("members"))
    blocks = stored(blocks.select(
        "part", "place", F.ceil(F.col("leaves") / size).alias("count"),
        F.transform("members", lambda m: F.struct(m["id"].alias("id"), m["claim"].alias("claim"))
                    ).alias("claims"),
        subtree(F.transform("members", lambda m: m["leaf"]), F.col("leaves"), fanout, levels
                ).alias("levels")), "leaf-blocks")
    nodes = exchange(blocks.select("part", "place", "count", F.element_at(
        F.element_at("levels", -1), 1).alias("digest")), fanout)
    subroots = nodes.filter("place = 0").select(
        F.lit("").alias("part"), F.col("part").alias("of"), F.col("digest").alias("subroot"))
    tops = stored(numbered(subroots, ["of"], ["part"]), "subroots")
    roots = tops.join(exchange(tops.select("part", "place", "count", F.col("subroot").alias("digest")),
                               fanout), ["part", "place"]).select(
        F.col("of").alias("part"), "subroot", F.col("digest").alias("root"),
        F.col("siblings").alias("top"))

    def beside(k: int, i: Column) -> Column:
        """Siblings of the node over leaf ``i`` on level ``k`` of the block."""
        at = F.floor(i / fanout ** k).cast("int")
        row, run = F.get("levels", F.lit(k)), at % fanout
        return F.when(F.size("levels") > k + 1, F.struct(
            F.array_join(F.slice(row, at - run + 1, run), "").alias("left"),
            F.array_join(F.slice(row, at + 2, fanout - 1 - run), "").alias("right")))

    paths = F.transform("claims", lambda m, i: F.struct(
        m["id"].alias("id"), F.get(F.get("levels", F.lit(0)), i).alias("leaf"), m["claim"].alias("claim"),
        F.concat(F.array_compact(F.array(*[beside(k, i) for k in range(levels)])), F.col("siblings"),
                 F.col("top")).alias("path")))
    proofs = F.transform(paths, lambda p: F.struct(
        p["id"].alias(id_col), p["leaf"].alias("leaf"),
        digest(F.array_join(F.transform(p["path"], lambda s: F.concat(s["left"], s["right"])), "")
               ).alias("proof_sha256"),
        F.aggregate(p["path"], p["claim"], lambda node, s: digest(s["left"], node, s["right"])
                    ).alias("folded_root")))
    # Roots meet the small nodes first: large blocks are never dealt out by part alone.
    above = nodes.select("part", "place", "siblings").join(roots, "part")
    return blocks.join(above, ["part", "place"]).select("subroot", "root", F.inline(proofs)).select(
        id_col, "leaf", "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
