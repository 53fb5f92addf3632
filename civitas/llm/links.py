"""Groups of linked rows: connected components, and candidate pairs from shared buckets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.session import stored

# Nodes of a bucket that are compared one by one.
SMALL = 20
# Further leaders per round and larger bucket.
LEADERS = 16
# Further rounds with leaders stop at so few links; the rest is found by comparing all nodes.
FEW_LINKS = 1000
# Nodes of a larger bucket that meet as many others in one row.
BLOCK = 32
# Links that one task searches for components.
LINKS_PER_TASK = 250_000


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of the links (``a``, ``b``); the root is the smallest
    node of the component and has a row too.

    Alternates two steps until nothing moves: every node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows.  Each step is a grouped minimum and a join, and
    the number of rounds grows with the logarithm of the longest chain.
    """
    def sign(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())

    def edge(u: str, v: str) -> Column:
        return F.struct(F.col(u).alias("u"), F.col(v).alias("v"))

    edges = stored(links.filter("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = sign(edges)
    while True:
        # As many tasks as the links need, so that few links are not dealt out again and again.
        edges = edges.coalesce(1 + state[0] // LINKS_PER_TASK)
        both = edges.select(F.explode(F.array(edge("u", "v"), edge("v", "u"))).alias("e")).select("e.*")
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = both.filter("v > u").join(least, "u").select(
            F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(
            F.explode(F.array(edge("u", "m"), edge("v", "m"))).alias("e"))
        edges = stored(small.select("e.*").filter("u <> v").distinct(), "links")
        state, before = sign(edges), state
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select("v", "v").distinct())


def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups (``node``, ``root``) after further links (``a``, ``b``) between them.

    Only the roots of linked groups take part in the search, so a few links cost little.
    """
    ends = rooted(rooted(links, groups, "a", "a_root"), groups, "b", "b_root")
    joined = components(ends.select(F.col("a_root").alias("a"), F.col("b_root").alias("b")))
    moved = joined.select(F.col("node").alias("root"), F.col("root").alias("new_root"))
    return stored(groups.join(moved, "root", "left").select(
        "node", F.coalesce("new_root", "root").alias("root")).union(joined).distinct(), "groups")


def rooted(rows: DataFrame, groups: DataFrame, node: str, root: str) -> DataFrame:
    """The rows with the ``root`` of their ``node``; a node without a group is its own."""
    known = groups.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
    return rows.join(known, F.col(node) == F.col("_node"), "left").withColumn(
        root, F.coalesce("_root", node)).drop("_node", "_root")


def shared_buckets(members: DataFrame) -> DataFrame:
    """The (``bucket``, ``node``) rows of buckets with several nodes, with the bucket's smallest
    node as ``leader`` and its size ``n``."""
    # Dealt out once, for the sizes and for the join.
    members = members.repartition("bucket")
    sizes = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return stored(members.join(sizes, "bucket"), "buckets")


def near_pairs(left: Column, right: Column, test: Callable[[Column, Column], Column]) -> Column:
    """The pairs (``a``, ``b``) of a node of each array in different components whose sketches
    pass ``test``; the arrays hold (``node``, ``root``, ``sketch``)."""
    return F.flatten(F.transform(left, lambda x: F.transform(F.filter(
        right, lambda y: (x["root"] != y["root"]) & test(x["sketch"], y["sketch"])),
        lambda y: F.struct(x["node"].alias("a"), y["node"].alias("b")))))


def link_groups(shared: DataFrame, verify: Callable[[DataFrame], DataFrame], sketches: DataFrame,
                near: Callable[[Column, Column], Column],
                search: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Components (``node``, ``root``) of the nodes that share a bucket and pass ``verify``.

    ``shared`` comes from :func:`shared_buckets`; ``verify`` gets pairs (``a``, ``b``) and returns
    the true ones.  First every node is compared with the smallest node of its buckets, which joins
    nearly all of a group by few pairs per node.  After that only nodes in different
    components are compared: in buckets of up to ``SMALL`` nodes all of them, in larger ones the
    nodes outside the bucket's main component, first with further leaders, new ones each round, and
    once that finds few links with all nodes of the bucket.  So every link within a bucket counts.

    In larger buckets many nodes meet in one row, as two arrays of (``node``, ``root``, ``sketch``)
    with the ``sketch`` from ``sketches`` (``node``, ``sketch``).  ``near`` returns the pairs
    (``a``, ``b``) between them that are worth a ``verify``, as :func:`near_pairs` does.

    ``search`` can take over from the comparison with all nodes: it gets the members of the buckets with
    nodes outside their main component (``node``, ``root`` and whether it is a ``stray`` somewhere) and
    returns all pairs between components that may be links.
    """
    groups = components(stored(verify(shared.filter("node <> leader").select(
        F.col("node").alias("a"), F.col("leader").alias("b")).distinct()), "pairs"))
    few = rooted(shared.filter(F.col("n").between(3, SMALL)), groups, "node", "root")
    pairs = few.select("bucket", F.col("node").alias("a"), F.col("root").alias("a_root")).join(
        few.filter("node <> leader"), "bucket").filter(
        (F.col("a") > F.col("node")) & (F.col("a_root") != F.col("root"))).select(
        "a", F.col("node").alias("b"))
    many = shared.filter(F.col("n") > SMALL).select("bucket", "node", "n").join(sketches, "node")
    turn, last = 0, False
    while True:
        turn += 1
        rank = F.xxhash64("node", F.lit(turn))
        members = stored(rooted(many, groups, "node", "root"), "bucket-members")
        main = members.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("size")).groupBy(
            "bucket").agg(F.max_by("root", F.struct("size", "root")).alias("main_root"),
                          (F.sum("size") - F.max("size")).alias("strays")).filter("strays > 0")
        members = members.join(main, "bucket").withColumn("member", F.struct("node", "root", "sketch"))
        if last and search:
            more = stored(verify(search(members.groupBy("node", "root").agg(
                F.max(F.col("root") != F.col("main_root")).alias("stray")))), "pairs")
            return merged(groups, more) if more.count() else groups
        # Blocks by hash: both sides of a large bucket are dealt over many rows.
        parts = F.ceil(F.col("n") / BLOCK) if last else F.lit(1)
        strays = members.filter("root <> main_root").groupBy(
            "bucket", F.pmod(rank, F.ceil(F.col("strays") / BLOCK)).alias("slot")).agg(
            F.collect_list("member").alias("left"), F.first(parts).alias("parts")).withColumn(
            "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        if last:
            others = members.groupBy("bucket", F.pmod(rank, parts).alias("part")).agg(
                F.collect_list("member").alias("right"))
        else:
            # The leaders follow from the nodes alone, so buckets with the same nodes share them.
            others = members.groupBy("bucket", F.pmod(rank, F.lit(LEADERS)).alias("slot")).agg(
                F.min_by("member", rank).alias("member")).groupBy("bucket").agg(
                F.collect_list("member").alias("right")).withColumn("part", F.lit(0).cast("long"))
        apart = strays.join(others, ["bucket", "part"]).select(
            F.explode(near("left", "right")).alias("pair")).select(
            F.greatest("pair.a", "pair.b").alias("a"), F.least("pair.a", "pair.b").alias("b"))
        if turn == 1:
            apart = apart.union(pairs)
        more = stored(verify(apart.distinct()), "pairs")
        found = more.count()
        if found:
            groups = merged(groups, more)
        if last:
            return groups
        last = found < FEW_LINKS
