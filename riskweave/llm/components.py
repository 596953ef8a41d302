"""Connected components of a link table, as a distributed union-find."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.session import materialize

#: In buckets of up to so many nodes all pairs are candidates from the start.
SMALL = 4


def _stars(pairs: DataFrame) -> DataFrame:
    """Adds ``root``, the least of ``u`` and its partners, to every pair.

    The minima are written first: the join then reads two plain tables, whose
    oversized partitions Spark can split when one node has very many partners.
    """
    least = materialize(pairs.groupBy("u").agg(F.min("v").alias("root")), "star_roots")
    return pairs.join(least, "u").withColumn("root", F.least("u", "root"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links(u, v)``.

    ``component`` is the smallest node that can be reached.  Each round hangs
    every node's larger partners on its smallest partner, then every node and
    its smaller partners on the smallest of them, until only stars are left.
    The number of rounds grows with the logarithm of the longest chain.  Node
    columns may have any type that Spark can order.
    """
    edges = materialize(
        links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
        "links",
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        hung = _stars(both).where("v > u").select(F.col("v").alias("u"), F.col("root").alias("v")).distinct()
        low = _stars(materialize(hung, "links"))
        edges = materialize(
            low.select("u", F.col("root").alias("v"))
            .union(low.select(F.col("v").alias("u"), F.col("root").alias("v")))
            .where("u <> v")
            .distinct(),
            "links",
        )
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct()
    )


def shared_buckets(members: DataFrame) -> DataFrame:
    """``members(bucket, node)`` of buckets with several nodes, and each bucket's ``size``."""
    members = members.repartition("bucket")
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return materialize(members.join(sizes, "bucket"), "buckets")


def _equal(a: str, b: str, length: int) -> Column:
    return sum((F.col(a)[k] == F.col(b)[k]).cast("int") for k in range(length))


def close_pairs(pairs: DataFrame, sketches: DataFrame, length: int, least_equal: int) -> DataFrame:
    """Those ``pairs(u, v)`` whose ``sketches(node, sketch)`` have so many equal numbers."""
    a, b = (sketches.select(F.col("node").alias(x), F.col("sketch").alias(f"{x}_sketch")) for x in "uv")
    return pairs.join(a, "u").join(b, "v").where(_equal("u_sketch", "v_sketch", length) >= least_equal).select("u", "v")


def _close(pairs: DataFrame, length: int, least_equal: int) -> DataFrame:
    """``(u, v)`` of pairs of different nodes ``own`` and ``other`` whose sketches have so many equal numbers."""
    pairs = pairs.where((F.col("own.node") != F.col("other.node")) & (_equal("own.sketch", "other.sketch", length) >= least_equal))
    return pairs.select(F.least("own.node", "other.node").alias("u"), F.greatest("own.node", "other.node").alias("v")).distinct()


def bucket_pairs(shared: DataFrame, sketches: DataFrame, length: int, least_equal: int) -> DataFrame:
    """Candidate pairs ``(u, v)`` of nodes in ``shared_buckets``, up to three a member.

    A bucket is sorted by ``sketches(node, sketch)``, arrays of ``length``
    numbers, and each member is paired with the first and with the two before
    it.  These are all pairs of up to ``SMALL`` nodes, and they connect nodes
    that are all alike; ``torn_buckets`` tells which buckets need more, and
    ``overlapping_pairs`` finds all that is missing there.  Pairs
    with fewer than ``least_equal`` equal numbers in their sketches are left out.
    """
    own = F.struct("node", "sketch")
    sorted_bucket = Window.partitionBy("bucket").orderBy("sketch", "node")
    others = F.array(F.first(own).over(sorted_bucket), *(F.lag(own, k).over(sorted_bucket) for k in (1, 2)))
    rows = shared.join(sketches, "node").select(own.alias("own"), others.alias("others"))
    return _close(rows.select("own", F.explode("others").alias("other")), length, least_equal)


def torn_buckets(shared: DataFrame, known: DataFrame) -> DataFrame:
    """``bucket``, ``node`` and ``part`` of large buckets whose nodes are in several of the ``known`` components."""
    placed = shared.where(F.col("size") > SMALL).join(known, "node", "left")
    placed = placed.select("bucket", "node", F.coalesce("component", "node").alias("part"))
    torn = placed.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    return materialize(placed.join(torn.select("bucket"), "bucket"), "torn_buckets")


def hub_pairs(torn: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``(u, v)`` of each node in ``torn_buckets`` and the most typical one of its bucket.

    That is the node whose ``items`` in ``sets(node, items)`` are the most
    common on average.  Variants of one original are most like it, so these
    few pairs join most of what belongs together.
    """
    items = sets.select("node", F.explode("items").alias("item"))
    uses = items.groupBy("item").agg(F.count("*").alias("uses"))
    typical = items.join(uses, "item").groupBy("node").agg(F.avg("uses").alias("typical"))
    hubs = torn.join(typical, "node").groupBy("bucket").agg(F.max(F.struct("typical", "node", "part")).alias("hub"))
    pairs = torn.join(hubs, "bucket").where("part <> hub.part")
    return pairs.select(F.least("node", "hub.node").alias("u"), F.greatest("node", "hub.node").alias("v")).distinct()


def overlapping_pairs(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(u, v)`` of ``sets(node, part, items)`` from different parts that may have this Jaccard similarity.

    No pair that reaches it is left out.  Such sets share so many items that,
    with each set's items in one common order, they already share one among
    the first ``1 - similarity`` of each, and enough can be shared from there
    on.  Rare items come first, so sets meet in what sets them apart from the
    crowd.  Items are distinct numbers.
    """
    items = sets.select("node", "part", F.size("items").alias("n"), F.explode("items").alias("item"))
    spread = items.groupBy("item").agg(F.count("*").alias("uses"), (F.min("part") < F.max("part")).alias("joins"))
    ranked = items.join(spread, "item").groupBy("node", "part", "n").agg(F.sort_array(F.collect_list(F.struct("uses", "item", "joins"))).alias("ranked"))
    # The small number keeps rounding from making a beginning one item too short.
    first = F.col("n") - F.ceil(F.col("n") * similarity - 1e-6) + 1
    starts = ranked.select("node", "part", "n", F.posexplode(F.slice("ranked", F.lit(1), first.cast("int"))).alias("before", "r"))
    starts = starts.where("r.joins").select("node", "part", "n", "r.item", (F.col("n") - F.col("before")).alias("left"))
    starts = materialize(starts, "rare_items")
    a, b = starts.alias("a"), starts.alias("b")
    apart = (F.col("a.item") == F.col("b.item")) & (F.col("a.node") < F.col("b.node")) & (F.col("a.part") != F.col("b.part"))
    # From the first item that both have, they share no more than either has left.
    enough = F.least("a.left", "b.left") >= (F.col("a.n") + F.col("b.n")) * (similarity / (1 + similarity)) - 1e-6
    return a.join(b, apart & enough).select(F.col("a.node").alias("u"), F.col("b.node").alias("v")).distinct()
