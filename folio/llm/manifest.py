"""A Merkle tree over the records of a table, with a proof for every record.

A record's leaf is a digest of its fields. Leaves of one part stand in key order, and runs of ``FAN``
consecutive nodes are hashed to their parent until one node is left, the part's root. The roots of all
parts form a tree in the same way, whose root identifies the whole table. A record's proof holds the
siblings of every node on its way up; with them, anybody can recompute the root from the record alone.

Proofs are found by pointer jumping: every node above the leaves starts with its siblings, the way to its
parent. Each self-join appends the way of the ancestor reached so far, which doubles the distance, until all
reach the root. Leaves are many and share the way of their parent, which each takes at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.text import store

FAN = 16


def spelled(field: Column) -> Column:
    text = field.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def record_digest(*fields: Column) -> Column:
    """SHA-256 in hex of a record: for each field ``-`` if it is null, else its length in bytes, ``:`` and its text."""
    return F.sha2(F.concat(*map(spelled, fields)), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to with the siblings in ``proof``."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 in hex of all siblings in ``proof``, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def numbered(rows: DataFrame, part: str, *order: str) -> DataFrame:
    """``rows`` with ``place``, counted from 0 by ``order`` in each part, and ``width``, the rows of the part.

    Nulls come first. No task holds a whole part: rows are dealt by ranges, and only the counts of each part
    in each range are added up.
    """
    keys = [F.col(part), *map(F.col, order)]
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(ranges, *keys).sortWithinPartitions(*keys)
    # stored, so that all readers see the same ranges
    ranged = store(ranged.withColumn("range", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()))
    held = ranged.groupBy(part, "range").agg(F.count("*").alias("held"), F.min("row").alias("first"))
    sofar = Window.partitionBy(part).orderBy("range")
    held = held.withColumn("start", F.sum("held").over(sofar) - F.col("held"))
    held = held.withColumn("width", F.sum("held").over(Window.partitionBy(part)))
    held = held.select(F.col(part).alias("counted"), "range", (F.col("start") - F.col("first")).alias("shift"), "width")
    joined = ranged.join(held, ranged[part].eqNullSafe(held["counted"]) & (ranged["range"] == held["range"]))
    return joined.withColumn("place", F.col("row") + F.col("shift")).select(*rows.columns, "place", "width")


def runs(nodes: DataFrame, *others: str) -> DataFrame:
    """Parents of ``nodes`` (``part, level, place, width, node, digest``) with their children and the ``others`` of each.

    A node that is alone in its part stays as it is.
    """
    child = F.struct("place", "node", "digest", *others)
    found = nodes.groupBy("part", "level", F.floor(F.col("place") / FAN).alias("above"), "width")
    by_place = lambda x, y: (x["place"] - y["place"]).cast("int")
    found = found.agg(F.array_sort(F.collect_list(child), by_place).alias("children"))
    hashed = F.sha2(F.array_join("children.digest", ""), 256)
    return found.select(
        "part",
        (F.col("level") + 1).alias("level"),
        F.col("above").alias("place"),
        F.ceil(F.col("width") / FAN).alias("width"),
        F.concat_ws("/", F.col("level") + 1, "above", spelled(F.col("part"))).alias("node"),
        F.when(F.col("width") == 1, F.col("children")[0]["digest"]).otherwise(hashed).alias("digest"),
        "children",
    )


def siblings(parents: DataFrame) -> DataFrame:
    """A row for each child of ``parents`` (``children`` and others) with ``way``, its siblings before and after it.

    A child without any has an empty way if it is alone in its part: it was not hashed again.
    """
    digests, at = F.col("children.digest"), F.col("at")
    before = F.array_join(F.slice(digests, F.lit(1), at), "").alias("before")
    after = F.array_join(F.slice(digests, at + 2, F.lit(FAN)), "").alias("after")
    same = F.col("child.digest") == F.col("digest")
    way = F.filter(F.array(F.struct(before, after)), lambda _: ~same)
    return parents.select("*", F.posexplode("children").alias("at", "child")).withColumn("way", way)


def climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Hashes ``nodes`` up to one node for each part.

    Returns ``node, ancestor, way`` for the children of each level, and the last nodes.
    """
    nodes, ways = nodes.select("part", "level", "place", "width", "node", "digest"), []
    tops = nodes.where("width = 1")
    while not (rest := nodes.where("width > 1")).isEmpty():
        parents = store(runs(rest))
        ways.append(siblings(parents).select("child.node", F.col("node").alias("ancestor"), "way"))
        nodes = parents.drop("children")
        tops = tops.union(nodes.where("width = 1"))
    return ways, tops


def jump(ways: DataFrame, root: str) -> DataFrame:
    """``node`` and ``way`` up to ``root`` from ``node, ancestor, way``, where the way leads to the ancestor."""
    while True:
        ways = store(ways)
        short = ways.where(F.col("ancestor") != root)
        if short.isEmpty():
            return ways.select("node", "way")
        # few nodes are an ancestor, and ever fewer, so Spark can broadcast them when a great many ways meet in one
        further = ways.join(short.select(F.col("ancestor").alias("node")).distinct(), "node", "left_semi")
        further = further.toDF("ancestor", "further", "rest")
        jumped = short.join(further, "ancestor").select("node", F.col("further").alias("ancestor"), F.concat("way", "rest").alias("way"))
        ways = ways.where(F.col("ancestor") == root).union(jumped)


def merkle_manifest(rows: DataFrame, part: str, *order: str, digest: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``, an array of the siblings ``before`` and ``after`` the way.

    Leaves are the values of ``digest``, one tree's leaves share a value of ``part`` and ascend by ``order``.
    Repeated keys stand in the order of their digests. The root of a single row is its leaf, with an empty proof.
    """
    names = [name for name in rows.columns if name not in (part, digest)]
    own = F.struct(*names) if names else F.lit(None)
    leaves = rows.select(F.col(part).alias("part"), *(F.col(k).alias(f"key{i}") for i, k in enumerate(order)), F.col(digest).alias("digest"), own.alias("own"))
    leaves = numbered(leaves, "part", *(f"key{i}" for i in range(len(order))), "digest")
    lowest = store(runs(leaves.withColumn("level", F.lit(0)).withColumn("node", F.lit("")), "own"))
    ways, subroots = climb(lowest)
    subroots = store(subroots)
    tops = numbered(subroots.select(F.lit("").alias("tree"), "part", "node", "digest"), "tree", "part").drop("part")
    more, last = climb(tops.select(F.col("tree").alias("part"), F.lit(1000).alias("level"), "place", "width", "node", "digest"))
    root = last.select("node", "digest").first() or ("", "")
    start = last.select("node", F.col("node").alias("ancestor"), F.array().cast("array<struct<before:string,after:string>>").alias("way"))
    for way in [*ways, *more]:
        start = start.union(way)
    proofs = jump(start, root[0])
    found = lowest.join(subroots.select(F.col("part").alias("of"), F.col("digest").alias("subroot")), F.col("part").eqNullSafe(F.col("of")))
    found = siblings(found.join(proofs.withColumnRenamed("way", "rest"), "node"))
    return found.select(
        F.col("part").alias(part),
        *(F.col("child.own")[name].alias(name) for name in names),
        F.col("child.digest").alias(digest),
        "subroot",
        F.lit(root[1]).alias("root"),
        F.concat("way", "rest").alias("proof"),
    ).select(*rows.columns, "subroot", "root", "proof")
