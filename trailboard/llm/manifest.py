"""A Merkle manifest of a table of documents: digests, proofs of membership, and their check.

Every document is a leaf. Leaves of a source, and then the sources themselves, are hashed together in
runs of sixteen up to one root, so any change to any document changes the root. A proof holds the
siblings that lead from a leaf to the root. Proofs are found by pointer jumping: each node above the
leaves knows the siblings towards some ancestor, and joining the nodes with themselves doubles the
distance to it, until all of them reach the root. Leaves of one run share everything above their run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailboard.llm.batches import documents
from trailboard.operators.lineage import written

#: Nodes that are hashed together.
RUN = 16
#: The tree over all sources; those over the leaves of one source have numbers from 0 on.
TOP = -1

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def digest(*values: Column) -> Column:
    """The SHA-256 of some values, each as its length in bytes, a colon and the value, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]
    return F.sha2(F.concat(*parts), 256)


def lower_cased(text: Column) -> Column:
    """``text`` with A-Z in lower case and everything else as it is."""
    return F.translate(text, _CAPITALS, _CAPITALS.lower())


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in ``group`` from 0 on, and its size ``n``; the groups themselves are in order.

    Rows are sorted over all tasks together, so a large group is spread over many of them.
    """
    order = [group, *order]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    at = F.monotonically_increasing_id()
    stored, _ = written(ranged.withColumn("_at", at).withColumn("_part", F.shiftright("_at", 33)))
    slices = stored.groupBy("_part", F.col(group).alias("_group")).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    before = Window.partitionBy("_group").orderBy("_part")
    slices = slices.select(
        "*",
        (F.sum("_rows").over(before) - F.col("_rows") - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(Window.partitionBy("_group")).alias("n"),
    ).drop("_first", "_rows").withColumnRenamed("_part", "_slice")
    found = stored.join(slices, (F.col("_part") == F.col("_slice")) & F.col(group).eqNullSafe(F.col("_group")))
    return found.withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_slice", "_group", "_shift")


def _node(tree: Column, level: Column, place: Column) -> Column:
    return F.concat_ws(":", tree, level, place)


def _runs(nodes: DataFrame, *kept: str) -> DataFrame:
    """Runs of neighbouring nodes with the ``digest`` of the node above each; a lone node stands for itself."""
    own = F.sort_array(F.collect_list(F.struct("place", "digest", *kept))).alias("members")
    runs = nodes.groupBy("tree", F.expr(f"place div {RUN}").alias("place"), "n").agg(own)
    together = F.sha2(F.array_join("members.digest", ""), 256)
    return runs.withColumn("digest", F.when(F.col("n") == 1, F.col("members")[0]["digest"]).otherwise(together))


def _siblings(members: str, k: str) -> Column:
    """The digests before and after the member at position ``k`` (from 1) of a run."""
    digests = f"transform({members}, x -> x.digest)"
    return F.expr(f"struct(array_join(slice({digests}, 1, {k} - 1), '') as before, array_join(slice({digests}, {k} + 1, {RUN}), '') as after)")


def _climb(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """Links ``node, next, path`` from each node of some trees to the one above, and the trees' topmost nodes."""
    links, level = [], 1
    while largest > 1:
        runs, _ = written(_runs(nodes.where("n > 1")))
        at = F.posexplode("members").alias("k", "member")
        links.append(runs.select("tree", "place", "members", at).select(
            _node(F.col("tree"), F.lit(level), F.col("member.place")).alias("node"),
            _node(F.col("tree"), F.lit(level + 1), F.col("place")).alias("next"),
            F.array(_siblings("members", "(k + 1)")).alias("path"),
        ))
        above = runs.select("tree", "place", F.expr(f"(n + {RUN - 1}) div {RUN}").alias("n"), "digest", F.lit(level + 1).alias("level"))
        nodes = nodes.where("n = 1").unionByName(above)
        largest, level = -(-largest // RUN), level + 1
    return links, nodes


def proofs(leaves: DataFrame, source: str = "source", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """``leaves`` with ``root`` and ``path``, the siblings from each leaf up to the root, and its ``subroot``.

    Leaves of a ``source`` go by ``order`` (nulls first, ties by digest), and sources by their bytes (null
    first). ``path`` is a list of ``before, after``, one for each level where the leaf's node has siblings,
    each with the joined digests to the left and right. Repeated rows are leaves of their own.
    """
    columns = leaves.columns
    rows = leaves.select(F.col(source).alias("source"), F.col(order).alias("key"), F.col(leaf).alias("digest"), F.struct(*columns).alias("row"))
    rows, _ = written(rows)  # sorting reads them twice
    placed, _ = written(_numbered(rows, "source", ["key", "digest"]))
    sources = _numbered(placed.where("place = 0").select("source", F.lit(TOP).alias("tree")), "tree", ["source"])
    sources, _ = written(sources.select("source", F.col("place").alias("tree")))
    same = placed["source"].eqNullSafe(sources["source"])
    runs, _ = written(_runs(placed.join(sources, same).select("tree", "place", placed["n"], "digest", "row"), "row"))
    sizes = runs.agg(F.max("n"), F.countDistinct("tree")).first()
    if not sizes[1]:
        return leaves.select("*", F.lit("").alias("subroot"), F.lit("").alias("root"), F.array(F.struct(F.lit("").alias("before"), F.lit("").alias("after"))).alias("path"))

    above = runs.select("tree", "place", F.expr(f"(n + {RUN - 1}) div {RUN}").alias("n"), "digest", F.lit(1).alias("level"))
    links, tops = _climb(above, -(-sizes[0] // RUN))
    tops, _ = written(tops)
    upper, root = _climb(tops.select(F.lit(TOP).alias("tree"), F.col("tree").alias("place"), F.lit(sizes[1]).alias("n"), "digest", F.lit(1).alias("level")), sizes[1])
    entry = tops.select(
        _node(F.col("tree"), F.col("level"), F.col("place")).alias("node"),
        _node(F.lit(TOP), F.lit(1), F.col("tree")).alias("next"),
        F.expr("array()").cast("array<struct<before:string,after:string>>").alias("path"),
    )
    nodes = entry
    for own in (*links, *upper):
        nodes = nodes.unionByName(own)
    reach = 1
    while reach <= len(links) + len(upper):  # the last node of a way has no row of its own
        nodes, _ = written(nodes)
        further = nodes.select(F.col("node").alias("next"), F.col("next").alias("later"), F.col("path").alias("more"))
        nodes = nodes.join(further, "next", "left").select("node", F.coalesce("later", "next").alias("next"), F.concat("path", F.coalesce("more", F.expr("array()"))).alias("path"))
        reach *= 2

    subroots = tops.select("tree", F.col("digest").alias("subroot"))
    ways = nodes.select("node", F.col("path").alias("further"))
    members = runs.withColumn("node", _node(F.col("tree"), F.lit(1), F.col("place"))).join(ways, "node").join(subroots, "tree")
    found = members.select("*", F.posexplode("members").alias("k", "member"))
    path = F.when(F.col("n") == 1, F.col("further")).otherwise(F.concat(F.array(_siblings("members", "(k + 1)")), F.col("further")))
    return found.select("member.row.*", "subroot", F.lit(root.first()["digest"]).alias("root"), path.alias("path"))


def proof_digest(path: Column) -> Column:
    """The SHA-256 of all siblings of a path, level by level from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda x: F.concat(x["before"], x["after"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``; another one than the true root if the leaf is not the true one."""
    return F.aggregate(path, leaf, lambda node, x: F.sha2(F.concat(x["before"], node, x["after"]), 256))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf, subroot, root and proof of every document, and whether a copy passes for it.

    The copy of every fifth document, by the CRC-32 of its id, had its capitals A-Z changed to lower case;
    all others are true. Null fields have a digest of their own, apart from that of empty ones.
    """
    rest = [F.col("source"), F.col("lang"), F.col("n_chars")]
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    leaf = digest(F.col("doc_id"), *rest, F.col("text"))
    copy = F.when(changed, digest(F.col("doc_id"), *rest, lower_cased(F.col("text"))))
    found = proofs(documents(spark, folder).select("doc_id", "source", leaf.alias("leaf"), copy.alias("copy")))
    result = found.select(
        "doc_id", "leaf", "subroot", "root",
        proof_digest(F.col("path")).alias("proof_sha256"),
        folded(F.coalesce("copy", "leaf"), F.col("path")).alias("folded_root"),
    )
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))
