"""Comparing replicas of web archives by hash trees.

Each record of an archive file is hashed.  The hashes of a range of offsets make one node, ``FANOUT`` neighbouring
ranges make a node of the next level, up to one root per archive.  Replicas whose roots agree are equal; where roots
differ only the differing branches are followed down, and records are compared only in the ranges at their ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.sources.lake import checkpoint_table

RANGE_BYTES = 1 << 18
FANOUT = 16


def record_hashes(records: DataFrame, archive: str = "archive", offset: str = "offset", record: str = "record") -> DataFrame:
    """Archive, offset, length and SHA-256 of every record; a NULL record hashes like an empty one."""
    body = F.coalesce(F.col(f"`{record}`").cast("binary"), F.lit(b""))
    return records.select(F.col(f"`{archive}`").alias("archive"), F.col(f"`{offset}`").alias("offset"),
                          F.octet_length(body).cast("long").alias("length"), F.sha2(body, 256).alias("hash"))


def _tree(hashes: DataFrame, levels: int) -> DataFrame:
    """Nodes (archive, level, node, hash) of all levels; a node covers the ranges ``node * FANOUT**level`` onwards."""
    def joined(rows: DataFrame, level: int) -> DataFrame:
        parts = F.array_sort(F.collect_list(F.struct("at", "hash")))
        return rows.groupBy("archive", "node").agg(
            F.sha2(F.to_json(parts), 256).alias("hash")).withColumn("level", F.lit(level))

    nodes = joined(hashes.select("archive", F.expr(f"offset div {RANGE_BYTES}").alias("node"), F.col("offset").alias("at"),
                                 "hash"), 0)
    out = nodes = checkpoint_table(nodes, "tree")
    for level in range(1, levels):
        nodes = joined(nodes.select("archive", F.expr(f"node div {FANOUT}").alias("node"), F.col("node").alias("at"), "hash"),
                       level)
        out = out.unionByName(nodes)
    return checkpoint_table(out, "tree")


def audit(master: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two sets of archives (columns archive, offset, record).

    One row per differing offset: ``archive``, ``offset``, ``problem`` (changed, missing or extra in the replica) and
    both hashes.  Of several different records at one offset only those that one side lacks are named, joined by commas;
    equal ones count once.  Rows without archive or offset cannot be placed
    and are left out.  Equal or empty inputs give an empty result.
    """
    sides = [checkpoint_table(record_hashes(x).where("archive IS NOT NULL AND offset IS NOT NULL").distinct(), "records")
             for x in (master, replica)]
    last = max((x.agg(F.max("offset")).first()[0] or 0) for x in sides) // RANGE_BYTES
    levels = 1
    while last >= FANOUT ** (levels - 1):
        levels += 1
    trees = [_tree(x, levels) for x in sides]
    open_ = None
    for level in reversed(range(levels)):
        one, two = (t.where(F.col("level") == level).select("archive", "node", F.col("hash").alias(name))
                    for t, name in zip(trees, ("h1", "h2")))
        if open_ is not None:  # only the children of differing nodes
            one, two = (x.withColumn("above", F.expr(f"node div {FANOUT}"))
                        .join(open_, ["archive", "above"], "left_semi").drop("above") for x in (one, two))
        differing = one.join(two, ["archive", "node"], "full").where("NOT (h1 <=> h2)")
        open_ = checkpoint_table(differing.select("archive", F.col("node").alias("above")), "branches")
    here = [x.withColumn("above", F.expr(f"offset div {RANGE_BYTES}")).join(open_, ["archive", "above"], "left_semi")
            .select("archive", "offset", "hash", F.lit(k).alias("side")) for k, x in enumerate(sides)]
    # Several records can share an offset, so those that both replicas hold are taken off before the rest is compared.
    alone = here[0].unionByName(here[1]).groupBy("archive", "offset", "hash").agg(F.min("side").alias("side"), F.count("*").alias("n"))
    hashes = [F.array_join(F.array_sort(F.collect_list(F.when(F.col("side") == k, F.col("hash")))), ",") for k in (0, 1)]
    found = (alone.where("n = 1").groupBy("archive", "offset")
             .agg(F.nullif(hashes[0], F.lit("")).alias("master_hash"), F.nullif(hashes[1], F.lit("")).alias("replica_hash")))
    problem = F.when(F.col("replica_hash").isNull(), "missing").when(F.col("master_hash").isNull(), "extra").otherwise("changed")
    return found.select("archive", "offset", problem.alias("problem"), "master_hash", "replica_hash")
