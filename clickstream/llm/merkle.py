"""A Merkle manifest of a dataset: one root digest, and for every record a proof that leads to it.

Records are the leaves.  Within each group, ordered by id, every ``FANOUT`` consecutive nodes
are hashed into one, level by level, until the group's root is left.  The groups' roots are
joined in the same way into the root of the dataset.  Whoever has a record, its proof and the
root can check the record without the rest of the data.

Proofs come from a butterfly exchange, so that nothing has to be handed down the tree again:

1. Leaves are dealt into aligned blocks of ``FANOUT ** LEVELS``.  A block is small enough for
   one row and hashes its own subtree.
2. In each round, ``FANOUT`` neighbouring subtrees of equal height meet.  Each block of one
   swaps its subtree's root with a partner block in each of the others, keeps what it got as
   the next part of its proof, and hashes the common root itself.  All blocks of a subtree
   repeat that hash, so each knows the way from its root to the top.
3. Groups, which are few or many, swap their roots in further rounds.

A digest is the lower-case hex SHA-256 of the inputs' text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstream.runtime import ensure_checkpoint_dir

FANOUT = 8
#: Levels of the tree that a block of leaves hashes by itself.
LEVELS = 3
_PROOF = "array<struct<left:string,right:string>>"


def record_digest(*fields: Column) -> Column:
    """Digest of a record's fields: each as its UTF-8 byte count, a colon and its text, or ``-`` if null."""
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
             for text in (field.cast("string") for field in fields)]
    return F.sha2(F.concat(*parts), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest leads to by its proof; equal to the dataset's root if the record is genuine."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digests(proof: Column) -> Column:
    """All digests of a proof in one text, from the leaf's level upwards and each level from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def _step(run: Column, place: Column) -> Column:
    """One level of a proof: what stands beside place ``place`` of a run of siblings."""
    return F.struct(F.array_join(F.slice(run, 1, place.cast("int")), "").alias("left"),
                    F.array_join(F.slice(run, place.cast("int") + 2, FANOUT), "").alias("right"))


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``place`` within each ``group``, from zero by ``id`` and ``leaf``, and the group's number of ``leaves``.

    The sort deals rows over partitions by range, so that a large group is spread.  A row's
    place is the number of its group's rows in earlier partitions plus its place in its own.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    ordered = (rows.orderBy(F.col("group").asc_nulls_first(), F.col("id").asc_nulls_first(), "leaf")
               .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")).checkpoint())
    group = Window.partitionBy("group")
    spans = (ordered.groupBy("group", "part").agg(F.min("at").alias("first"), F.count("*").alias("held"))
             .select(F.col("group").alias("span_group"), F.col("part").alias("span_part"), "first", F.sum("held").over(group).alias("leaves"),
                     (F.sum("held").over(group.orderBy("part")) - F.col("held")).alias("before")))
    return (ordered.join(spans, (F.col("part") == F.col("span_part")) & F.col("group").eqNullSafe(F.col("span_group")))
            .withColumn("place", F.col("before") + F.col("at") - F.col("first")))


def _exchange(nodes: DataFrame) -> DataFrame:
    """Climb from ``nodes(tree, place, nodes, digest)`` to the top of each tree.

    ``nodes`` is how many nodes the tree starts with.  Returns ``tree, place, digest, proof``
    with the tree's root as the digest of every node.
    """
    state = nodes.withColumn("proof", F.array().cast(_PROOF))
    widest = nodes.agg(F.max("nodes")).first()[0] or 0
    size = 1  # nodes below a complete subtree of this round
    while size < widest:
        climbs = F.col("nodes") > size
        subtree, lane = F.floor(F.col("place") / size), F.col("place") % size
        group = F.floor(subtree / FANOUT)
        own = F.least(F.lit(size), F.col("nodes") - subtree * size)
        lanes = F.least(F.lit(size), F.col("nodes") - group * size * FANOUT)
        # The last subtree may be incomplete.  Its nodes then serve several partners in the others.
        served = F.when(climbs, F.sequence(lane, lanes - 1, own)).otherwise(F.array(lane))
        sent = state.select("*", F.when(climbs, group).otherwise(-1 - F.col("place")).alias("group"),
                            (subtree % FANOUT).alias("branch"), lane.alias("lane"), F.explode(served).alias("to"))
        met = (sent.groupBy("tree", "nodes", "group", "to")
               .agg(F.sort_array(F.collect_list(F.struct("branch", "digest", "lane", "place", "proof"))).alias("met")))
        run = F.transform("met", lambda one: one["digest"])
        received = (met.select("tree", "nodes", "to", run.alias("run"), F.sha2(F.array_join(run, ""), 256).alias("above"),
                               F.explode("met").alias("one")).where("one.lane = to"))
        state = received.select(
            "tree", "nodes", "one.place", F.when(climbs, F.col("above")).otherwise(F.col("one.digest")).alias("digest"),
            F.when(climbs, F.array_append("one.proof", _step(F.col("run"), F.col("one.branch")))).otherwise(F.col("one.proof")).alias("proof"))
        size *= FANOUT
    return state.select("tree", "place", "digest", "proof")


def merkle_proofs(records: DataFrame, id_col: str = "doc_id", group_col: str = "lang", leaf_col: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to records that have a leaf digest.

    ``subroot`` is the root of the record's group and ``root`` that of the dataset.  ``proof``
    has one entry per level with the digests to the ``left`` and ``right`` of the way up, each
    joined into one text.  A null group comes first and a null id leads its group; records that
    repeat an id are ordered by their digests.  An empty table gives an empty result.  All
    columns are kept, except that the three named above are replaced.
    """
    kept = [c for c in records.columns if c not in ("subroot", "root", "proof")]
    rows = _numbered(records.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"), F.col(leaf_col).alias("leaf"),
                                    F.struct(*(F.col(f"`{c}`") for c in kept)).alias("record")))
    width = FANOUT ** LEVELS
    blocks = (rows.groupBy("group", "leaves", F.floor(F.col("place") / width).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("place", "leaf", "record"))).alias("held"))
              .withColumn("top", F.transform("held", lambda one: one["leaf"])))
    for level in range(LEVELS):  # a group that is down to one node has its root and climbs no further
        starts = F.sequence(F.lit(1), F.size("top"), F.lit(FANOUT))
        runs = F.when(F.col("leaves") > FANOUT ** level, F.transform(starts, lambda start: F.slice("top", start, FANOUT)))
        hashed = F.transform(f"runs{level}", lambda run: F.sha2(F.array_join(run, ""), 256))
        blocks = blocks.withColumn(f"runs{level}", runs).withColumn("top", F.coalesce(hashed, "top"))
    blocks = blocks.checkpoint()

    groups = blocks.select("group").distinct()
    trees = _numbered(groups.select(F.lit(0).alias("group"), F.col("group").alias("id"), F.lit("").alias("leaf"))).select(
        F.col("id").alias("tree_group"), F.col("place").alias("tree"), F.col("leaves").alias("trees"))
    blocks = blocks.join(trees, F.col("group").eqNullSafe(F.col("tree_group")))
    in_groups = _exchange(blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("leaves") / width).alias("nodes"),
                                        F.get("top", F.lit(0)).alias("digest"))).checkpoint()
    tops = _exchange(in_groups.where("place = 0").join(trees, "tree").select(
        F.lit(0).alias("tree"), F.col("tree").alias("place"), F.col("trees").alias("nodes"), "digest"))
    ways = (in_groups.select("tree", F.col("place").alias("block"), F.col("digest").alias("subroot"), F.col("proof").alias("middle"))
            .join(tops.select(F.col("place").alias("tree"), F.col("digest").alias("root"), F.col("proof").alias("upper")), "tree"))

    def way_up(one: Column) -> Column:
        steps = []
        for level in range(LEVELS):
            place = F.floor(one["place"] % width / FANOUT ** level)
            run = F.get(f"runs{level}", F.floor(place / FANOUT).cast("int"))
            steps.append(F.when(run.isNotNull(), _step(run, place % FANOUT)))
        return F.struct(one["record"].alias("record"), F.array_compact(F.array(*steps)).alias("lower"))

    proven = blocks.join(ways, ["tree", "block"]).select(
        F.explode(F.transform("held", way_up)).alias("one"), "subroot", "root", "middle", "upper")
    return proven.select("one.record.*", "subroot", "root", F.concat("one.lower", "middle", "upper").alias("proof"))
