"""Connected components of a link table, computed by joins and aggregates only.

Near-duplicate operators find links between documents or vectors; a group is
everything reachable over links.  The links stay in Spark: each round replaces
them by fewer, more star-like ones, until every member points straight at the
smallest id of its group.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstream.runtime import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node of ``links(a, b)``.

    ``component`` is the smallest node id reachable over links.  Repeated links,
    reversed links and links from a node to itself are harmless; links with a
    null end are ignored.  An empty table gives an empty result.

    Each round points a node's larger neighbours at its smallest neighbour and
    then its smaller ones too, which needs a number of rounds logarithmic in the
    group size, not in its diameter.  Rounds are cut with ``checkpoint()``.
    """
    ensure_checkpoint_dir(links.sparkSession)
    stars = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
             .distinct().checkpoint())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(hi, lo))")).first()
        if state == before or state[0] == 0:
            break
        before = state
        stars = _small_star(_large_star(stars)).checkpoint()
    roots = stars.select(F.col("lo").alias("node")).distinct()
    return (stars.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))


def _large_star(stars: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node among it and its neighbours."""
    lowest = stars.groupBy(F.col("hi").alias("mid")).agg(F.min("lo").alias("low"))
    larger = stars.select(F.col("lo").alias("mid"), "hi")
    return larger.join(lowest, "mid", "left").select("hi", F.coalesce("low", "mid").alias("lo")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    lowest = stars.groupBy("hi").agg(F.min("lo").alias("low"))
    moved = stars.join(lowest, "hi").where("lo <> low").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
    return moved.unionByName(lowest.select("hi", F.col("low").alias("lo"))).distinct()


def local_roots(left: np.ndarray, right: np.ndarray, root: np.ndarray) -> np.ndarray:
    """Merge the groups in ``root`` over the links ``left[i] - right[i]`` (row numbers).

    ``root[i]`` is the smallest row number of row i's group; start with
    ``np.arange(n)``.  Used inside tasks to hand on one link per row instead of
    every pair found.
    """
    root = root.copy()
    while len(left):
        a, b = root[left], root[right]
        unequal = a != b
        left, right, a, b = left[unequal], right[unequal], a[unequal], b[unequal]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(jumped := root[root], root):
            root = jumped
    return root
