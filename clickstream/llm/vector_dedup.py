"""Near-duplicate embeddings by an epsilon grid order join.

Vectors of length one with cosine c lie ``sqrt(2 - 2c)`` apart, so "cosine of at least
``min_cosine``" is a join within a distance epsilon.  Vectors are sorted by the grid
cells, epsilon wide, that they fall in on their leading principal dimensions.  In that
order an interval of vectors covers a compact box, and two intervals whose boxes are
more than epsilon apart hold no links at all.

The sorted sequence is cut into blocks, and neighbouring blocks form stretches.  Pairs of
stretches that may hold links are found by joining the blocks' boxes on grid cells, and each
pair is one unit of work.  There the intervals are halved recursively, skipping distant
ones, until they are small enough for a matrix product.  A pair hands on link counts and one
link per vector instead of all pairs.  Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstream.llm.components import connected_components, local_roots
from clickstream.runtime import ensure_checkpoint_dir

GRID_DIMENSIONS = 6
BLOCK_ROWS = 4096
#: Vectors in a stretch, about: a vector is copied once for each stretch that it is compared with.
STRETCH_ROWS = 16_384
LEAF_ROWS = 512
#: Products in single precision this close to the threshold are computed again in double precision.
MARGIN = 1e-5


def _units(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of extreme values in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """The leading principal directions of the unit vectors, from sums that each task computes."""
    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            rows = np.hstack([_units(batch["vector"]), np.ones((len(batch), 1))]) if len(batch) else np.zeros((0, size + 1))
            total += rows.T @ rows
        cells = np.indices(total.shape)
        yield pd.DataFrame({"i": cells[0].ravel(), "j": cells[1].ravel(), "value": total.ravel()})

    sums = (vectors.select("vector").mapInPandas(moments, "i int, j int, value double")
            .groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas())
    total = np.zeros((size + 1, size + 1))
    total[sums["i"], sums["j"]] = sums["value"]
    mean = total[:size, size] / total[size, size]
    spread, axes = np.linalg.eigh(total[:size, :size] / total[size, size] - np.outer(mean, mean))
    return axes[:, np.argsort(-spread)[:GRID_DIMENSIONS]]


def _sorted_blocks(vectors: DataFrame, axes: np.ndarray, epsilon: float, rows: int) -> DataFrame:
    """The vectors in grid order, packed into blocks with the box that each covers."""
    cells = [f"cell{i}" for i in range(axes.shape[1])]

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                units = _units(batch["vector"])
                out = pd.DataFrame(np.floor(units @ axes / epsilon).astype(np.int32), columns=cells)
                yield out.assign(id=batch["id"].to_numpy(), copies=batch["copies"].to_numpy(), unit=[u.tobytes() for u in units])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, number = [], 0

        def block(part: pd.DataFrame) -> pd.DataFrame:
            units = np.frombuffer(b"".join(part["unit"])).reshape(len(part), -1)
            places = units @ axes
            return pd.DataFrame({
                "block": [(TaskContext.get().partitionId() << 32) + number], "low": [places.min(axis=0)],
                "high": [places.max(axis=0)], "ids": [part["id"].to_numpy(np.int64).tobytes()],
                "copies": [part["copies"].to_numpy(np.int64).tobytes()], "units": [units.tobytes()]})

        for batch in batches:
            waiting.append(batch)
            while sum(map(len, waiting)) >= BLOCK_ROWS:
                joined = pd.concat(waiting, ignore_index=True)
                yield block(joined[:BLOCK_ROWS])
                waiting, number = [joined[BLOCK_ROWS:]], number + 1
        if sum(map(len, waiting)):
            yield block(pd.concat(waiting, ignore_index=True))

    located = vectors.mapInPandas(locate, ", ".join(f"{c} int" for c in cells) + ", id long, copies long, unit binary")
    return (located.repartitionByRange(max(1, ceil(rows / BLOCK_ROWS)), *cells, "id").sortWithinPartitions(*cells, "id")
            .mapInPandas(pack, "block long, low array<double>, high array<double>, ids binary, copies binary, units binary"))


def _in_stretches(blocks: DataFrame) -> DataFrame:
    """Add ``stretch``, from the number of vectors in earlier blocks.  Only block sizes pass through the window."""
    sizes = blocks.select("block", (F.octet_length("ids") / 8).alias("rows"))
    earlier = F.sum("rows").over(Window.orderBy("block")) - F.col("rows")
    return blocks.join(sizes.select("block", F.floor(earlier / STRETCH_ROWS).alias("stretch")), "block")


def _near_stretches(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Pairs ``a <= b`` of stretches with blocks within epsilon, joined on cells of the first two dimensions."""
    def cells(i: int, reach: int) -> Column:
        low, high = F.floor(F.get("low", F.lit(i)) / epsilon), F.floor(F.get("high", F.lit(i)) / epsilon)
        return F.explode(F.sequence(low - reach, high + reach))

    def boxes(name: str, reach: int) -> DataFrame:
        box = blocks.select("stretch", "low", "high").withColumn("x", cells(0, reach))
        box = box.withColumn("y", cells(1, reach)) if axes_count > 1 else box.withColumn("y", F.lit(0))
        return box.select("x", "y", F.col("stretch").alias(name), F.col("low").alias(f"low_{name}"), F.col("high").alias(f"high_{name}"))

    first = blocks.select(F.size("low").alias("n")).first()
    axes_count = first["n"] if first else 1
    gap = sum((F.greatest(F.lit(0.0), F.get("low_a", F.lit(i)) - F.get("high_b", F.lit(i)),
                          F.get("low_b", F.lit(i)) - F.get("high_a", F.lit(i))) ** 2 for i in range(axes_count)), F.lit(0.0))
    return (boxes("a", 0).join(boxes("b", 1), ["x", "y"]).where(F.col("a") <= F.col("b"))
            .where(gap <= epsilon ** 2 * (1 + 1e-9)).select("a", "b").distinct())


class _StretchJoin:
    """Links between two stretches, or within one: counts per vector and the groups they form."""

    def __init__(self, first: np.ndarray, second: np.ndarray | None, copies: np.ndarray, axes: np.ndarray,
                 min_cosine: float) -> None:
        units = first if second is None else np.concatenate([first, second])
        self.units, self.single, self.places = units, units.astype(np.float32), units @ axes
        self.copies, self.min_cosine, self.reach = copies, min_cosine, (2 - 2 * min_cosine) * (1 + 1e-9)
        self.links, self.root = np.zeros(len(units), np.int64), np.arange(len(units))
        whole, cut = (0, len(first)), (len(first), len(units))
        self.join(whole, whole if second is None else cut)

    def join(self, a: tuple[int, int], b: tuple[int, int]) -> None:
        left, right = self.places[slice(*a)], self.places[slice(*b)]
        gap = np.maximum(0, np.maximum(left.min(axis=0) - right.max(axis=0), right.min(axis=0) - left.max(axis=0)))
        if gap @ gap > self.reach:
            return
        if max(a[1] - a[0], b[1] - b[0]) <= LEAF_ROWS:
            self.compare(a, b)
            return
        halves = [[(low, (low + high) // 2), ((low + high) // 2, high)] if high - low > LEAF_ROWS else [(low, high)]
                  for low, high in (a, b)]
        for x in halves[0]:
            for y in halves[1]:
                if a != b or x <= y:
                    self.join(x, y)

    def compare(self, a: tuple[int, int], b: tuple[int, int]) -> None:
        cosines = self.single[slice(*a)] @ self.single[slice(*b)].T
        linked = cosines >= self.min_cosine + MARGIN
        i, j = np.nonzero((cosines >= self.min_cosine - MARGIN) & ~linked)
        linked[i, j] = np.einsum("ij,ij->i", self.units[a[0] + i], self.units[b[0] + j]) >= self.min_cosine
        if a == b:
            linked = np.triu(linked, 1)
        i, j = np.nonzero(linked)
        if len(i):
            np.add.at(self.links, a[0] + i, self.copies[b[0] + j])
            np.add.at(self.links, b[0] + j, self.copies[a[0] + i])
            self.root = local_roots(a[0] + i, b[0] + j, self.root)


def _links(vectors: DataFrame, size: int, min_cosine: float) -> DataFrame:
    """``id, links, root`` for distinct vectors ``id, vector, copies`` of one length."""
    epsilon, rows = sqrt(2 - 2 * min_cosine), vectors.count()
    axes = _principal_axes(vectors, size)
    blocks = _in_stretches(_sorted_blocks(vectors, axes, epsilon, rows).checkpoint()).checkpoint()
    work = (_near_stretches(blocks, epsilon).withColumn("stretch", F.explode(F.array_distinct(F.array("a", "b"))))
            .join(blocks.select("stretch", "block", "ids", "copies", "units"), "stretch"))

    def search(pair: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("block")
        ids, copies = (np.frombuffer(b"".join(blocks[name]), np.int64) for name in ("ids", "copies"))
        units = np.frombuffer(b"".join(blocks["units"])).reshape(-1, size)
        first = sum(map(len, blocks["ids"][blocks["stretch"] == pair[0]])) // 8
        found = _StretchJoin(units[:first], units[first:] if first < len(units) else None, copies, axes, min_cosine)
        hit = found.links > 0
        return pd.DataFrame({"id": ids[hit], "links": found.links[hit], "root": ids[found.root[hit]]})

    return work.groupBy("a", "b").applyInPandas(search, "id long, links long, root long")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.9, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """``id_col, n_links, component_id, kept`` for every row of ``vectors``.

    ``n_links`` counts the other vectors with a cosine of at least ``min_cosine``,
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks the
    vector that stands for its component.  Vectors that are null, empty or zero, or hold
    nulls, NaNs or infinities, link with nothing; nor do rows with a null id, or vectors
    of different lengths with each other.  Rows that repeat an id with another vector share
    the links of both.  Ids must be whole numbers.  Other columns are ignored.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("vector", F.when(F.coalesce(usable, F.lit(False)), F.col("vector")))
    distinct = (rows.where("vector IS NOT NULL").groupBy("vector")
                .agg(F.min("id").alias("first_id"), F.count("*").alias("copies")).checkpoint())
    named = distinct.select(F.col("first_id").alias("id"), "vector", "copies")
    found = vectors.sparkSession.createDataFrame([], "id long, links long, root long")
    for (size,) in distinct.select(F.size("vector")).distinct().collect():
        found = found.unionByName(_links(named.where(F.size("vector") == size), size, min_cosine))
    found = found.checkpoint()
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = (distinct.join(found.groupBy(F.col("id").alias("first_id")).agg(F.sum("links").alias("links")), "first_id", "left")
               .join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
               .select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "first_id").alias("component_id")))
    return (rows.join(classes, "vector", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table at a cosine of 0.9."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), min_cosine=0.9)
