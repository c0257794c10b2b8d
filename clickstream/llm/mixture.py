r"""Mixing sources to target weights by Pareto order sampling.

A mix says how many words each source should give, and a document may be taken
several times.  The work is done by Spark's own functions in three steps:

1. Targets.  The words to take are shared out by the sources' weights.  No source gives
   more than ``max_copies`` times what it has; what it can't take goes to the others.
2. Certain copies.  A document of a source whose target is 2.3 times its size is taken
   twice for certain.  The 0.3 that is left is its chance of one more copy.
3. Pareto order sampling.  Each document draws a random number, and documents are ranked
   by its odds divided by the odds of their inclusion.  The first of the ranking are
   taken until the words of their source are used up.

The random numbers are hashes of the documents' ids, so that the same input gives the
same mix on every run and under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstream.runtime import scratch_path

#: What counts as a word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the default mix, dealt out to the sources in turn.
TURNS = (5.0, 2.0, 1.0)
#: Steps of the ranking in which words are added up before single documents are looked at.
STEPS = 1 << 20
#: Parts that the rows of a source are dealt into where they meet its figures.
LANES = 64
#: Documents after the last full step that are tried, in order, for the room left in their source.
LAST_TRIED = 1000


def source_targets(sizes: DataFrame, max_copies: int = 3) -> DataFrame:
    """``source, source_size, target`` for ``sizes(source, weight, source_size)``, which has one row per source.

    The targets add up to the size of all sources.  Each is ``level * weight`` or the most that
    the source can give.  If the sources that fill up first are full, the words left over give
    the others a level by their weights; the level that holds is the highest of these.
    """
    most = F.col("source_size") * max_copies
    everything, filling = Window.partitionBy(F.lit(0)), Window.partitionBy(F.lit(0)).orderBy(most / F.col("weight"), "source")
    full = F.coalesce(F.sum(most).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = sizes.withColumn("level", (F.sum("source_size").over(everything) - full) / open_weight)
    target = F.least(most.cast("double"), F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def chance(key: Column, seed: int) -> Column:
    """A number between 0 and 1, both excluded, that depends on the key and the seed alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def with_figures(rows: DataFrame, key: str, figures: DataFrame) -> DataFrame:
    """Add the columns of ``figures``, one row per ``key``, to the ``rows`` of that key, which may be most of them.

    A null key is a key like any other; rows whose key has no figures are dropped.
    """
    spread = figures.withColumnRenamed(key, "_key").withColumn("_lane", F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))))
    return rows.join(spread, F.col(key).eqNullSafe(F.col("_key")) & (F.pmod("row", F.lit(LANES)) == F.col("_lane"))).drop("_key", "_lane")


def pareto_sample(rows: DataFrame, seed: int = 1) -> DataFrame:
    """``row, copies`` for ``rows(row, id, stratum, size, expected)``.

    ``expected`` is how many copies of a row are wanted on average and may differ from row to
    row.  Its whole part is taken for certain.  The fractions are inclusion probabilities of a
    sample whose size in each stratum is fixed: it comes as close below the expected one as the
    last rows tried allow.  ``row`` must be unique, and ``rows`` must give the same result
    whenever it is read.  A null stratum is a stratum like any other.
    """
    certain = F.floor("expected")
    inclusion, draw = F.col("expected") - certain, chance(F.col("id"), seed)
    order = draw * (1 - inclusion) / (draw * (1 - inclusion) + (1 - draw) * inclusion)  # odds o as o / (1 + o)
    ranked = rows.select("row", "stratum", "size", certain.alias("certain"), inclusion.alias("inclusion"),
                         order.alias("order")).withColumn("step", F.floor(F.col("order") * STEPS))
    drawn = ranked.where("inclusion > 0 AND size > 0")

    steps = drawn.groupBy("stratum", "step").agg(F.sum("size").alias("size"), F.sum(F.col("inclusion") * F.col("size")).alias("wanted"))
    stratum = Window.partitionBy("stratum")
    filled = steps.select("stratum", "step", F.sum("wanted").over(stratum).alias("wanted"),
                          F.sum("size").over(stratum.orderBy("step")).alias("reached"), "size")
    # The first step that doesn't fit whole, and the room that those before it leave.
    cuts = (filled.where("reached > wanted").groupBy("stratum")
            .agg(F.min_by(F.struct("step", (F.col("wanted") - F.col("reached") + F.col("size")).alias("room")), "step").alias("cut"))
            .select("stratum", F.col("cut.step").alias("cut_step"), "cut.room"))
    placed = with_figures(drawn, "stratum", cuts)
    before = placed.where("step < cut_step").select("row")

    first = stratum.orderBy("order", "size", "row")
    last = (placed.where("step >= cut_step AND size <= room").withColumn("place", F.row_number().over(first))
            .where(F.col("place") <= LAST_TRIED).groupBy("stratum")
            .agg(F.first("room").alias("room"), F.sort_array(F.collect_list(F.struct("place", "size", "row"))).alias("tried")))
    nothing = F.struct(F.col("room").alias("room"), F.array().cast("array<bigint>").alias("taken"))
    fitting = F.aggregate("tried", nothing, lambda state, one: F.when(
        one["size"] <= state["room"],
        F.struct((state["room"] - one["size"]).alias("room"), F.array_append(state["taken"], one["row"]).alias("taken"))
    ).otherwise(state), lambda state: state["taken"])
    chosen = before.unionByName(last.select(F.explode(fitting).alias("row"))).withColumn("extra", F.lit(1))
    return (ranked.join(chosen, "row", "left")
            .select("row", (F.col("certain") + F.coalesce("extra", F.lit(0))).cast("long").alias("copies")))


def mix_sources(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", max_copies: int = 3, seed: int = 1) -> DataFrame:
    """``id_col, size, source_size, target, copies, taken`` for every row of ``docs``.

    ``weights(source, weight)`` has one row per source, null for rows without one, and positive
    weights; a source that it doesn't list gives nothing.  The mix has as many words as the
    listed sources together.  ``size`` is a text's number of words, ``copies`` how often the mix
    has the document, and ``taken`` the words of those copies.

    Null and empty texts have no words.  Rows that repeat an id draw the same random number but
    are counted and taken each for itself; so are rows with a null id.  An empty table gives an
    empty result.  Other columns are ignored, whatever their names.
    """
    folder = scratch_path(docs.sparkSession, "mixture")
    (docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                 F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(folder))
    sized = docs.sparkSession.read.parquet(folder)  # texts are read once, and row numbers stay

    listed = weights.select(F.col("source").alias("listed"), "weight")
    sizes = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
             .join(listed, F.col("source").eqNullSafe(F.col("listed")), "left"))
    targets = source_targets(sizes.where("weight IS NOT NULL").select("source", "weight", "source_size"), max_copies)
    unlisted = sizes.where("weight IS NULL").select("source", "source_size", F.lit(0.0).alias("target"))
    aimed = with_figures(sized, "source", targets.unionByName(unlisted))
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    sample = pareto_sample(aimed.select("row", "id", F.col("source").alias("stratum"), "size", expected.alias("expected")), seed)
    return (aimed.join(sample, "row")
            .select(F.col("id").alias(id_col), "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2, 1, 5, ... in the order of their names."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = docs.select("source").distinct().select("source", F.get(F.array(*map(F.lit, TURNS)), place % len(TURNS)).alias("weight"))
    return mix_sources(docs, weights).select("doc_id", "size", "source_size", "target", "taken", "copies")
