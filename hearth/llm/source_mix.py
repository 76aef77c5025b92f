"""Mix sources to target weights by weighted fair queueing.

Each source queues its documents in a shuffled order.  A document's virtual
finish time is the number of words its source has served once it is done,
divided by the source's target.  Served in order of finish time, all sources
advance at the same pace towards their targets, and the queue is cut where the
total budget is spent.  Sources that must repeat join the queue once per pass.

Running sums over a source are taken in slices of the shuffled order, so a
source with most of the rows is spread over many tasks.  There are about as many
slices as rows in a slice, so neither grows in proportion to the documents.  The
number of slices does not change the mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.components import kept

WORD = r"[^\x20\x09-\x0D]+"
BUDGET = 1.5
MAX_PASSES = 2


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(documents: DataFrame, weights: tuple[float, ...], *, source_column: str = "source") -> DataFrame:
    """Give the sources, in code-point order with null last, the weights in turn: ``source``, ``weight``."""
    sources = documents.select(F.col(source_column).alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")).alias("weight"))


def source_targets(sizes: DataFrame, budget: float, max_passes: int) -> DataFrame:
    """Share ``budget`` times all sizes among sources by weight, none above ``max_passes`` times its size.

    ``sizes`` has one row per source: ``source``, ``source_size``, ``weight``.
    What a source cannot take goes to the others by weight.  In order of the
    level at which sources fill up, each is full if the level reached by all
    later ones together lies above its own; the rest share one level.
    """
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everywhere = Window.partitionBy()
    ranked = sizes.withColumn("cap", F.col("source_size") * float(max_passes)).withColumn(
        "full_at", F.col("cap") / F.col("weight"))
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    later = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everywhere) * float(budget) - before) / later
    ranked = ranked.withColumn("level", level).withColumn("full", F.col("full_at") <= F.col("level"))
    shared = F.max(F.when(~F.col("full"), F.col("level"))).over(everywhere)
    return ranked.select("source", "source_size", F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * shared).alias("target"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    budget: float = BUDGET,
    max_passes: int = MAX_PASSES,
    seed: int = 1,
) -> DataFrame:
    """How many words the mix takes of every document.

    ``weights`` has a positive ``weight`` per ``source`` (null is a source).
    The mix holds ``budget`` times the words of all documents, shared by weight;
    no source gives more than ``max_passes`` times its size.

    Returns one row per document: id, ``source``, ``size`` in words,
    ``source_size``, ``target`` (its source's words in the mix), ``taken``
    (``size`` times the passes the mix takes) and ``finish``, the virtual time of
    the first pass, by which the mix may be ordered.  The same rows give the same
    mix.  Null and empty texts have size 0 and are never taken; a source of such
    texts has target 0.  Repeated rows and rows without an id are documents of
    their own.  Sources without a weight get target 0.  Other columns are ignored.
    """
    if budget > max_passes:
        raise ValueError("the budget asks for more passes than max_passes allows")
    sized = kept(documents.select(
        F.col(id_column).alias("doc"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.col(id_column).cast("string"), F.lit(seed)), 1).alias("turn")))
    rows, words = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    n_slices = math.isqrt(rows) + 1
    # Turns have 63 bits; slices are equal ranges of them.
    sized = sized.withColumn("slice", F.shiftright(F.shiftright("turn", 32) * n_slices, 31))

    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(F.col("source").alias("of"), F.col("slice").alias("at"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.select(F.col("source").alias("of"), "weight").where("weight > 0")
    weighted = sizes.join(weights, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    targets = source_targets(weighted, budget, max_passes).withColumnRenamed("source", "to")

    served = Window.partitionBy("source", "slice").orderBy("turn", F.col("doc").cast("string"), "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = (sized.withColumn("served", F.sum("size").over(served))
              .join(slices, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
              .join(sizes.select(F.col("source").alias("from"), "source_size"), F.col("source").eqNullSafe(F.col("from")))
              .join(targets.select("to", "target"), F.col("source").eqNullSafe(F.col("to")), "left")
              .select("doc", "source", "size", "turn", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"),
                      (F.col("served") + F.col("before")).alias("served")))
    queued = kept(queued)

    # The queue holds a document once per pass.  Its words are summed in bins of finish time, which gives
    # the bin where the budget ends; inside that bin documents are counted one by one.
    def finish(turn: int | Column) -> Column:
        return (F.col("served") + turn * F.col("source_size")) / F.col("target")

    passes = (queued.where("size > 0 AND target > 0")
              .withColumn("finish", F.explode(F.array(*[finish(i) for i in range(max_passes)])))
              .where("finish < 2").select("size", "finish", F.floor(F.col("finish") * n_slices).alias("bin")))
    spent = words * budget
    bins = passes.groupBy("bin").agg(F.sum("size").alias("words"))
    bins = bins.withColumn("upto", F.sum("words").over(Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)))
    last = bins.where(F.col("upto") > spent).orderBy("bin").first()
    end = float("inf")
    if last:
        upto = F.sum("size").over(Window.partitionBy("bin").orderBy("finish").rangeBetween(Window.unboundedPreceding, 0))
        edge = passes.where(F.col("bin") == last["bin"]).withColumn("upto", upto)
        fits = edge.where(F.col("upto") <= spent - (last["upto"] - last["words"])).agg(F.max("finish")).first()[0]
        end = fits if fits is not None else math.nextafter(last["bin"] / n_slices, 0)
    taken = sum((F.when(finish(i) <= end, F.col("size")).otherwise(0) for i in range(max_passes)), F.lit(0))
    return queued.select(
        F.col("doc").alias(id_column), "source", "size", "source_size", "target",
        F.when(F.col("target") > 0, taken).otherwise(0).cast("long").alias("taken"),
        F.when(F.col("target") > 0, finish(0)).alias("finish"))
