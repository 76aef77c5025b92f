"""Connected components of a large graph, and results kept between steps of a job."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.session import saved


# Tasks among which the edges of one node are dealt.
SALTS = 8


def kept(df: DataFrame) -> DataFrame:
    """The same rows, computed once and read back from the shared checkpoint folder.

    The folder is the session's ``spark.checkpoint.dir``.  Where none is set, a
    session on one machine gets a temporary folder and a cluster an error.
    """
    _ensure_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """As ``kept``, but as a table of files, whose measured size lets Spark choose how to join it."""
    _ensure_folder(df.sparkSession)
    return saved(df)


def _ensure_folder(spark: SparkSession) -> None:
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="hearth-checkpoints-"))


def _hooked(edges: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours, then every node's smaller ones, on its smallest neighbour."""
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least("high", F.min("low")).alias("least"))
    # A node may have a large part of all nodes as neighbours, so its edges are dealt to several tasks.
    salted = both.where("low > high").withColumn("salt", F.pmod(F.hash("low"), F.lit(SALTS)))
    least = least.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    larger = salted.join(least, ["high", "salt"]).select(F.col("low").alias("high"), F.col("least").alias("low"))
    larger = larger.where("high > low").distinct()
    least = larger.groupBy("high").agg(F.min("low").alias("least"))
    smaller = larger.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return smaller.union(least).where("high > low").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge.

    ``edges`` holds two columns of node numbers in any order.  Returns ``node``
    and ``component``, the smallest node reachable from it.  Loops and repeated
    edges do no harm; edges with a null end are left out.

    Every round hangs nodes on the smallest neighbour known so far, so the graph
    becomes a set of stars in a number of rounds that grows with the logarithm
    of its size.  Only distributed joins and minima are used; a node with very
    many neighbours meets one row per round.
    """
    a, b = (F.col(f"`{name}`").cast("long") for name in edges.columns)
    edges = kept(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                 .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    total = F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))
    before = edges.agg(F.count("*"), total).first()
    while before[0]:
        edges = kept(_hooked(edges))
        after = edges.agg(F.count("*"), total).first()
        if after == before:
            break
        before = after
    stars = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
