"""Approximate nearest neighbours by inner product, from balanced posting lists.

Vectors are dealt to posting lists around centroids; a vector near a border goes to
several lists.  A query finds the centroids close to it in a graph that every task
holds in memory, and reads the lists whose distance is within a ratio of the
nearest one's.  That ratio is set on a sample so that the wanted share of true
neighbours lies in the lists read.  Long lists are dealt in chunks, so no task holds
more than a bounded part of one.

Inner products become distances once each vector gets one more component that
brings all to the same length (queries get a zero there).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.components import kept

NEIGHBOURS = 20
RECALL = 0.97
# Vectors the centroids and the ratio are fitted on (four per list, if that is more), vectors per list, and the most
# lists, whose centroids every task holds.
SAMPLE = 10_000
LIST_SIZE = 800
MOST_LISTS = 8192
# A vector is copied to up to this many lists whose distance is within this ratio of its nearest one's.
COPIES = 3
COPY_RATIO = 1.03
CHUNK = 4000
# Distances between points and centroids that a task holds at once.
MOST_DISTANCES = 4_000_000
# Most clusters told apart at once when centroids are fitted.
CLUSTERS = 1000


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1)[None, :] - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


def balanced_centroids(points: np.ndarray, n: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``n`` clusters of about equal size: k-means in which full clusters look farther away.

    More than ``CLUSTERS`` are found in two levels: a few large clusters, each divided by its share of the points.
    """
    if n > CLUSTERS:
        large = balanced_centroids(points, math.isqrt(n), rounds)
        owner = np.concatenate([_distances(x, large).argmin(axis=1) for x in np.array_split(points, len(points) // 4096 + 1)])
        order = np.argsort(owner, kind="stable")
        ends = np.cumsum(np.bincount(owner, minlength=len(large)))
        shares = np.diff(ends * n // len(points), prepend=0)
        return np.concatenate([balanced_centroids(x, k, rounds) for x, k in zip(np.split(points[order], ends[:-1]), shares, strict=True) if k])
    rng = np.random.default_rng(3)
    centres = points[rng.choice(len(points), n, replace=False)]
    penalty = np.zeros(n)
    for _ in range(rounds):
        distance = _distances(points, centres)
        nearest = (distance + penalty).argmin(axis=1)
        size = np.bincount(nearest, minlength=n)
        penalty += 0.1 * distance.min(axis=1).mean() * (size * n / len(points) - 1).clip(-1, 1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


@dataclass
class CentroidGraph:
    """Centroids, each linked to its nearest ones and a few far ones; searched best first."""

    centres: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, centres: np.ndarray, near: int = 24, far: int = 8) -> CentroidGraph:
        n = len(centres)
        rng = np.random.default_rng(4)
        links = np.empty((n, min(n, near) + far), np.int64)
        for start in range(0, n, 1024):
            stop = min(n, start + 1024)
            links[start:stop, :-far] = np.argsort(_distances(centres[start:stop], centres), axis=1, kind="stable")[:, : min(n, near)]
        links[:, -far:] = rng.integers(0, n, (n, far))
        return cls(centres, links)

    def search(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """About the ``width`` centroids nearest to each point, nearest first, and their distances."""
        parts = np.array_split(points, len(points) * len(self.centres) // MOST_DISTANCES + 1)
        order, distance = zip(*[self._search(part, width) for part in parts], strict=True)
        return np.concatenate(order), np.concatenate(distance)

    def _search(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        n, width = len(self.centres), min(width, len(self.centres))
        if width * 4 >= n:
            distance = _distances(points, self.centres)
            order = np.argsort(distance, axis=1, kind="stable")[:, :width]
            return order, np.take_along_axis(distance, order, axis=1)
        rows = np.arange(len(points))
        # Every centroid a point has met keeps its distance; the nearest one not yet followed is next.
        met = np.full((len(points), n), np.inf)
        followed = np.zeros((len(points), n), bool)
        starts = np.linspace(0, n - 1, 16).astype(int)
        met[:, starts] = _distances(points, self.centres[starts])
        for _ in range(width * 2):
            following = np.where(followed, np.inf, met).argmin(axis=1)
            edge = np.partition(met, width - 1, axis=1)[:, width - 1]
            going = np.flatnonzero(met[rows, following] <= edge)
            going = going[np.isfinite(met[going, following[going]])]
            if not len(going):
                break
            followed[going, following[going]] = True
            links = self.links[following[going]]
            gap = self.centres[links] - points[going][:, None, :]
            met[going[:, None], links] = np.sqrt((gap**2).sum(axis=2))
        order = np.argsort(met, axis=1, kind="stable")[:, :width]
        return order, np.take_along_axis(met, order, axis=1)


@dataclass
class PostingIndex:
    """Centroids, the common length of all vectors, and the ratio within which a query reads lists.

    ``sizes`` are the lists' lengths once filled; a query reads on until it has met ``least`` vectors.
    """

    graph: CentroidGraph
    length: float
    ratio: float
    most: int
    sizes: np.ndarray
    least: int

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.length**2 - (vectors**2).sum(axis=1), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def lists_of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of vector and list: the nearest list, and others nearly as near."""
        order, distance = self.graph.search(self.lifted(vectors), COPIES)
        return _pairs(order, distance <= distance[:, :1] * COPY_RATIO)

    def lists_for(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and list to read."""
        order, distance = self.graph.search(np.column_stack([queries, np.zeros(len(queries))]), max(self.most, 32))
        met = np.cumsum(self.sizes[order], axis=1) - self.sizes[order]
        near = (distance <= distance[:, :1] * self.ratio) & (np.arange(order.shape[1]) < self.most)
        return _pairs(order, near | (met < self.least))

    @classmethod
    def fit(cls, sample: np.ndarray, length: float, n_vectors: int, *, neighbours: int, recall: float, list_size: int) -> PostingIndex:
        """Fit centroids, and the ratio that reaches ``recall`` for queries drawn from the sample."""
        index = cls(CentroidGraph(np.zeros((1, sample.shape[1] + 1)), np.zeros((1, 1), int)), length, np.inf, 1, np.ones(1), 10 * neighbours)
        n = max(1, min(_lists(n_vectors, list_size), len(sample) // 4))
        if n == 1:
            return index
        index.graph = CentroidGraph.of(balanced_centroids(index.lifted(sample), n))
        queries = sample[:: max(1, len(sample) // 400)]
        truth = [np.argsort(-(sample @ query), kind="stable")[1 : neighbours + 1] for query in queries]
        distance = _distances(np.column_stack([queries, np.zeros(len(queries))]), index.graph.centres)
        owner, lists = index.lists_of(sample)
        # How far a query must look, as a ratio and as a number of lists, to meet each true neighbour.
        starts = np.searchsorted(owner, np.arange(len(sample) + 1))
        rank = np.argsort(np.argsort(distance, axis=1, kind="stable"), axis=1, kind="stable")
        ratios, ranks = [], []
        for i, wanted in enumerate(truth):
            for j in wanted:
                at = lists[starts[j] : starts[j + 1]]
                ratios.append(distance[i, at].min() / distance[i].min())
                ranks.append(rank[i, at].min())
        index.ratio = float(np.quantile(ratios, recall))
        index.most = int(min(n, np.quantile(ranks, min(1.0, recall + 0.015)) + 1))
        return index


def _pairs(order: np.ndarray, taken: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    owner, place = np.nonzero(taken)
    return owner, order[owner, place]


def _lists(n_vectors: int, list_size: int) -> int:
    return min(MOST_LISTS, n_vectors // list_size)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    neighbours: int = NEIGHBOURS,
    recall: float = RECALL,
    list_size: int = LIST_SIZE,
) -> DataFrame:
    """For every row of ``queries``, the ``neighbours`` rows of ``vectors`` with the largest inner product.

    Both tables have an id and a vector; a row never finds its own id.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in
    double precision; ties go to the smaller id.  With fewer candidates, all found
    are returned.

    Null vectors, zero vectors and those with null or non-finite components take
    no part, nor do rows without an id or vectors whose length differs from the
    most common one.  Rows with equal vectors are searched as one and lose
    nothing: of each, the smallest ids that could appear are kept.
    """
    def usable(table: DataFrame) -> DataFrame:
        vector = F.col(vector_column).cast("array<double>")
        good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
        return table.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).where(good & F.col("id").isNotNull())

    schema = "query_id long, rank int, vec_id long, score double"
    rows = usable(vectors)
    sizes = rows.groupBy(F.size("vector").alias("n")).agg(
        F.count("*").alias("rows"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)).alias("square"))
    size = sizes.orderBy(F.desc("rows"), "n").first()
    if size is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows, asked = (x.where(F.size("vector") == size["n"]) for x in (rows, usable(queries)))

    # One row per distinct vector, with the ids that can be among anyone's nearest.
    first = Window.partitionBy("vector").orderBy("id")
    distinct = kept(rows.withColumn("place", F.row_number().over(first)).where(F.col("place") <= neighbours + 1)
                    .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    n = distinct.count()
    sample = distinct.select("vector").orderBy(F.xxhash64("vector")).limit(max(SAMPLE, 4 * _lists(n, list_size))).toArrow()
    index = PostingIndex.fit(_matrix(sample["vector"].combine_chunks()), float(np.sqrt(size["square"])), n,
                             neighbours=neighbours, recall=recall, list_size=list_size)

    def deal(choose):
        def over(batches):
            for batch in batches:
                for start in range(0, batch.num_rows, 1000):
                    part = batch.slice(start, 1000)
                    owner, lists = choose(_matrix(part.column(0)))
                    taken = part.take(pa.array(owner))
                    yield pa.RecordBatch.from_arrays([pa.array(lists), *taken.columns], ["list", *part.schema.names])
        return over

    stored = kept(distinct.mapInArrow(deal(index.lists_of), "list long, vector array<double>, ids array<long>"))
    sizes = stored.groupBy("list").agg(F.count("*").alias("size"))
    index.sizes = np.zeros(len(index.graph.centres))
    for row in sizes.collect():
        index.sizes[row["list"]] = row["size"]
    chunks = sizes.select("list", F.ceil(F.col("size") / CHUNK).cast("int").alias("chunks"))
    stored = stored.join(chunks, "list").withColumn("chunk", F.pmod(F.xxhash64("vector"), "chunks").cast("int"))
    wanted = asked.groupBy("vector").agg(F.min("id").alias("query"))
    reading = wanted.mapInArrow(deal(index.lists_for), "list long, vector array<double>, query long").join(chunks, "list")
    reading = reading.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))

    def best(_, held, asking):
        found_queries, found = [], []
        if held.num_rows and asking.num_rows:
            points = _matrix(held["vector"].combine_chunks())
            ids = held["ids"].to_pylist()
            for start in range(0, asking.num_rows, 500):
                part = asking.slice(start, 500)
                asked_vectors = _matrix(part["vector"].combine_chunks())
                scores = asked_vectors @ points.T
                k = min(neighbours + 1, scores.shape[1])
                edge = np.partition(scores, -k, axis=1)[:, -k]
                for query, vector, row, least in zip(part["query"].to_pylist(), asked_vectors, scores, edge, strict=True):
                    near = np.flatnonzero(row >= least - 1e-9 * (1 + abs(least)))
                    # Summed anew in a fixed order, so that copies in other lists score exactly the same.
                    exact = (points[near] * vector).sum(axis=1).tolist()
                    both = sorted((-score, x) for score, i in zip(exact, near.tolist(), strict=True) for x in ids[i])[: neighbours + 1]
                    found_queries.append(query)
                    found.append([{"far": a, "id": b} for a, b in both])
        return pa.table({"query": pa.array(found_queries, pa.int64()),
                         "found": pa.array(found, pa.list_(pa.struct([("far", pa.float64()), ("id", pa.int64())])))})

    read = stored.select("list", "chunk", "vector", "ids").groupBy("list", "chunk").cogroup(
        reading.select("list", "chunk", "vector", "query").groupBy("list", "chunk")).applyInArrow(
        best, "query long, found array<struct<far:double,id:long>>")
    merged = read.groupBy("query").agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("found"))
    # Copies found in several lists are neighbours now.
    merged = merged.withColumn("found", F.filter("found", lambda x, i: (i == 0) | (x["id"] != F.get("found", i - 1)["id"])))
    # Everyone who asks with the same vector gets the same answers, without their own id.
    same = asked.join(wanted.withColumnRenamed("vector", "of"), F.col("vector") == F.col("of")).select("id", "query")
    answers = same.distinct().join(merged, "query").select(F.col("id").alias("query_id"), F.slice(
        F.filter("found", lambda x: x["id"] != F.col("id")), 1, neighbours).alias("found"))
    return answers.select("query_id", F.posexplode("found").alias("rank", "x")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("x.id").alias("vec_id"), (-F.col("x.far")).alias("score"))
