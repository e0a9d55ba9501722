"""Nearest vectors by inner product, with vantage-point trees over shards of the table.

Giving every stored vector one more component, which brings all of them to one
length, turns the largest inner product into the smallest angle. Angles obey
the triangle inequality, and it rules out what can't hold a nearer vector:

1. Every vector goes to the pivot nearest to it; a pivot's vectors form shards of
   bounded size, and the range of their angles to the pivot is kept.
2. Each query searches one shard of its own pivot, which gives it a first radius.
3. It then visits only the shards whose range that radius reaches. Within a shard,
   a tree leaves out branches by the same test.

``pruning`` relaxes the test by scaling the radius: at 1 the search is exact;
below 1 more is left out, for speed.

Vectors that are null, zero, or hold a null or a value that isn't finite take no
part. Vectors of different dimensions have no inner product, so each is searched for
among those of its own. Equal scores go to the smaller id, so repeated vectors rank
in id order. A query with fewer candidates than asked for gets all of them; an
empty table gives no rows. Ids should be unique; of queries that repeat an id one
is searched for. Only the id and the vector are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tarmac.llm.tables import stored

SHARD_VECTORS = 8192
BLOCK_QUERIES = 4096
LEAF_VECTORS = 64
# One pivot for so many vectors, but no more than this number for each dimension: they are sent to every task.
PIVOT_VECTORS, MAX_PIVOTS = 2048, 4096
SHARD = ["dimension", "pivot", "part"]
FOUND = "query_id long, vec_id long, score double"
# Cosines near 1 lose half their digits when they become angles.
ROUNDING = 1e-6


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All inner products, each summed in the same order, so that equal vectors score exactly alike."""
    return np.einsum("ij,kj->ik", left, right)


def points(vectors: np.ndarray, norm: float) -> np.ndarray:
    """Stored vectors as unit vectors with one more component; ``norm`` is that of the longest vector."""
    scaled = vectors / norm
    return np.column_stack([scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))])


def directions(queries: np.ndarray) -> np.ndarray:
    """Queries as unit vectors in the space of ``points``."""
    scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
    return np.column_stack([scaled / np.linalg.norm(scaled, axis=1, keepdims=True), np.zeros(len(queries))])


def angles(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(left @ right.T, -1, 1))


def radii(scores: np.ndarray, queries: np.ndarray, norm: float, pruning: float) -> np.ndarray:
    """The angle around each query that still holds vectors of a score, or infinity for none; scaled by ``pruning``."""
    cosines = scores / np.linalg.norm(queries, axis=1) / norm
    reach = np.arccos(np.clip(cosines, -1, 1)) * pruning + ROUNDING
    return np.where(np.isneginf(scores), np.inf, reach)


@dataclass(frozen=True)
class Branch:
    """Vectors whose angles to the vantage point above them lie between two bounds."""

    low: float
    high: float
    rows: np.ndarray
    halves: tuple[np.ndarray, Branch, Branch] | None

    def gap(self, distance: np.ndarray) -> np.ndarray:
        """How far at least a query at some angle to the vantage point is from all of these vectors."""
        return np.maximum(self.low - distance, distance - self.high)


class VantageTree:
    """A tree over one shard; each branch splits its vectors at their median angle to one of them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, norm: float):
        self.ids, self.vectors, self.norm = ids, vectors, norm
        self.points = points(vectors, norm)
        self.root = self._branch(np.arange(len(ids)), np.zeros(len(ids)))
        self.compared = 0

    def _branch(self, rows: np.ndarray, distances: np.ndarray) -> Branch:
        low, high = distances.min(), distances.max()
        if len(rows) <= LEAF_VECTORS:
            return Branch(low, high, rows, None)
        # The vector farthest from the last vantage point tells the others apart well.
        point = self.points[rows[np.argmax(distances)]]
        inner = angles(self.points[rows], point)
        order = np.argsort(inner, kind="stable")
        near, far = np.array_split(order, 2)
        return Branch(low, high, rows, (point, self._branch(rows[near], inner[near]), self._branch(rows[far], inner[far])))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, pruning: float, floor: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` nearest vectors of each query; missing ones score minus infinity.

        Vectors that score below a query's ``floor`` may be left out.
        """
        self.query_ids, self.queries, self.pruning = query_ids, queries, pruning
        self.directions = directions(queries)
        self.floor = np.full(len(queries), -np.inf) if floor is None else floor
        self.best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.best_scores = np.full((len(queries), k), -np.inf)
        self._visit(self.root, np.arange(len(queries)))
        return self.best_ids, self.best_scores

    def _visit(self, branch: Branch, active: np.ndarray) -> None:
        if not len(active):
            return
        if branch.halves is None:
            self._compare(branch.rows, active)
            return
        point, near, far = branch.halves
        distance = angles(self.directions[active], point)
        inside = near.gap(distance) <= far.gap(distance)
        # Each query sees its own side first; the radius found there may rule out the other.
        for half, chosen in ((near, inside), (far, ~inside), (far, inside), (near, ~inside)):
            rows = active[chosen]
            kth = np.maximum(self.best_scores[rows, -1], self.floor[rows])
            reached = half.gap(distance[chosen]) <= radii(kth, self.queries[rows], self.norm, self.pruning)
            self._visit(half, rows[reached])

    def _compare(self, rows: np.ndarray, active: np.ndarray) -> None:
        self.compared += len(rows) * len(active)
        scores = products(self.queries[active], self.vectors[rows])
        ids = np.broadcast_to(self.ids[rows], scores.shape)
        scores[ids == self.query_ids[active, None]] = -np.inf
        scores = np.concatenate([self.best_scores[active], scores], axis=1)
        ids = np.concatenate([self.best_ids[active], ids], axis=1)
        order = np.lexsort((ids, -scores))[:, : self.best_ids.shape[1]]
        self.best_scores[active] = np.take_along_axis(scores, order, axis=1)
        self.best_ids[active] = np.take_along_axis(ids, order, axis=1)


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


@dataclass(frozen=True)
class Pivots:
    """The pivots of one dimension, as ``points``, and the range of angles at which each one's vectors lie."""

    norm: float
    points: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None


def drawn_pivots(found: DataFrame) -> dict[int, Pivots]:
    """Pivots for each dimension, drawn by hashes of the ids from all its vectors."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + (x / F.col("largest")) * (x / F.col("largest")))
    norm = F.max(F.col("largest") * F.sqrt(square)).alias("norm")
    sizes = found.groupBy("dimension").agg(F.count("*").alias("n"), norm)
    sizes = sizes.withColumn("pivots", F.least(F.ceil(F.col("n") / PIVOT_VECTORS), F.lit(MAX_PIVOTS)))
    slot = F.pmod(F.xxhash64("vec_id"), "pivots").alias("slot")
    drawn = found.join(F.broadcast(sizes), "dimension").groupBy("dimension", "norm", slot)
    drawn = drawn.agg(F.min_by("vector", F.struct(F.xxhash64("vec_id", F.lit(1)), "vec_id", "vector")).alias("vector")).collect()
    vectors: dict[tuple[int, float], list] = {}
    for row in sorted(drawn, key=lambda r: (r.dimension, r.slot)):
        vectors.setdefault((row.dimension, row.norm), []).append(row.vector)
    return {dimension: Pivots(norm, points(np.array(rows), norm)) for (dimension, norm), rows in vectors.items()}


def _by_dimension(vectors: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each dimension in a batch, with the places of its vectors and their matrix."""
    for dimension, places in vectors.groupby(vectors.map(len).to_numpy()).indices.items():
        yield dimension, places, np.stack(vectors.iloc[places].to_numpy())


def nearest_pivot(pivots: dict[int, Pivots]) -> Column:
    """Struct of a vector's nearest ``pivot`` and its ``angle`` to it; queries have the direction alone."""

    @F.pandas_udf("pivot int, angle double")
    def place(vectors: pd.Series, as_query: pd.Series) -> pd.DataFrame:
        result = np.zeros((len(vectors), 2))
        for dimension, places, matrix in _by_dimension(vectors):
            own, asked = pivots[dimension], as_query.iloc[places].to_numpy()[:, None]
            distance = angles(np.where(asked, directions(matrix), points(matrix, own.norm)), own.points)
            result[places] = np.column_stack([distance.argmin(axis=1), distance.min(axis=1)])
        return pd.DataFrame({"pivot": result[:, 0].astype(np.int32), "angle": result[:, 1]})

    return place


def reached_pivots(pivots: dict[int, Pivots], pruning: float) -> Column:
    """The pivots whose vectors may be nearer to a query than those of a given score."""

    @F.pandas_udf("array<int>")
    def reach(queries: pd.Series, floor: pd.Series) -> pd.Series:
        result = np.empty(len(queries), dtype=object)
        for dimension, places, matrix in _by_dimension(queries):
            own = pivots[dimension]
            distance = angles(directions(matrix), own.points)
            gaps = np.maximum(own.low - distance, distance - own.high)
            near = gaps <= radii(floor.iloc[places].to_numpy(), matrix, own.norm, pruning)[:, None]
            for place, chosen in zip(places, near, strict=True):
                result[place] = np.flatnonzero(chosen).astype(np.int32)
        return pd.Series(result)

    return reach


def _searched(shards: DataFrame, queries: DataFrame, visits: DataFrame, norms: dict[int, float], k: int, pruning: float) -> DataFrame:
    """The best ``k`` vectors that each visit of a query to a shard finds, from its ``floor`` on.

    A shard that many queries visit meets them in blocks, each of which builds its
    tree anew: that costs far less than the block's search.
    """

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        matrix, asked = np.stack(shard["vector"].to_numpy()), np.stack(block["vector"].to_numpy())
        tree = VantageTree(shard["vec_id"].to_numpy(), matrix, norms[matrix.shape[1]])
        query_ids, floor = block["query_id"].to_numpy(), block["floor"].to_numpy()
        ids, scores = tree.search(query_ids, asked, k, pruning, floor)
        result = pd.DataFrame({"query_id": np.repeat(query_ids, k), "vec_id": ids.ravel(), "score": scores.ravel()})
        return result[np.isfinite(result["score"]) & (result["score"] >= np.repeat(floor, k))]

    blocks = visits.groupBy(*SHARD).agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("query_id"), "blocks").cast("int").alias("block")
    stored_side = shards.join(blocks, SHARD).select(*SHARD, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "vec_id", "vector")
    query_side = visits.join(blocks, SHARD).select(*SHARD, block, "query_id", "floor").join(queries.select("query_id", "vector"), "query_id")
    key = [*SHARD, "block"]
    return stored_side.groupBy(*key).cogroup(query_side.groupBy(*key)).applyInPandas(search, FOUND)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, pruning: float = 1.0) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest other vectors of each query.

    ``vectors`` has ``vec_id`` and ``embedding``. Each task holds one shard and one
    block of queries, both of bounded size.
    """
    found = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("is_query"))
    found = found.filter(usable(F.col("vector"))).withColumn("dimension", F.size("vector"))
    found = stored(found.withColumn("largest", F.array_max(F.transform("vector", F.abs))), "vectors")
    pivots = drawn_pivots(found)
    if not pivots:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    norms = {dimension: own.norm for dimension, own in pivots.items()}

    placed = found.withColumn("near", nearest_pivot(pivots)("vector", F.lit(False))).select("dimension", "vec_id", "vector", "near.*")
    placed = stored(placed, "placed-vectors")
    ranges = placed.groupBy("dimension", "pivot").agg(F.min("angle").alias("low"), F.max("angle").alias("high"), F.count("*").alias("n"))
    ranges = stored(ranges.withColumn("parts", F.ceil(F.col("n") / SHARD_VECTORS).cast("int")), "pivot-ranges")
    parts = ranges.select("dimension", "pivot", "parts")
    shards = placed.join(parts, ["dimension", "pivot"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
    for dimension, own in pivots.items():
        # A pivot without vectors of its own lies out of every query's reach.
        low, high = np.full(len(own.points), np.inf), np.full(len(own.points), -np.inf)
        pivots[dimension] = Pivots(own.norm, own.points, low, high)
    for row in ranges.collect():
        pivots[row.dimension].low[row.pivot], pivots[row.dimension].high[row.pivot] = row.low, row.high

    queries = found.filter("is_query").select("dimension", F.col("vec_id").alias("query_id"), "vector").dropDuplicates(["query_id"])
    # A query's first shard is one that has vectors, whatever their angle.
    own = queries.withColumn("near", nearest_pivot(pivots)("vector", F.lit(True))).select("dimension", "query_id", "vector", "near.pivot")
    own = own.join(parts, ["dimension", "pivot"], "left").withColumn("home", F.pmod(F.xxhash64("query_id"), "parts").cast("int"))
    queries = stored(own.select("dimension", "query_id", "vector", "pivot", "home"), "queries")
    no_floor = F.lit(float("-inf")).alias("floor")
    visits = queries.filter("home is not null").select("dimension", "pivot", F.col("home").alias("part"), "query_id", no_floor)
    first = stored(_searched(shards, queries, visits, norms, k, pruning), "first-nearest")

    floors = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    asked = queries.join(floors, "query_id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
    asked = asked.withColumn("reached", F.explode(reached_pivots(pivots, pruning)("vector", "floor")))
    asked = asked.select("dimension", F.col("reached").alias("pivot"), "query_id", "floor", F.col("pivot").alias("own"), "home")
    asked = asked.join(parts, ["dimension", "pivot"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    seen = F.coalesce((F.col("pivot") == F.col("own")) & (F.col("part") == F.col("home")), F.lit(False))
    visits = stored(asked.filter(~seen).select(*SHARD, "query_id", "floor"), "visits")

    best = first.unionByName(_searched(shards, queries, visits, norms, k, pruning))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
