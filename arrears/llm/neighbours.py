"""Nearest neighbours by inner product, from a navigable small-world graph per shard.

Vectors are dealt to shards of bounded size. Each shard builds a hierarchical
graph: every vector has a top layer drawn at random, each layer links a vector to near and
diverse others, and a search walks down from the sparse layers. A graph is
stored as flat arrays of neighbours, one row for each shard. Blocks of queries
then search every shard, and the best of all shards are merged.

Insertion and search advance many vectors at once, so that the work is in numpy.
Links are chosen by inner product after adding a coordinate that gives all
vectors the same length, which makes the nearest vector the one with the largest product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrears.llm.tables import written

NEAREST = 20
SHARD = 8192
QUERIES = 1024
LINKS = 16
#: Candidates that insertion and search keep.
BREADTH, SEARCH_BREADTH = 64, 256
#: A query set for reports: ids that this divides.
QUERY_EVERY = 20


class Graph:
    def __init__(self, points: np.ndarray, layers: list[np.ndarray] | None = None):
        self.points = points  # in order of insertion; each layer links those with a row in it
        self.layers = layers if layers is not None else []

    def _walk(self, links: np.ndarray, queries: np.ndarray, start: np.ndarray, breadth: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``breadth`` points that each query reaches, best first (-1: none), and their products."""
        n, rows = len(queries), np.arange(len(queries))[:, None]
        ids = np.full((n, breadth), -1)
        near = np.full((n, breadth), -np.inf)
        open_ = np.zeros((n, breadth), bool)
        seen = np.zeros((n, len(self.points) + 1), bool)  # the last column stands for "none"
        seen[:, -1] = True
        width = min(start.shape[1], breadth)
        ids[:, :width] = start[:, :width]
        near[:, :width] = np.einsum("nkd,nd->nk", self.points[start[:, :width]], queries)
        open_[:, :width] = True
        seen[rows, start] = True
        active = np.arange(n)
        while len(active):
            at = active[:, None]
            order = np.argsort(-np.where(open_[active], near[active], -np.inf), axis=1)[:, :4]  # the best unvisited four
            ok = open_[at, order]
            open_[at, order] = False
            new = np.where(ok[..., None], links[ids[at, order]], -1).reshape(len(active), -1)
            new.sort(axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[seen[at, new]] = -1
            seen[at, new] = True
            product = np.where(new >= 0, np.einsum("nkd,nd->nk", self.points[new], queries[active]), -np.inf)
            all_near = np.concatenate([near[active], product], 1)
            best = np.argpartition(-all_near, breadth - 1, axis=1)[:, :breadth]
            take = np.arange(len(active))[:, None]
            near[active] = all_near[take, best]
            ids[active] = np.concatenate([ids[active], new], 1)[take, best]
            open_[active] = np.concatenate([open_[active], new >= 0], 1)[take, best]
            active = active[open_[active].any(1)]
        order = np.argsort(-near, axis=1)
        return ids[rows, order], near[rows, order]

    def _diverse(self, owner: np.ndarray, ids: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Of candidates sorted by nearness, those nearer to the owner than to any chosen before; then the nearest others."""
        n, rows = len(owner), np.arange(len(owner))
        chosen, count = np.full((n, LINKS), -1), np.zeros(n, int)
        left = (ids >= 0) & (ids != owner[:, None])
        for k in range(ids.shape[1]):
            others = np.einsum("nkd,nd->nk", self.points[chosen], self.points[ids[:, k]])
            covered = (np.where(chosen >= 0, others, -np.inf) >= near[:, k, None]).any(1)
            take = left[:, k] & ~covered & (count < LINKS)
            chosen[rows[take], count[take]] = ids[take, k]
            left[take, k] = False
            count += take
        for k in range(ids.shape[1]):
            take = left[:, k] & (count < LINKS)
            chosen[rows[take], count[take]] = ids[take, k]
            count += take
        return chosen

    def _link(self, links: np.ndarray, new: np.ndarray, ids: np.ndarray, near: np.ndarray) -> None:
        links[new] = self._diverse(new, ids, near)
        source, target = np.repeat(new, LINKS), links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        owners, first, count = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(owners), count.max(initial=0)), -1)
        back[np.repeat(np.arange(len(owners)), count), np.arange(len(target)) - np.repeat(first, count)] = source
        ids = np.sort(np.concatenate([links[owners], back], 1), axis=1)
        ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
        near = np.where(ids >= 0, np.einsum("nkd,nd->nk", self.points[ids], self.points[owners]), -np.inf)
        order = np.argsort(-near, axis=1)[:, :3 * LINKS]
        rows = np.arange(len(owners))[:, None]
        links[owners] = self._diverse(owners, ids[rows, order], near[rows, order])

    def build(self, seed: int = 1) -> Graph:
        """Insert all points, in steps that at most double the graph. Points of higher layers come first."""
        n = len(self.points)
        sizes = [n]
        while sizes[-1] > 2 * LINKS:
            sizes.append(sizes[-1] // LINKS + 1)
        self.layers = [np.full((n, LINKS), -1) for _ in sizes]
        at = 0
        while at < n:
            new = np.arange(at, min(n, at + max(64, min(at, 512))))
            inside = self.points[new] @ self.points[new].T
            start = np.zeros((len(new), 1), int)
            for layer in range(len(sizes) - 1, -1, -1):
                ids, near = (self._walk(self.layers[layer], self.points[new], start, BREADTH) if at
                             else (np.full((len(new), 1), -1), np.full((len(new), 1), -np.inf)))
                start = np.maximum(ids[:, :4], 0) if at else start
                here = new < sizes[layer]
                if here.any():
                    own = np.argsort(-np.where(here[None, :], inside, -np.inf), axis=1)[:, :BREADTH]
                    own_near = np.take_along_axis(np.where(here[None, :], inside, -np.inf), own, 1)
                    ids = np.concatenate([ids, np.where(np.isfinite(own_near), new[own], -1)], 1)[here]
                    near = np.concatenate([near, own_near], 1)[here]
                    order = np.argsort(-near, axis=1)[:, :BREADTH]
                    self._link(self.layers[layer], new[here], np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1))
            at = new[-1] + 1
        return self

    def search(self, queries: np.ndarray, breadth: int = SEARCH_BREADTH) -> np.ndarray:
        start = np.zeros((len(queries), 1), int)
        for layer in self.layers[:0:-1]:
            start = np.maximum(self._walk(layer, queries, start, 4)[0][:, :4], 0)
        return self._walk(self.layers[0], queries, start, breadth)[0]


def _build(shard: pd.DataFrame) -> pd.DataFrame:
    shard = shard.sample(frac=1, random_state=1)
    vectors = np.stack(shard["vector"].to_numpy()).astype(np.float64)
    length = (vectors ** 2).sum(1)
    points = np.column_stack([vectors, np.sqrt(np.maximum(length.max() - length, 0))]) / np.sqrt(length.max())
    graph = Graph(points.astype(np.float32)).build()
    return pd.DataFrame({
        "shard": shard["shard"].iloc[:1].to_numpy(), "dims": [vectors.shape[1]], "points": [graph.points.tobytes()],
        "vectors": [vectors.tobytes()], "links": [np.stack(graph.layers).astype(np.int32).tobytes()],
        "ids": [shard["ids"].tolist()]})


def _search(graphs: pd.DataFrame, queries: pd.DataFrame, nearest: int) -> pd.DataFrame:
    out = {"query_id": [], "vec_id": [], "score": []}
    if len(graphs) and len(queries):
        g = graphs.iloc[0]
        vectors = np.frombuffer(g["vectors"]).reshape(-1, g["dims"])
        links = np.frombuffer(g["links"], np.int32).reshape(-1, len(vectors), LINKS)
        graph = Graph(np.frombuffer(g["points"], np.float32).reshape(len(vectors), -1), list(links))
        asked = np.stack(queries["vector"].to_numpy()).astype(np.float64)
        found = graph.search(np.column_stack([asked, np.zeros(len(asked))]).astype(np.float32))
        scores = np.where(found >= 0, np.einsum("nkd,nd->nk", vectors[found], asked), -np.inf)
        for query, ids, row in zip(queries["query_id"], found, scores):
            # One more, as the query finds itself, and all that are as near as the last.
            least = np.sort(row)[::-1][:nearest + 1][-1]
            for k in np.flatnonzero(row >= least):
                if ids[k] >= 0:
                    same = [i for i in g["ids"][ids[k]] if i != query]
                    out["query_id"] += [query] * len(same)
                    out["vec_id"] += same
                    out["score"] += [row[k]] * len(same)
    return pd.DataFrame(out).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``nearest`` vectors to each query.

    Both tables have ``vec_id`` and ``embedding``; a query's own vec_id is no
    answer. Ties go to the smaller vec_id. Vectors that are null, zero or hold
    nulls or numbers that are not finite take no part, nor do rows without
    vec_id; vectors are compared with those of the same length alone. Equal vectors are one
    point of a graph, with the least ids that could be answers. Repeated rows count once.
    """
    usable = lambda df: (df.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).filter(
        F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))).distinct())
    least = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    points = written(usable(vectors).withColumn("_nr", least).filter(F.col("_nr") <= nearest + 1).groupBy("vector")
                     .agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "points")
    asked = written(usable(queries).withColumnRenamed("vec_id", "query_id"), "queries")
    parts = points.groupBy(F.size("vector").alias("dims")).agg(F.ceil(F.count("*") / SHARD).alias("shards"))
    blocks = asked.groupBy(F.size("vector").alias("dims")).agg(F.ceil(F.count("*") / QUERIES).alias("blocks"))
    plan = written(parts.join(blocks, "dims"), "search-plan")  # a row for each length of vectors
    shard = F.struct("dims", F.pmod(F.xxhash64("vector"), "shards").alias("nr"))
    graphs = written(points.withColumn("dims", F.size("vector")).join(plan, "dims").select(shard.alias("shard"), "ids", "vector")
                     .withColumn("shard", F.concat_ws("-", "shard.dims", "shard.nr")).groupBy("shard")
                     .applyInPandas(_build, "shard string, dims int, points binary, vectors binary, links binary, ids array<array<bigint>>"),
                     "graphs")
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    to_search = (asked.withColumn("dims", F.size("vector")).join(plan, "dims")
                 .withColumn("block", F.pmod(F.xxhash64("query_id"), "blocks")).withColumn("nr", each("shards"))
                 .select(F.concat_ws("-", "dims", "nr").alias("shard"), "block", "query_id", "vector"))
    copies = graphs.join(plan, "dims").withColumn("block", each("blocks")).drop("shards", "blocks")
    found = copies.groupBy("shard", "block").cogroup(to_search.groupBy("shard", "block")).applyInPandas(
        lambda g, q: _search(g, q, nearest), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest neighbours, among all embeddings, of every twentieth."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0))
