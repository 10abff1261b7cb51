"""Nearest neighbours by cosine from navigable small-world graphs, one per shard.

Vectors are dealt to shards of bounded size. A shard's task builds a
hierarchical graph over its distinct vectors and then streams the queries
through it; the shards' results are merged per query. A graph is a flat array
of neighbours per level. Nodes are added and searched in groups, so that every
step is one array operation for the whole group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.session import job
from riverbed.sources.tables import read_table

SHARD_ROWS = 1 << 13
LINKS = 16  # neighbours of a node on upper levels; twice as many on the lowest
BUILD_WIDTH = 48  # candidates kept while adding a node
SEARCH_WIDTH = 96  # candidates kept while searching
GROUP = 256


class SmallWorld:
    """Graph over the rows of ``vectors``, which have length one."""

    def __init__(self, vectors: np.ndarray, seed: int = 11):
        self.vectors = vectors
        n = len(vectors)
        order = np.random.default_rng(seed).permutation(n)
        # Level k holds one node in LINKS of level k - 1; nodes are added top level first.
        self.sizes = [n]
        while self.sizes[-1] > 4 * LINKS:
            self.sizes.append(self.sizes[-1] // LINKS)
        self.order = order
        self.graphs = [np.full((n, LINKS * (2 if level == 0 else 1)), -1, dtype=np.int32) for level in range(len(self.sizes))]
        self.top = order[: self.sizes[-1]]
        for level in range(len(self.sizes) - 1, -1, -1):
            members = order[: self.sizes[level]]
            done = min(len(members), 4 * LINKS)
            self._link(level, members[:done], np.broadcast_to(members[:done], (done, done)))
            while done < len(members):
                # A group is at most a fifth of what is there, so that its members find near nodes.
                group = members[done: done + max(LINKS, min(GROUP, done // 5))]
                near, _ = self._search(vectors[group], BUILD_WIDTH, down_to=level, start=members[:1] if level == len(self.sizes) - 1 else None)
                self._link(level, group, np.hstack([near, np.broadcast_to(group, (len(group), len(group)))]))
                done += len(group)

    def _link(self, level: int, nodes: np.ndarray, candidates: np.ndarray) -> None:
        """Connect nodes with the best of their candidates, both ways."""
        graph = self.graphs[level]
        graph[nodes] = self._chosen(nodes, candidates, graph.shape[1] // 2, graph.shape[1])
        source = np.repeat(nodes, graph.shape[1])
        target = graph[nodes].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        touched, first, count = np.unique(target, return_index=True, return_counts=True)
        incoming = np.full((len(touched), int(count.max(initial=0))), -1, dtype=np.int64)
        incoming[np.repeat(np.arange(len(touched)), count), np.arange(len(target)) - np.repeat(first, count)] = source
        graph[touched] = self._chosen(touched, np.hstack([graph[touched], incoming]), graph.shape[1], graph.shape[1])

    def _chosen(self, nodes: np.ndarray, candidates: np.ndarray, most: int, width: int) -> np.ndarray:
        """For each node up to ``most`` candidates, nearest first, passing over those nearer to a chosen one; then the nearest of these."""
        near = (self.vectors[candidates] @ self.vectors[nodes][:, :, None])[:, :, 0]
        near[(candidates < 0) | (candidates == nodes[:, None])] = -np.inf
        order = np.argsort(-near, axis=1, kind="stable")[:, : 2 * most]
        candidates, near = np.take_along_axis(candidates, order, 1), np.take_along_axis(near, order, 1)
        near[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -np.inf  # found twice
        among = self.vectors[candidates]
        between = among @ among.transpose(0, 2, 1)
        taken = np.zeros(near.shape, dtype=bool)
        for k in range(near.shape[1]):
            hidden = (taken[:, :k] & (between[:, k, :k] > near[:, k, None])).any(axis=1)
            taken[:, k] = np.isfinite(near[:, k]) & ~hidden & (taken[:, :k].sum(axis=1) < most)
        rank = np.where(taken, 0, np.where(np.isfinite(near), 1, 2))
        order = np.argsort(rank, axis=1, kind="stable")[:, :most]
        out = np.full((len(nodes), width), -1, dtype=np.int32)
        chosen = np.where(np.take_along_axis(rank, order, 1) < 2, np.take_along_axis(candidates, order, 1), -1)
        out[:, : chosen.shape[1]] = chosen
        return out

    def _search(self, queries: np.ndarray, width: int, down_to: int = 0, start: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Nodes near each query and their cosines, best first, by best-first search from the top level down."""
        start = self.top if start is None else start
        near = queries @ self.vectors[start].T
        best = np.argsort(-near, axis=1)[:, :width]
        found, near = start[best].astype(np.int64), np.take_along_axis(near, best, 1)
        rows = np.arange(len(queries))[:, None]
        for level in range(len(self.sizes) - 1, down_to - 1, -1):
            keep = width if level == down_to else 8
            found, near = found[:, :keep], near[:, :keep]
            seen = np.zeros((len(queries), len(self.vectors) + 1), dtype=bool)
            seen[:, -1] = True  # where missing neighbours (-1) point
            seen[rows, found] = True
            opened = np.zeros(found.shape, dtype=bool)
            while True:
                # Open the nearest four unopened candidates of every query at once.
                waiting = np.where(opened | ~np.isfinite(near), -np.inf, near)
                pick = np.argsort(-waiting, axis=1, kind="stable")[:, :4]
                live = np.isfinite(np.take_along_axis(waiting, pick, 1))
                if not live.any():
                    break
                opened[rows, pick] |= live
                around = np.where(live[:, :, None], self.graphs[level][np.take_along_axis(found, pick, 1)], -1).reshape(len(queries), -1)
                around = np.sort(around, axis=1)
                fresh = ~seen[rows, around]
                fresh[:, 1:] &= around[:, 1:] != around[:, :-1]
                seen[rows, around] = True
                r, c = np.nonzero(fresh)
                cosines = np.full(around.shape, -np.inf, dtype=near.dtype)
                cosines[r, c] = np.einsum("ij,ij->i", self.vectors[around[r, c]], queries[r])
                found, near = np.hstack([found, around]), np.hstack([near, cosines])
                opened = np.hstack([opened, np.zeros(around.shape, dtype=bool)])
                best = np.argsort(-near, axis=1, kind="stable")[:, :keep]
                found, near, opened = (np.take_along_axis(x, best, 1) for x in (found, near, opened))
        return np.where(np.isfinite(near), found, -1), near

    def nearest(self, queries: np.ndarray, count: int) -> np.ndarray:
        """About the ``count`` nearest nodes of each query; -1 where there are fewer."""
        return self._search(queries, max(count, SEARCH_WIDTH))[0][:, :count]


class Shard:
    """A shard's vectors with their ids; equal vectors share a node of the graph."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, count: int):
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        new = np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1))
        self.ids, self.first = ids, np.append(np.flatnonzero(new), len(ids))
        self.vectors = vectors[new]
        self.lengths = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        self.graph = SmallWorld((self.vectors / self.lengths[:, None]).astype(np.float32))
        self.count = count

    def answer(self, ids: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Up to ``count`` (query, neighbour, cosine) for every query, which is no neighbour of its own."""
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        nodes = self.graph.nearest((vectors / lengths[:, None]).astype(np.float32), self.count + 1)
        for query, vector, length, near in zip(ids.tolist(), vectors, lengths, nodes, strict=True):
            near = near[near >= 0]
            cosines = (self.vectors[near] * vector).sum(axis=1) / (self.lengths[near] * length)
            # Of equal vectors only the smallest ids can be among the results, one more than asked for the query itself.
            pairs = [(-c, i) for k, c in zip(near.tolist(), cosines.tolist(), strict=True)
                     for i in self.ids[self.first[k]: min(self.first[k + 1], self.first[k] + self.count + 1)].tolist() if i != query]
            yield from ((query, i, -c) for c, i in sorted(pairs)[: self.count])


def nearest_neighbours(index: DataFrame, queries: DataFrame, key: str, vector: str, count: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``count`` nearest rows of ``index`` for each query: query_id, rank (from 1), the neighbour's key, score.

    Nearness is the cosine in double precision; ties go to the smaller key. A
    query is not its own neighbour. Vectors that are NULL, zero, or hold NULL
    or non-finite numbers take no part, nor do rows without a key. The search
    is approximate; every row is indexed.
    """
    def usable(df: DataFrame) -> DataFrame:
        values = F.col(f"`{vector}`").cast("array<double>")
        finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        return df.select(F.col(f"`{key}`").alias("id"), values.alias("v")).where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))

    rows = usable(index)
    shards = 1 + rows.count() // shard_rows
    dealt = rows.select((F.pmod(F.xxhash64("id"), F.lit(shards))).cast("int").alias("shard"), F.lit(0).alias("asks"), "id", "v")
    asked = usable(queries).select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1).cast("int"))).alias("shard"), F.lit(1).alias("asks"), "id", "v")
    ordered = dealt.unionByName(asked).repartition(shards, "shard").sortWithinPartitions("shard", "asks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, shard = None, [], None
        for batch in batches:
            places = batch.column(0).to_numpy() * 2 + batch.column(1).to_numpy()
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(places)) + 1, [len(places)]])
            for lo, hi in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                if hi == lo:
                    continue
                if places[lo] >> 1 != current:
                    current, held, shard = places[lo] >> 1, [], None
                lists = batch.column(3).slice(lo, hi - lo)
                ids, vectors = batch.column(2).slice(lo, hi - lo).to_numpy(), lists.flatten().to_numpy().reshape(hi - lo, -1)
                if places[lo] & 1 == 0:
                    held.append((ids, vectors))
                    continue
                if not held:
                    continue
                if shard is None:
                    shard = Shard(np.concatenate([i for i, _ in held]), np.concatenate([v for _, v in held]), count)
                for start in range(0, len(ids), GROUP):
                    found = list(shard.answer(ids[start: start + GROUP], vectors[start: start + GROUP]))
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names=["query_id", "id", "score"])

    found = ordered.mapInArrow(run, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", F.col("id").alias(key), "score")


@job
def embedding_neighbours_query(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    rows = read_table(spark, root, "embeddings", ["vec_id", "embedding"])
    return nearest_neighbours(rows, rows.where("vec_id % 50 = 0"), "vec_id", "embedding", 5)
