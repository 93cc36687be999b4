"""Approximate nearest neighbours by cosine, with one navigable graph per shard.

A shard holds a bounded number of vectors and a hierarchical small-world graph
over them: each layer is a random part of the one below, and every vector is
linked to near vectors that lie in different directions. The graph is a few flat
arrays of neighbour positions. A search starts in the sparse top layer, moves to
ever nearer vectors, and ends with a wide beam in the full bottom layer. All
queries of a batch take each step together. The shards' results are merged.

Every query visits every shard, so shards grow with the square root of the table, up
to a limit: building and searching then cost about the same. The queries travel to the
shards as they are, in blocks of bounded size, one block after another.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossmark.llm.hashing import mix
from crossmark.llm.storage import Workspace

#: Vectors of a shard: the least in large tables, and the most.
SHARD_ROWS, MOST_SHARD_ROWS = 8192, 32768
#: Bytes of the queries that are sent to all shards at once.
QUERY_BYTES = 16 << 20
_BATCH = 1024
#: Links of a vector; the bottom layer has twice as many.
LINKS = 16
BEAM = 96
_CHUNK = 512


def _linked(unit: np.ndarray, links: int) -> np.ndarray:
    """Neighbour positions of every vector, -1 where there are fewer.

    Candidates are taken nearest first, leaving out those that are nearer to a
    neighbour already taken than to the vector itself, and filled up with the
    nearest that were left out. Half the places go to such choices, the other
    half to vectors that chose this one.
    """
    n = len(unit)
    out = np.full((n, links), -1, np.int32)
    if n < 2:
        return out
    half, wide = max(links // 2, 1), min(2 * links, n - 1)
    chunk = max(min(_CHUNK, _CHUNK * SHARD_ROWS // n), 1)  # the table of scores stays as small in large shards
    for lo in range(0, n, chunk):
        rows = np.arange(lo, min(lo + chunk, n))
        near = unit[rows] @ unit.T
        near[np.arange(len(rows)), rows] = -np.inf
        found = np.argpartition(-near, wide - 1, axis=1)[:, :wide]
        score = np.take_along_axis(near, found, axis=1)
        order = np.argsort(-score, axis=1)
        found, score = np.take_along_axis(found, order, axis=1), np.take_along_axis(score, order, axis=1)
        between = np.einsum("qad,qbd->qab", unit[found], unit[found])
        taken = np.zeros(found.shape, bool)
        for j in range(wide):
            hidden = (taken & (between[:, j] > score[:, j, None])).any(axis=1)
            taken[:, j] = ~hidden & (taken.sum(axis=1) < half)
        first = np.argsort(~taken, axis=1, kind="stable")[:, :half]
        out[rows, : first.shape[1]] = np.take_along_axis(found, first, axis=1)
    source = np.repeat(np.arange(n), half)
    target = out[:, :half].ravel()
    mutual = (out[target, :half] == source[:, None]).any(axis=1)
    source, target = source[(target >= 0) & ~mutual], target[(target >= 0) & ~mutual]
    order = np.lexsort((mix(source.astype(np.uint64)), target))
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    fits = place < links - half
    out[target[fits], half + place[fits]] = source[fits]
    return out


@dataclass
class Graph:
    """``layers[k]`` holds the positions in layer ``k`` and their flat neighbour array; layer 0 has all."""

    unit: np.ndarray
    layers: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, unit: np.ndarray) -> Graph:
        chance = (mix(np.arange(len(unit), dtype=np.uint64) + np.uint64(1)) >> np.uint64(11)).astype(float) / 2**53
        level = np.floor(-np.log(chance + 1e-18) / np.log(LINKS)).astype(int)
        level[:1] = max(level.max(initial=0), 0)
        layers = []
        for k in range(level.max(initial=0) + 1):
            held = np.flatnonzero(level >= k)
            near = _linked(unit[held], LINKS if k else 2 * LINKS)
            layers.append((held, np.where(near >= 0, held[near], -1).astype(np.int32)))
        return cls(unit, layers)

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """For each unit query the positions of the nearest vectors found, -1 where there are fewer."""
        best = np.zeros((len(queries), 1), np.int64)
        for k in range(len(self.layers) - 1, -1, -1):
            best = self._walk(queries, best[:, :8], self.layers[k], beam if k == 0 else 8)
        return best

    def _walk(self, queries: np.ndarray, entry: np.ndarray, layer: tuple[np.ndarray, np.ndarray], beam: int) -> np.ndarray:
        held, links = layer
        row = np.arange(len(queries))
        beam = max(min(beam, len(held)), entry.shape[1])
        found = np.full((len(queries), beam), -1, np.int64)
        found[:, : entry.shape[1]] = entry
        score = np.full(found.shape, -np.inf)
        score[:, : entry.shape[1]] = np.where(entry >= 0, np.einsum("qbd,qd->qb", self.unit[entry], queries), -np.inf)
        done = found < 0
        met = np.zeros((len(queries), len(self.unit) + 1), bool)
        met[row[:, None], found] = True
        while len(row):
            next_ = np.where(done[row], -np.inf, score[row]).argmax(axis=1)
            row, next_ = (x[~done[row, next_]] for x in (row, next_))
            if not len(row):
                break
            done[row, next_] = True
            near = links[np.searchsorted(held, found[row, next_])].astype(np.int64)
            fresh = ~met[row[:, None], near] & (near >= 0)
            met[row[:, None], near] = True
            value = np.where(fresh, np.einsum("qbd,qd->qb", self.unit[near], queries[row]), -np.inf)
            every = np.concatenate([score[row], value], axis=1)
            order = np.argsort(-every, axis=1)[:, :beam]
            score[row] = np.take_along_axis(every, order, axis=1)
            found[row] = np.take_along_axis(np.concatenate([found[row], np.where(fresh, near, -1)], axis=1), order, axis=1)
            done[row] = np.take_along_axis(np.concatenate([done[row], ~fresh], axis=1), order, axis=1)
        return found


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise cosine in double precision; equal vectors give equal values."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def _build_shard(k: int):
    """One row per shard: its graph over distinct vectors, and the ids of each."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", kind="stable")
        vectors = np.stack(rows["vector"].to_numpy())
        order = np.lexsort((np.arange(len(vectors)), *vectors.T[::-1]))
        changed = np.concatenate([[True], (vectors[order][1:] != vectors[order][:-1]).any(axis=1)])
        group = np.cumsum(changed) - 1
        nth = np.arange(len(order)) - np.flatnonzero(changed)[group]
        ids = np.full((group[-1] + 1, k + 1), -1, np.int64)
        fits = nth <= k  # a query needs no more than the k smallest ids besides its own
        ids[group[fits], nth[fits]] = rows["id"].to_numpy()[order][fits]
        exists = np.zeros(ids.shape, bool)
        exists[group[fits], nth[fits]] = True
        distinct = vectors[order][changed]
        size = np.sqrt((distinct.astype(np.float64) ** 2).sum(axis=1, keepdims=True))
        graph = Graph.build((distinct / size).astype(np.float32))
        shard = pickle.dumps((graph, distinct, ids, exists), protocol=5)
        return pd.DataFrame({"dims": [rows["dims"].iloc[0]], "shard": [rows["shard"].iloc[0]], "graph": [shard]})

    return build


def _pack_queries(rows: pd.DataFrame) -> pd.DataFrame:
    block = pickle.dumps((rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy())), protocol=5)
    return pd.DataFrame({"dims": [rows["dims"].iloc[0]], "block": [rows["block"].iloc[0]], "queries": [block]})


def _search(k: int, beam: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stored, asked in zip(batch.column("graph"), batch.column("queries")):
                graph, vectors, ids, exists = pickle.loads(stored.as_py())
                every_id, every_query = pickle.loads(asked.as_py())
                for at in range(0, len(every_id), _BATCH):
                    query_ids, queries = every_id[at : at + _BATCH], every_query[at : at + _BATCH]
                    size = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1, keepdims=True))
                    found = graph.search((queries / size).astype(np.float32), max(beam, 2 * k))
                    q, j = np.nonzero(found >= 0)
                    near = found[q, j]
                    score = _cosines(queries[q], vectors[near])
                    other = exists[near] & (ids[near] != query_ids[q][:, None])
                    r, c = np.nonzero(other)
                    q, near, score = q[r], ids[near[r], c], score[r]
                    order = np.lexsort((near, -score, q))
                    q, near, score = q[order], near[order], score[order]
                    best = np.arange(len(q)) - np.searchsorted(q, q) < k
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(query_ids[q[best]]), pa.array(near[best]), pa.array(score[best])], ["query_id", "id", "score"]
                    )

    return search


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding", beam: int = BEAM
) -> DataFrame:
    """The ``k`` nearest other rows found for each row where ``is_query`` holds.

    Returns ``query_id, rank, key, score``: nearest first, ties to the smaller
    key, with the exact cosine of the original vectors as the score. Vectors that
    are null, zero, or hold a null or a non-finite component take no part. Only
    vectors of equal length are compared. Equal vectors share one place in the
    graph. Keys are expected to be distinct; a repeated one may be found twice.
    """
    work = Workspace(vectors.sparkSession, "ann")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).where(finite & F.exists(vector, lambda x: x != 0))
    usable = usable.select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.size(vector).alias("dims"), is_query.alias("asks")
    )
    number = usable.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking"), F.max("dims").alias("dims")).first()
    shard_rows = min(max(SHARD_ROWS, math.isqrt(1000 * number["all"])), MOST_SHARD_ROWS)
    shards = number["all"] // shard_rows + 1
    blocks = number["asking"] * (number["dims"] or 0) * 8 // QUERY_BYTES + 1
    spread = F.xxhash64("id")
    graphs = work.store(
        usable.withColumn("shard", F.pmod(spread, F.lit(shards)).cast("int"))
        .groupBy("dims", "shard")
        .applyInPandas(_build_shard(k), "dims int, shard int, graph binary")
        .repartition(shards)
    )
    queries = work.store(
        usable.where("asks")
        .withColumn("block", F.pmod(spread, F.lit(blocks)).cast("int"))
        .groupBy("dims", "block")
        .applyInPandas(_pack_queries, "dims int, block int, queries binary")
    )

    def search(block: int) -> DataFrame:
        asked = F.broadcast(queries.where(F.col("block") == block).select("dims", "queries"))
        pairs = graphs.join(asked, "dims").select("graph", "queries")
        return work.store(pairs.mapInArrow(_search(k, beam), "query_id long, id long, score double"))

    found = reduce(DataFrame.unionByName, [search(block) for block in range(blocks)])
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score"
    )
