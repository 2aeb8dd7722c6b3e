"""Approximate nearest neighbours by inner product: inverted lists with adaptive dimension scans.

Vectors are dealt to lists around trained centroids. A query scans the lists whose centroids
it agrees with most. Within a list the vectors are rotated at random and read in blocks of
dimensions: from the distance over the first dimensions a hypothesis test tells whether a
vector can still be among the best, given how well the best of a sample score. All queries of
a list take each block together, as one matrix product. What survives is scored on the
original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000
MAX_LISTS = 4096
GROUP_ROWS = 4096
DIMENSIONS_AT_ONCE = 16
#: Vectors of the sample that tell each query which score its neighbours reach at least.
BORDER_ROWS = 4096
#: Vectors to deal to their lists at a time.
DEALT_AT_ONCE = 256
#: Numbers in the largest arrays of a scan.
VALUES_AT_ONCE = 1 << 22
CAUTION = 2.1


def _distances(asked: np.ndarray, turned: np.ndarray) -> Iterator[tuple[float, float, np.ndarray]]:
    """Squared distances of rotated vectors over more and more dimensions, in one array that grows in place.

    With them come the factor to all dimensions and the one by which they may then exceed a limit.
    """
    size, partial = turned.shape[1], np.zeros((len(asked), len(turned)))
    for start in range(0, size, DIMENSIONS_AT_ONCE):
        stop = min(start + DIMENSIONS_AT_ONCE, size)
        one, other = asked[:, start:stop], turned[:, start:stop]
        partial += (one**2).sum(1)[:, None] + (other**2).sum(1) - 2 * (one @ other.T)
        yield size / stop, (1 + CAUTION / np.sqrt(stop)) ** 2 if stop < size else 1.0, partial


@dataclass
class Lists:
    """Centroids of the lists, a random rotation, some of the vectors and the number of lists to scan."""

    centroids: np.ndarray
    rotation: np.ndarray
    some_ids: np.ndarray
    some: np.ndarray
    probes: int

    def nearest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        scores = vectors @ self.centroids.T
        if count >= scores.shape[1]:
            return np.tile(np.arange(scores.shape[1]), (len(vectors), 1))
        return np.argpartition(-scores, count - 1, axis=1)[:, :count]

    def borders(self, ids: np.ndarray, vectors: np.ndarray, chosen: np.ndarray, k: int) -> np.ndarray:
        """A score for each query that k vectors of its chosen lists reach; -inf if too few are known.

        A scan with this border gives up none of these k, so it finds k neighbours at least.
        """
        if len(self.some) < k:
            return np.full(len(vectors), -np.inf)
        both = (vectors**2).sum(1)[:, None] + (self.some**2).sum(1)
        reached = vectors @ self.some.T
        for factor, caution, partial in _distances(vectors @ self.rotation, self.some @ self.rotation):
            np.minimum(reached, (both - partial * factor / caution) / 2, out=reached)
        scanned = np.zeros((len(vectors), len(self.centroids)), bool)
        np.put_along_axis(scanned, chosen, True, axis=1)
        out = ~scanned[:, self.nearest(self.some, 1)[:, 0]] | (ids[:, None] == self.some_ids)
        reached[out] = -np.inf
        return np.partition(reached, -k, axis=1)[:, -k] - 1e-10 * both.max(axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def usable(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """id and vector (array of double) of the rows that can take part.

    Left out are null, empty and zero vectors and those with a null or non-finite component.
    """
    v = F.col(column).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_column).alias("id"), v.alias("vector")).where(
        F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def fit_lists(base: DataFrame, rows: int, neighbours: int, seed: int = 5) -> Lists:
    """Fit centroids to a sample of at most SAMPLE_ROWS vectors and choose the number of lists to scan.

    That number is the smallest that finds 98 % of the sample's own nearest neighbours.
    """
    sample = base.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toPandas()
    x = np.array(sample["vector"].tolist())
    draw = np.random.default_rng(seed)
    distinct = np.unique(_unit(x), axis=0)
    count = int(np.clip(np.sqrt(rows), 1, min(MAX_LISTS, max(1, len(distinct) // 8))))
    centroids = distinct[draw.choice(len(distinct), count, replace=False)]
    for _ in range(10):
        owner = np.argmax(distinct @ centroids.T, axis=1)
        total = np.zeros_like(centroids)
        np.add.at(total, owner, distinct)
        filled = np.linalg.norm(total, axis=1) > 1e-9
        centroids[filled] = _unit(total[filled])
    lists = Lists(centroids, np.linalg.qr(draw.normal(size=(x.shape[1],) * 2))[0],
                  sample["id"].to_numpy()[:BORDER_ROWS], x[:BORDER_ROWS], count)
    owner = lists.nearest(x, 1)[:, 0]
    ranks = []
    for at in draw.choice(len(x), min(300, len(x)), replace=False):
        scores = x @ x[at]
        best = np.argsort(-scores)[: neighbours + 1]
        order = np.argsort(np.argsort(-(centroids @ x[at])))
        ranks.extend(order[owner[best]])
    lists.probes = int(min(count, np.quantile(ranks, 0.98) + 2))
    return lists


def scan(queries: np.ndarray, query_ids: np.ndarray, borders: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
         rotation: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, ids and scores of each query's best k vectors that reach its border, itself left out."""
    turned, square = vectors @ rotation, (vectors**2).sum(1)
    found = []
    step = max(1, VALUES_AT_ONCE // vectors.size)
    for at in range(0, len(queries), step):
        asking, border = queries[at : at + step], borders[at : at + step]
        both = (asking**2).sum(1)[:, None] + square
        # Squared distance that a vector of this length has if it scores just as well as the border.
        most = np.maximum(both - 2 * border[:, None], 0)
        alive = query_ids[at : at + step, None] != ids
        for factor, caution, partial in _distances(asking @ rotation, turned):
            alive &= ~(partial * factor > most * caution + 1e-9 * both)
            if np.count_nonzero(alive) * DIMENSIONS_AT_ONCE < alive.size:
                break
        query, vector = np.nonzero(alive)
        scores = (vectors[vector] * asking[query]).sum(1)
        order = np.lexsort((ids[vector], -scores, query))
        query, vector, scores = query[order], vector[order], scores[order]
        best = (np.arange(len(query)) - np.searchsorted(query, query) < k) & ~(scores < border[query])
        found.append((query_ids[at + query[best]], ids[vector[best]], scores[best]))
    return tuple(np.concatenate(column) for column in zip(*found))


def nearest_neighbours(base: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k best vectors of `base` by inner product for each query, a query's own id left out.

    Both tables have id (long) and vector (array of double, see `usable`). Vectors of another
    length than the most common one in `base` (ties: the smaller) take no part. Equal scores rank the smaller id first.
    Returns query_id, rank (from 1), id and score; there are no rows without a candidate. Long
    lists, and long lists of queries that scan one list, are split into groups of bounded size.
    """
    spark = base.sparkSession
    out = "query_id long, rank int, id long, score double"
    common = base.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return spark.createDataFrame([], out)
    right_size = F.size("vector") == common["size"]
    base, queries = base.where(right_size), queries.where(right_size)
    lists = fit_lists(base, base.count(), k)

    def deal(count: int, borders: bool = False):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in (b.slice(at, DEALT_AT_ONCE) for b in batches for at in range(0, b.num_rows, DEALT_AT_ONCE)):
                vectors = part.column("vector").flatten().to_numpy().reshape(part.num_rows, -1)
                chosen = lists.nearest(vectors, count)
                if borders:
                    ids = part.column("id").to_numpy(zero_copy_only=False)
                    part = part.append_column("border", pa.array(lists.borders(ids, vectors, chosen, k)))
                rows = pa.array(np.repeat(np.arange(len(chosen)), chosen.shape[1]))
                yield part.take(rows).append_column("list", pa.array(chosen.ravel().astype(np.int32)))
        return run

    dealt = base.select("id", "vector").mapInArrow(deal(1), "id long, vector array<double>, list int")
    asking = queries.select("id", "vector").mapInArrow(
        deal(lists.probes, borders=True), "id long, vector array<double>, border double, list int")

    def groups(table: DataFrame) -> dict[int, int]:
        return {r.list: -(-r["count"] // GROUP_ROWS) for r in table.groupBy("list").count().collect()}

    parts, asks = groups(dealt), groups(asking)
    sizes = [(i, n, asks[i]) for i, n in parts.items() if i in asks] or [(-1, 1, 1)]

    def split(table: DataFrame, own: str, other: str) -> DataFrame:
        """Deal each list's rows to its groups and repeat them for every group of the other side."""
        groups_of = spark.createDataFrame(sizes, "list int, parts int, asks int")
        return (table.join(F.broadcast(groups_of), "list")
                .withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))))

    def search(one: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if one.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        found = scan(np.array(asked["vector"].tolist()), asked["id"].to_numpy(), asked["border"].to_numpy(),
                     one["id"].to_numpy(), np.array(one["vector"].tolist()), lists.rotation, k)
        return pd.DataFrame(dict(zip(("query_id", "id", "score"), found)))

    keys = ["list", "part", "ask"]
    found = (split(dealt, "part", "ask").groupBy(*keys).cogroup(split(asking, "ask", "part").groupBy(*keys))
             .applyInPandas(search, "query_id long, id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
