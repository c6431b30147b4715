"""Exact top-k search by inner product with M-trees."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.llm.common import stored


class MTree:
    """A paged metric tree over integer vectors, searched by inner product.

    A further coordinate gives all vectors the same length, so that the
    nearest vector by Euclidean distance is the one with the highest inner
    product.  Each entry of a page stores its distance to the page's pivot,
    and entries of inner pages also the radius that covers all below them.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, page: int = 128, fan: int = 16):
        self.ids, self.points, self.page, self.fan = ids, points, page, fan
        self.square = (points * points).sum(axis=1)
        self.most = float(self.square.max(initial=0.0))
        self.lift = np.sqrt(self.most - self.square)
        everything = np.arange(len(ids))
        self.root = self._build(everything, self._distances(everything, 0)) if len(ids) else None

    def _distances(self, rows: np.ndarray, pivot: int) -> np.ndarray:
        """Distances between stored vectors, the further coordinate included."""
        inner = self.points[rows] @ self.points[pivot] + self.lift[rows] * self.lift[pivot]
        return np.sqrt(np.maximum(2 * self.most - 2 * inner, 0.0))

    def _build(self, rows: np.ndarray, to_pivot: np.ndarray) -> tuple:
        """A leaf ``(rows, distances)`` or an inner page ``(pivots, distances, radii, pages)``."""
        if len(rows) <= self.page:
            return rows, to_pivot
        # Each new pivot is the vector farthest from the pivots so far.
        pivots = [int(to_pivot.argmax())]
        nearest = self._distances(rows, rows[pivots[0]])
        owner = np.zeros(len(rows), np.int64)
        while len(pivots) < min(self.fan, -(-len(rows) // self.page)) and nearest.max() > 0:
            pivots.append(int(nearest.argmax()))
            distances = self._distances(rows, rows[pivots[-1]])
            closer = distances < nearest
            owner[closer] = len(pivots) - 1
            nearest = np.where(closer, distances, nearest)
        if len(pivots) == 1 or np.bincount(owner).max() > 0.95 * len(rows):  # hardly any distances to split by
            owner = np.arange(len(rows)) % len(pivots) if len(pivots) > 1 else np.arange(len(rows)) // self.page
            pivots = [int(np.flatnonzero(owner == n)[0]) for n in range(int(owner.max()) + 1)]
        radii, pages = [], []
        for n, pivot in enumerate(pivots):
            own = rows[owner == n]
            distances = self._distances(own, rows[pivot])
            radii.append(distances.max())
            pages.append(self._build(own, distances))
        return rows[pivots], to_pivot[pivots], np.array(radii), pages

    def search(self, query: np.ndarray, own_id: int, k: int) -> list[tuple[int, int]]:
        """The ``k`` best ``(-score, id)`` but for ``own_id``, ties to the smaller id."""
        best: list[tuple[int, int]] = []
        if self.root is None:
            return best
        base = float(query @ query) + self.most
        slack = 1e-6 * (1.0 + base)  # distances are rounded, scores are not

        def ceiling(distance: np.ndarray) -> np.ndarray:
            """The highest inner product that a vector at least so far away can have."""
            return (base - np.maximum(distance, 0.0) ** 2) / 2 + slack

        first = float(np.sqrt(max(base - 2 * float(query @ self.points[0]), 0.0)))
        tick = count()
        queue = [(-np.inf, next(tick), first, self.root)]
        while queue:
            bound, _, here, node = heappop(queue)
            least = -best[k - 1][0] if len(best) >= k else -np.inf
            if -bound < least:
                break
            rows, to_pivot = node[0], node[1]
            gap = np.abs(here - to_pivot)
            if len(node) == 2:
                rows = rows[ceiling(gap) >= least]
                scores = self.points[rows] @ query
                near = np.flatnonzero(scores >= least)
                found = [(-int(s), int(i)) for s, i in zip(scores[near], self.ids[rows[near]]) if i != own_id]
                best = sorted(best + found)[:k]
                continue
            # Triangle inequality: the stored distances rule out pages before their pivots are looked at.
            chosen = np.flatnonzero(ceiling(gap - node[2]) >= least)
            distances = np.sqrt(np.maximum(base - 2 * (self.points[rows[chosen]] @ query), 0.0))
            for n, d, top in zip(chosen, distances, ceiling(distances - node[2][chosen])):
                if top >= least:
                    heappush(queue, (-top, next(tick), float(d), node[3][n]))
        return best


def _matrix(column: pa.ListScalar, width: int) -> np.ndarray:
    """Vectors of one row as float64, which holds these integers exactly; shorter ones end in zeros."""
    lists = column.values
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    rows = np.repeat(np.arange(len(lists)), sizes)
    at = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[rows, at] = lists.flatten().to_numpy()
    return out


def top_matches(
    vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, tree_rows: int = 8192, block_rows: int = 1024
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest inner products of each query.

    Both frames have ``vec_id`` and ``embedding``.  Components are scaled and
    rounded down to integers.  Rows with a null id or vector, or a component
    that is null or not finite, take no part, and no query finds rows with
    its own id.  Equal scores rank by the smaller id; repeated rows are
    found each, repeated queries are answered once.  Shorter vectors count
    as if they ended in zeros.

    The vectors are dealt to trees of about ``tree_rows``, the queries to
    blocks; every block searches every tree, and only the best of each
    search are shuffled.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def dealt(frame: DataFrame, rows: int, name: str) -> DataFrame:
        frame = frame.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
        frame = stored(frame.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("v")), name)
        groups = max(1, -(-frame.count() // rows))
        # Repeated rows go to different trees.
        key = F.pmod(F.xxhash64("vec_id", "v", *([F.rand(7)] if name == "trees" else [])), F.lit(groups))
        return frame.groupBy(key.alias(f"{name}_n")).agg(
            F.collect_list("vec_id").alias(f"{name}_ids"), F.collect_list("v").alias(f"{name}_v")
        )

    trees = dealt(vectors, tree_rows, "trees")
    blocks = dealt(queries.dropDuplicates(["vec_id", "embedding"]), block_rows, "blocks")
    # Not a join of rows: each pair is a whole tree and a whole block of the stated queries.
    pairs = stored(trees, "trees").crossJoin(stored(blocks, "blocks"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, tree = None, None
        for batch in batches:
            column = {name: batch.column(n) for n, name in enumerate(batch.schema.names)}
            for row in range(batch.num_rows):
                sides = column["trees_v"][row], column["blocks_v"][row]
                width = max([0, *(int(np.diff(s.values.offsets.to_numpy()).max(initial=0)) for s in sides)])
                number = (column["trees_n"][row].as_py(), width)
                if number != last:
                    tree = MTree(column["trees_ids"][row].values.to_numpy(), _matrix(sides[0], width))
                    last = number
                found = []
                ids = column["blocks_ids"][row].values.to_pylist()
                for own, query in zip(ids, _matrix(sides[1], width)):
                    found += [(own, vec_id, -score) for score, vec_id in tree.search(query, own, k)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["query_id", "vec_id", "score"])

    hits = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
