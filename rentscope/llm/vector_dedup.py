"""Near-duplicate embeddings: all pairs above a cosine, and what they connect."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm import cover_tree
from rentscope.llm.common import chunks, stored
from rentscope.llm.cover_tree import SLACK, CoverTree
from rentscope.llm.graph import connected_components

#: Balls of the two upper levels: sites, and rings of halving radii around each.
SITES, RINGS = 128, 6
#: Sites are chosen among so many vectors; every vector is placed.
SAMPLE = 2048
#: A page of vectors holds about so many numbers.
PAGE_NUMBERS = 1 << 18

TREE = "start array<long>, end array<long>, centre array<long>, radius array<double>, after array<long>"


def _unit(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of length one; missing last entries count as zero."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    rows = np.repeat(np.arange(len(column)), sizes)
    at = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[rows, at] = column.flatten().to_numpy()
    out /= np.maximum(np.abs(out).max(axis=1, keepdims=True), 1e-300)  # so that no square over- or underflows
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def choose_sites(sample: np.ndarray, near: float) -> np.ndarray:
    """Centres for the upper level: first where most vectors lie within ``near``, then far from all others."""
    inner = sample @ sample.T
    close = inner >= 1 - near * near / 2
    crowd = close.sum(axis=1)
    chosen: list[int] = []
    while len(chosen) < SITES // 2 and crowd.max(initial=0) > 1:
        chosen.append(int(crowd.argmax()))
        crowd = crowd - (close & close[chosen[-1]]).sum(axis=1)
        crowd[close[chosen[-1]]] = 0
    nearest = inner[chosen].max(axis=0) if chosen else np.full(len(sample), -2.0)
    while len(chosen) < min(SITES, len(sample)) and nearest.min() < 1 - SLACK:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, inner[chosen[-1]])
    return sample[chosen]


def _compare_balls(sites: np.ndarray, balls: list, limit: float) -> tuple[list, list]:
    """Pairs of balls that need a closer look, and pairs whose vectors are all linked."""
    site = np.array([b["site"] for b in balls])
    low, high = np.array([b["nearest"] for b in balls]), np.array([b["farthest"] for b in balls])
    open_, whole = [], []
    for n in range(len(balls)):
        apart = cover_tree.distances(sites[site[n:]], sites[site[n]])
        apart[site[n:] == site[n]] = 0.0
        least = np.maximum(apart - high[n] - high[n:], np.where(apart == 0, np.maximum(low[n] - high[n:], low[n:] - high[n]), 0))
        linked = apart + high[n] + high[n:] < limit - SLACK
        whole += [(n, n + int(m)) for m in np.flatnonzero(linked)]
        open_ += [(n, n + int(m)) for m in np.flatnonzero(~linked & (least <= limit + SLACK))]
    return open_, whole


def _place(rows: DataFrame, sites: np.ndarray, width: int) -> DataFrame:
    """Each vector with its nearest site, its distance and its ring."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, 1 << 22):
            points = _unit(batch.column(2), width)
            site = (points @ sites.T).argmax(axis=1)
            distance = np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", points, sites[site]), 0.0))
            ring = np.clip(np.floor(-np.log2(np.maximum(distance, 1e-9))), 0, RINGS - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(site * RINGS + ring), pa.array(distance)], [*batch.schema.names, "ball", "distance"]
            )

    kind = dict(rows.dtypes)["embedding"]
    return rows.mapInArrow(place, f"row long, vec_id long, embedding {kind}, ball long, distance double")


def _trees(paged: DataFrame, width: int) -> DataFrame:
    """One row per page: the vectors of each of its balls in a cover tree."""

    def build(key: tuple[pa.Scalar, ...], page: pa.Table) -> pa.Table:
        points, ball = _unit(page.column("embedding").combine_chunks(), width), page.column("ball").to_numpy()
        balls, orders, trees = np.unique(ball), [], []
        for b in balls:
            own = np.flatnonzero(ball == b)
            order, tree = cover_tree.build(points[own])
            orders.append(own[order])
            trees.append(tree)
        tree, order = cover_tree.side_by_side(trees), np.concatenate(orders)
        values = [page.column(c).to_numpy()[order] for c in ("row", "vec_id")]
        values += [balls, tree.points.ravel(), tree.start, tree.end, tree.centre, tree.radius, tree.after]
        names = ["rows", "vec_ids", "balls", "points", "start", "end", "centre", "radius", "after"]
        return pa.table([pa.array([key[0].as_py()]), *(pa.array([v]) for v in values)], ["page", *names])

    lists = "rows array<long>, vec_ids array<long>, balls array<long>, points array<double>, "
    return paged.groupBy("page").applyInArrow(build, f"page long, {lists}{TREE}")


def _page_links(pairs: DataFrame, trees: DataFrame, width: int, cosine: float, open_: np.ndarray) -> DataFrame:
    """``(row, vec_id, n, leader)``: links of each vector within each pair of pages, of balls that are ``open_``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = {name: batch.column(n) for n, name in enumerate(batch.schema.names)}
            for n in range(batch.num_rows):
                sides = [column[side][n] for side in ("a" if column["p"][n] == column["q"][n] else "ab")]
                part = lambda side, name: side[name].values.to_numpy()
                trees = [
                    CoverTree(part(s, "points").reshape(-1, width), *(part(s, c) for c in ("start", "end", "centre", "radius", "after")))
                    for s in sides
                ]
                tops = [list(zip(t.tops(), part(s, "balls"))) for t, s in zip(trees, sides)]
                chosen = [(x, y) for x, b in tops[0] for y, c in tops[-1] if open_[b, c] and (len(sides) == 2 or x <= y)]
                counts, leaders = cover_tree.links(trees[0], trees[1] if len(sides) == 2 else None, cosine, chosen)
                rows, ids = (np.concatenate([part(s, c) for s in sides]) for c in ("rows", "vec_ids"))
                has = counts > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (rows[has], ids[has], counts[has], ids[leaders[has]])], ["row", "vec_id", "n", "leader"]
                )

    def side(name: str, key: str) -> DataFrame:
        return trees.select(F.col("page").alias(key), F.struct(*(c for c in trees.columns if c != "page")).alias(name))

    return pairs.join(side("a", "p"), "p").join(side("b", "q"), "q").mapInArrow(compare, "row long, vec_id long, n long, leader long")


def _whole_balls(spark: SparkSession, balls: list, pairs: list) -> DataFrame:
    """``(ball, n, leader)`` of balls that are linked as a whole: links of each vector there, and an id they lead to."""
    more, leader = [0] * len(balls), list(range(len(balls)))
    inside = {b for pair in pairs for b in pair}

    def top(b: int) -> int:
        while leader[b] != b:
            b = leader[b]
        return b

    for a, b in pairs:
        more[a] += balls[b]["n"] - (a == b)
        more[b] += balls[a]["n"] if a != b else 0
        leader[max(top(a), top(b))] = min(top(a), top(b))
    rows = [(balls[b]["ball"], more[b], balls[top(b)]["vec_id"]) for b in inside]
    return spark.createDataFrame(rows, "ball long, n long, leader long")


def near_duplicates(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``: one row per row of ``vectors(vec_id, embedding)``.

    Two vectors are linked if their cosine is at least ``cosine``, computed
    in double precision.  ``n_links`` counts the others linked with a row,
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks
    the rows with that id.  Rows with a null id, or with a vector that is
    null, zero or holds a null, NaN or infinite entry have no links.  Repeated
    rows are linked with each other.  Shorter vectors count as if they ended
    in zeros.  Other columns are not read.

    The vectors lie in nested balls: around a bounded number of sites, in
    rings of halving radii, and in pages with a cover tree each.  Pairs of
    balls too far apart are never compared.  Where balls are so close that
    all their vectors are linked, these are only counted, so large groups of
    copies cost little.  What remains is compared page by page; on vectors
    without any structure that is every pair of pages.
    """
    spark = vectors.sparkSession
    rows = stored(vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), "embedding"), "vectors")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    width = usable.agg(F.max(F.size("embedding"))).first()[0]
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    if width is None:
        return alone

    limit = float(np.sqrt(2 - 2 * cosine))
    sample = usable.orderBy(F.xxhash64("row"), "row").limit(SAMPLE).select("embedding").toArrow()
    sites = choose_sites(_unit(sample.column(0).combine_chunks(), width), limit / 2)
    placed = stored(_place(usable, sites, width), "placed")
    balls = [
        {**r.asDict(), "site": r["ball"] // RINGS}
        for r in placed.groupBy("ball")
        .agg(F.count("*").alias("n"), F.min("distance").alias("nearest"), F.max("distance").alias("farthest"), F.min("vec_id").alias("vec_id"))
        .orderBy("ball")
        .collect()
    ]
    open_, whole = _compare_balls(sites, balls, limit)

    # The balls that need a closer look lie in one line, which is cut into pages of bounded size.
    looked_at = sorted({b for pair in open_ for b in pair})
    start = dict(zip(looked_at, np.cumsum([0, *(balls[b]["n"] for b in looked_at)]).tolist()))
    most = max(64, PAGE_NUMBERS // width)
    line = F.broadcast(spark.createDataFrame([(balls[b]["ball"], start[b], balls[b]["n"]) for b in looked_at], "ball long, start long, n long"))
    page = F.floor((F.col("start") + F.pmod(F.xxhash64("row"), F.col("n"))) / most)
    trees = stored(_trees(placed.join(line, "ball").select(page.alias("page"), "ball", "row", "vec_id", "embedding"), width), "trees")

    is_open = np.zeros((len(sites) * RINGS,) * 2, bool)
    spans = set()
    for a, b in open_:
        is_open[balls[a]["ball"], balls[b]["ball"]] = is_open[balls[b]["ball"], balls[a]["ball"]] = True
        spans.add(tuple(at // most for x in (a, b) for at in (start[x], start[x] + balls[x]["n"] - 1)))
    pairs = (
        spark.createDataFrame(list(spans), "a long, a_last long, b long, b_last long")
        .withColumn("p", F.explode(F.sequence("a", "a_last")))
        .withColumn("q", F.explode(F.sequence("b", "b_last")))
        .select(F.least("p", "q").alias("p"), F.greatest("p", "q").alias("q"))
        .distinct()
        # Either page may come first; taking turns spreads the pairs of a page over more tasks.
        .select(*(F.when((F.col("p") + F.col("q")) % 2 == 0, F.col(x)).otherwise(F.col(y)).alias(x) for x, y in ("pq", "qp")))
    )
    by_page = _page_links(pairs, trees, width, cosine, is_open)
    by_ball = placed.join(F.broadcast(_whole_balls(spark, balls, whole)), "ball").select("row", "vec_id", "n", "leader")
    found = stored(by_page.unionByName(by_ball), "links")

    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("leader").alias("b")))
    counts = found.groupBy("row").agg(F.sum("n").alias("n"))
    return (
        rows.select("row", "vec_id")
        .join(counts, "row", "left")
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
    )
