"""Neighbourhood shapes simplified together, so that neighbours still fit.

Simplifying each shape alone opens gaps and overlaps along common borders.
Here a vertex is dropped from all rings that have it or from none.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions import EARTH_RADIUS_M
from rentscope.operators.geo import GEOMETRY_TYPE

Point = tuple[float, float]


def pixel_metres(zoom: int) -> float:
    """Size of a map pixel in projected metres."""
    return 2 * math.pi * EARTH_RADIUS_M / (256 * 2**zoom)


def _side(a: Point, b: Point, c: Point) -> float:
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _between(a: Point, b: Point, c: Point) -> bool:
    """Whether ``c``, on the line through ``a`` and ``b``, lies from one to the other."""
    return min(a[0], b[0]) <= c[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= c[1] <= max(a[1], b[1])


def _off_line(a: Point, b: Point, c: Point) -> float:
    """Distance of ``c`` from the segment between ``a`` and ``b``."""
    dx, dy = b[0] - a[0], b[1] - a[1]
    square = dx * dx + dy * dy
    t = min(1.0, max(0.0, ((c[0] - a[0]) * dx + (c[1] - a[1]) * dy) / square)) if square else 0.0
    return math.hypot(c[0] - a[0] - t * dx, c[1] - a[1] - t * dy)


class Borders:
    """The borders of many rings as one graph, from which vertices are dropped.

    ``rings`` are closed lists of vertices in degrees; equal coordinates are
    the same vertex.  Edges are pairs of vertex numbers, the smaller first.
    """

    def __init__(self, rings: Sequence[Sequence[Point]]):
        number: dict[Point, int] = {}
        self.rings = [[number.setdefault((p[0], p[1]), len(number)) for p in ring] for ring in rings]
        self.points = [
            (EARTH_RADIUS_M * math.radians(x), EARTH_RADIUS_M * math.log(math.tan(math.pi / 4 + math.radians(y) / 2))) for x, y in number
        ]
        self.links: list[set[int]] = [set() for _ in number]
        self.within: list[list[int]] = [[] for _ in number]
        self.size = [len(ring) for ring in self.rings]
        for n, ring in enumerate(self.rings):
            for a, b in zip(ring, ring[1:]):
                self.within[a].append(n)
                if a != b:
                    self.links[a].add(b)
                    self.links[b].add(a)
        # Where more than two borders meet, or one ends, the vertex stays.
        self.free = {v for v, others in enumerate(self.links) if len(others) == 2}
        self.replaced: dict[tuple[int, int], list[int]] = {(a, b): [a, b] for a, others in enumerate(self.links) for b in others if a < b}
        self.dropped: set[int] = set()

    def _meet(self, a: int, b: int, c: int, d: int) -> bool:
        """Whether the edges a-b and c-d meet anywhere but in a common vertex."""
        p, q, r, s = (self.points[v] for v in (a, b, c, d))
        if {a, b} == {c, d}:
            return True
        if a in (c, d) or b in (c, d):
            corner, end = (p, q) if a in (c, d) else (q, p)
            other = s if (c in (a, b)) else r
            ahead = (end[0] - corner[0]) * (other[0] - corner[0]) + (end[1] - corner[1]) * (other[1] - corner[1])
            return ahead > 0 and _side(corner, end, other) == 0
        r_side, s_side, p_side, q_side = _side(p, q, r), _side(p, q, s), _side(r, s, p), _side(r, s, q)
        if (r_side > 0) != (s_side > 0) and (p_side > 0) != (q_side > 0) and r_side and s_side and p_side and q_side:
            return True
        return any(side == 0 and _between(*line, c) for side, line, c in ((r_side, (p, q), r), (s_side, (p, q), s), (p_side, (r, s), p), (q_side, (r, s), q)))

    def _met_before(self, one: list[int], other: list[int]) -> bool:
        return any(self._meet(a, b, c, d) for a, b in zip(one, one[1:]) for c, d in zip(other, other[1:]))

    def _cells(self, a: int, b: int) -> Iterable[tuple[int, int]]:
        (x0, y0), (x1, y1) = self.points[a], self.points[b]
        for x in range(int(min(x0, x1) // self.cell), int(max(x0, x1) // self.cell) + 1):
            for y in range(int(min(y0, y1) // self.cell), int(max(y0, y1) // self.cell) + 1):
                yield x, y

    def _joined(self, v: int, a: int, b: int) -> list[int]:
        """The original border from ``a`` over ``v`` to ``b``."""
        first, second = self.replaced[min(a, v), max(a, v)], self.replaced[min(v, b), max(v, b)]
        first = first if first[0] == a else first[::-1]
        return first + (second if second[0] == v else second[::-1])[1:]

    def _try(self, v: int, tolerance: float) -> bool:
        """Drop ``v`` if all rules allow it."""
        a, b = self.links[v]
        edge = (min(a, b), max(a, b))
        p, q = self.points[a], self.points[b]
        if edge in self.replaced or _off_line(p, q, self.points[v]) > tolerance:
            return False
        if any(self.size[n] - self.within[v].count(n) < 4 for n in self.within[v]):
            return False
        border = self._joined(v, a, b)
        if any(_off_line(p, q, self.points[w]) > tolerance for w in border):
            return False
        old = {(min(a, v), max(a, v)), (min(b, v), max(b, v))}
        for other in {e for cell in self._cells(a, b) for e in self.near[cell]} - old:
            if self._meet(a, b, *other) and not self._met_before(border, self.replaced[other]):
                return False
        for e in old:
            del self.replaced[e]
            for cell in self._cells(*e):
                self.near[cell].discard(e)
        self.replaced[edge] = border if border[0] == edge[0] else border[::-1]
        for cell in self._cells(a, b):
            self.near[cell].add(edge)
        for end, new in ((a, b), (b, a)):
            self.links[end].discard(v)
            self.links[end].add(new)
        for n in self.within[v]:
            self.size[n] -= 1
        self.free.discard(v)
        self.dropped.add(v)
        return True

    def simplify(self, tolerance: float) -> None:
        """Drop vertices within ``tolerance`` metres of the edge that replaces them, until none is left to drop."""
        lengths = sum(math.dist(self.points[a], self.points[b]) for a, b in self.replaced)
        self.cell = max(8 * tolerance, 4 * lengths / max(1, len(self.replaced)), 1e-3)
        self.near: dict[tuple[int, int], set[tuple[int, int]]] = defaultdict(set)
        for edge in self.replaced:
            for cell in self._cells(*edge):
                self.near[cell].add(edge)
        changed = True
        while changed:  # one vertex less may make room for the next
            nearest = sorted((_off_line(*(self.points[w] for w in self.links[v]), self.points[v]), v) for v in self.free)
            changed = False
            for off, v in nearest:
                if off <= tolerance and self._try(v, tolerance):
                    changed = True

    def kept(self, ring: int) -> list[int]:
        """Places in the original ring of the vertices that stay, closed again."""
        own = self.rings[ring]
        places = [n for n in range(len(own) - 1) if own[n] not in self.dropped]
        return [*places, len(own) - 1] if own[0] not in self.dropped else [*places, places[0]]


def _simplify_group(shapes: pd.DataFrame) -> pd.DataFrame:
    """The shapes of one group at one zoom."""
    rings = [ring for shape in shapes["polygons"] for polygon in shape for ring in polygon]
    borders = Borders(rings)
    borders.simplify(pixel_metres(int(shapes["zoom"].iloc[0])))
    at, out = 0, []
    for shape in shapes["polygons"]:
        polygons, after = [], 0
        for polygon in shape:
            polygons.append([])
            for ring in polygon:
                polygons[-1].append([ring[n] for n in borders.kept(at)])
                after += len(polygons[-1][-1])
                at += 1
        out.append((polygons, sum(len(ring) for polygon in shape for ring in polygon), after))
    return pd.DataFrame(
        {"src_order": shapes["src_order"], "zoom": shapes["zoom"], **{c: [o[n] for o in out] for n, c in enumerate(("polygons", "n_before", "n_after"))}}
    )


def _groups(boxes: DataFrame) -> DataFrame:
    """Number shapes so that those of different groups have boxes apart.

    Groups are cut where a vertical line passes between all boxes, and then
    where a horizontal line does.  Only boxes pass through the window.
    """
    for low, high, inside in (("x0", "x1", []), ("y0", "y1", ["x_group"])):
        order = Window.partitionBy(*inside).orderBy(low, "src_order")
        reached = F.max(high).over(order.rowsBetween(Window.unboundedPreceding, -1))
        starts = F.coalesce((F.col(low) > reached).cast("int"), F.lit(1))
        boxes = boxes.withColumn("starts", starts).withColumn(f"{low[0]}_group", F.sum("starts").over(order))
    return boxes.select("src_order", "x_group", "y_group")


def area_shapes_by_zoom(boundaries: DataFrame, zooms: Sequence[int] = range(10, 19)) -> DataFrame:
    """``(src_order, zoom, polygons, n_before, n_after)``: each shape simplified for each map zoom.

    ``boundaries`` has ``src_order`` and parsed ``polygons``.  Vertices go
    where they lie within a pixel of the edge that replaces them, but a vertex
    in which more than two borders meet stays, a ring keeps four points, and
    borders cross only where they did before.  Null and empty shapes stay so;
    ``n_before`` and ``n_after`` count the points of all rings.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # so that Python workers need no installed copy
    each = boundaries.select("src_order", F.explode(F.array(*map(F.lit, zooms))).alias("zoom"), "polygons")
    points = F.flatten(F.flatten("polygons"))
    with_points = boundaries.where(F.size(points) > 0)
    x, y = F.transform(points, lambda p: p[0]), F.transform(points, lambda p: p[1])
    boxes = with_points.select(
        "src_order", F.array_min(x).alias("x0"), F.array_max(x).alias("x1"), F.array_min(y).alias("y0"), F.array_max(y).alias("y1")
    )
    # A fixed number of tasks: the rows are few, but each takes long.
    tasks = 3 * boundaries.sparkSession.sparkContext.defaultParallelism
    grouped = each.join(_groups(boxes), "src_order").repartition(tasks, "x_group", "y_group", "zoom")
    shape = f"src_order long, zoom int, polygons {GEOMETRY_TYPE}, n_before long, n_after long"
    simplified = grouped.groupBy("x_group", "y_group", "zoom").applyInPandas(_simplify_group, shape)
    nothing = F.when(F.col("polygons").isNotNull(), F.lit(0).cast("long"))
    rest = each.where(F.coalesce(F.size(points), F.lit(0)) <= 0).select("src_order", "zoom", "polygons", nothing.alias("n_before"), nothing.alias("n_after"))
    return simplified.unionByName(rest)
