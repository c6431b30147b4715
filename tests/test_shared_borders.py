"""Shapes simplified together: neighbours fit, borders don't cross, and nothing is left to drop."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest

from rentscope.functions import EARTH_RADIUS_M
from rentscope.operators import shared_borders
from rentscope.operators.geo import GEOMETRY_TYPE


def wiggly(random, a, b, steps=12, size=4e-5):
    """A border from ``a`` to ``b`` that strays from the straight line; corners are shared."""
    inner = [tuple(a[k] + (b[k] - a[k]) * n / steps + random.uniform(-size, size) for k in (0, 1)) for n in range(1, steps)]
    return [a, *inner, b]


def tiles(random, side=3, width=0.002):
    """Square areas with common borders, as a map of closed rings."""
    corner = {(x, y): (2.0 + x * width, 41.0 + y * width) for x in range(side + 1) for y in range(side + 1)}
    border = {}
    for x, y in corner:
        for to in ((x + 1, y), (x, y + 1)):
            if to in corner:
                border[(x, y), to] = wiggly(random, corner[x, y], corner[to])
                border[to, (x, y)] = border[(x, y), to][::-1]
    rings = []
    for x in range(side):
        for y in range(side):
            around = [(x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1), (x, y)]
            ring = [p for a, b in zip(around, around[1:]) for p in border[a, b][:-1]]
            at = random.randrange(len(ring))  # rings may start anywhere
            rings.append([*ring[at:], *ring[:at], ring[at]])
    return rings


def metres(p):
    return EARTH_RADIUS_M * math.radians(p[0]), EARTH_RADIUS_M * math.log(math.tan(math.pi / 4 + math.radians(p[1]) / 2))


def edges(rings):
    return Counter(e for ring in rings for e in zip(ring, ring[1:]))


def crossing(rings):
    """Pairs of edges that cross away from their ends."""
    side = lambda a, b, c: (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
    lines = [tuple(map(metres, e)) for e in {tuple(sorted(e)) for e in edges(rings)}]
    return [
        ((a, b), (c, d))
        for n, (a, b) in enumerate(lines)
        for c, d in lines[:n]
        if len({a, b, c, d}) == 4 and side(a, b, c) * side(a, b, d) < 0 and side(c, d, a) * side(c, d, b) < 0
    ]


def off(a, b, p):
    a, b, p = metres(a), metres(b), metres(p)
    square = (b[0] - a[0]) ** 2 + (b[1] - a[1]) ** 2
    t = min(1, max(0, ((p[0] - a[0]) * (b[0] - a[0]) + (p[1] - a[1]) * (b[1] - a[1])) / square))
    return math.dist(p, (a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])))


@pytest.mark.parametrize("zoom", [13, 15, 17])
@pytest.mark.parametrize("seed", range(3))
def test_tiles_still_fit(zoom, seed):
    rings = tiles(Random(seed))
    borders = shared_borders.Borders(rings)
    pixel = shared_borders.pixel_metres(zoom)
    borders.simplify(pixel)
    thin = [[ring[n] for n in borders.kept(k)] for k, ring in enumerate(rings)]
    assert all(ring[0] == ring[-1] and len(ring) >= 4 for ring in thin)
    assert not crossing(thin)

    # Inner edges belong to two rings, once in each direction; the outline's to one.
    alone = [e for e in edges(thin) if e[::-1] not in edges(thin)]
    assert max(edges(thin).values()) == 1
    follows = dict(alone)
    walk, at = 1, follows[alone[0][0]]
    while at != alone[0][0]:
        walk, at = walk + 1, follows[at]
    assert walk == len(alone)

    linked = defaultdict(set)
    for a, b in edges(rings):
        linked[a].add(b)
        linked[b].add(a)
    kept = {p for ring in thin for p in ring}
    assert {p for p, others in linked.items() if len(others) > 2} <= kept

    def gone(ring, short):
        """Dropped vertices with the edge that replaces them."""
        ring, short = ring[:-1], set(short)
        start = next(n for n, p in enumerate(ring) if p in short)
        last, waiting = ring[start], []
        for p in [*ring[start + 1 :], *ring[: start + 1]]:
            if p in short:
                yield from ((last, p, w) for w in waiting)
                last, waiting = p, []
            else:
                waiting.append(p)

    assert all(off(a, b, p) <= pixel * (1 + 1e-9) for ring, short in zip(rings, thin) for a, b, p in gone(ring, short))
    # Without any one of the other vertices, a rule would be broken.
    for p in kept:
        if len(linked[p]) == 2:
            fewer = [[q for q in ring[:-1] if q != p] for ring in thin]
            fewer = [[*ring, ring[0]] for ring in fewer]
            far = any(off(a, b, w) > pixel * (1 - 1e-9) for ring, short in zip(rings, fewer) for a, b, w in gone(ring, short))
            assert far or min(map(len, fewer)) < 4 or crossing(fewer) or max(edges(fewer).values()) > 1


def test_null_empty_and_distant_shapes(spark):
    near = [[list(map(list, ring))] for ring in tiles(Random(1), side=2)]
    far = [[[[p[0] + 5, p[1]] for p in ring] for ring in polygon] for polygon in near]
    rows = [(n, shape and [shape]) for n, shape in enumerate([*near, *far])] + [(90, None), (91, [])]
    found = shared_borders.area_shapes_by_zoom(spark.createDataFrame(rows, f"src_order long, polygons {GEOMETRY_TYPE}"), [12, 18]).collect()
    by_key = {(r["src_order"], r["zoom"]): r for r in found}
    assert len(found) == len(by_key) == 2 * len(rows)
    assert by_key[90, 12][2:] == (None, None, None) and by_key[91, 12][2:] == ([], 0, 0)
    for n, shape in enumerate(near):
        here, there = by_key[n, 12], by_key[n + len(near), 12]
        assert here["n_before"] == len(shape[0]) and here["n_after"] == len(here["polygons"][0][0]) < 12
        assert there["n_after"] == here["n_after"]
        assert by_key[n, 18]["n_after"] > here["n_after"]
