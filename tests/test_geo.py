"""Boundary parsing, GeoJSON and projection round trips, simplification."""

import math

import numpy as np
from pyspark.sql import functions as F

from rentscope.operators import geo
from rentscope.plans import queries as q

BOUNDARY_SCHEMA = "src_order long, neighbourhood string, neighbourhood_group string, geometry string, city string"


def test_wkt_shapes(spark):
    rows = [
        (1, "a", None, "POLYGON ((0 0, 1 0, 1 1, 0 0), (0.2 0.2, 0.3 0.2, 0.2 0.3, 0.2 0.2))", "X"),
        (2, "b", "g", "multipolygon (((0 0, 1.5e-1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 5)))", "X"),
        (3, "c", None, "MULTIPOLYGON EMPTY", "X"),
        (4, "d", None, "POINT (1 2)", "X"),
        (5, "e", None, None, "X"),
        (6, "f", None, "POLYGON ((-3.70000000000001 40.41234567890123, 1 0, 1 1, -3.70000000000001 40.41234567890123))", "X"),
    ]
    out = {r["src_order"]: r for r in geo.load_boundaries(spark.createDataFrame(rows, BOUNDARY_SCHEMA)).collect()}
    assert out[1]["is_multi"] is False
    assert out[1]["polygons"] == [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]], [[0.2, 0.2], [0.3, 0.2], [0.2, 0.3], [0.2, 0.2]]]]
    assert out[2]["is_multi"] is True and len(out[2]["polygons"]) == 2 and out[2]["polygons"][0][0][1] == [0.15, 0.0]
    assert out[3]["polygons"] == [] and out[3]["is_multi"] is True
    assert out[4]["polygons"] is None and out[4]["is_multi"] is None
    assert out[5]["polygons"] is None
    assert out[6]["polygons"][0][0][0] == [float("-3.70000000000001"), float("40.41234567890123")]


def test_geojson_round_trip(spark, sf0001):
    nbh = q.boundaries_geojson(spark, sf0001)
    back = geo.geojson_to_boundaries(nbh)
    from rentscope.plans.layers import Layers

    orig = Layers.open(spark, sf0001).neighbourhoods_full
    cols = ["neighbourhood_id", "neighbourhood", "neighbourhood_group", "city_id", "geometry", "is_multi"]
    a = {r["neighbourhood_id"]: tuple(r[c] for c in cols) for r in orig.select(*cols).collect()}
    b = {r["neighbourhood_id"]: tuple(r[c] for c in cols) for r in back.select(*cols).collect()}
    assert a == b
    types = {r[0] for r in back.select(F.col("is_multi")).collect()}
    assert types == {True, False}


def test_projection_round_trip(spark, sf0001):
    fwd = q.project_boundaries(spark, sf0001)
    back = fwd.select("neighbourhood_id", geo.project_geometry(F.col("geometry"), inverse=True).alias("g"))
    from rentscope.plans.layers import Layers

    orig = {r[0]: r[1] for r in Layers.open(spark, sf0001).neighbourhoods_full.select("neighbourhood_id", "geometry").collect()}
    for nid, g in back.collect():
        flat_a = np.array([v for poly in orig[nid] for ring in poly for v in ring]).reshape(-1, 2)
        flat_b = np.array([v for poly in g for ring in poly for v in ring]).reshape(-1, 2)
        assert flat_a.shape == flat_b.shape
        assert np.allclose(flat_a, flat_b, rtol=1e-9, atol=0)


def _dp_textbook(pts, tol):
    """Textbook recursive Douglas-Peucker on an open polyline."""

    def rec(a, b, keep):
        p, qq = pts[a], pts[b]
        best, idx = -1.0, None
        for i in range(a + 1, b):
            d = qq - p
            seg2 = d @ d
            t = 0.0 if seg2 == 0 else min(1.0, max(0.0, ((pts[i] - p) @ d) / seg2))
            dist = math.hypot(*(pts[i] - (p + t * d)))
            if dist > best:
                best, idx = dist, i
        if idx is not None and best > tol:
            keep.add(idx)
            rec(a, idx, keep)
            rec(idx, b, keep)

    keep = {0, len(pts) - 1}
    rec(0, len(pts) - 1, keep)
    return sorted(keep)


def test_simplify_matches_textbook_dp():
    rng = np.random.default_rng(3)
    for i in range(60):
        n = int(rng.integers(5, 60))
        ang = np.sort(rng.uniform(0, 2 * np.pi, n))
        wobble = 1 + (0.3 * rng.standard_normal(n) if i % 2 else 0)
        ring = np.column_stack([2 + 0.01 * wobble * np.cos(ang), 40 + 0.01 * wobble * np.sin(ang)])
        ring = np.vstack([ring, ring[:1]])
        tol = float(rng.choice([0.01, 5.0, 200.0, 600.0]))
        x = 6378137 * np.radians(ring[:, 0])
        y = 6378137 * np.log(np.tan(np.pi / 4 + np.radians(ring[:, 1]) / 2))
        ref = _dp_textbook(np.column_stack([x, y]), tol)
        got = list(geo.simplify_ring(ring, tol))
        if len(ref) >= 4:
            assert got == ref
        else:
            assert len(got) == 4 and set(ref) <= set(got)


def test_simplify_drops_collinear_and_keeps_closed(spark):
    ring = [[0.0, 0.0], [0.5, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]
    df = spark.createDataFrame([(1, [[ring]])], "neighbourhood_id int, geometry array<array<array<array<double>>>>")
    r = df.select(geo.simplify_geometry(F.col("geometry")).alias("s")).first()["s"]
    assert r["n_before"] == 6 and r["n_after"] == 5
    out = r["geometry"][0][0]
    assert out[0] == out[-1] and [0.5, 0.0] not in out
