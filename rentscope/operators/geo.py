"""Neighbourhood boundaries: WKT parsing, GeoJSON, projection, simplification.

Boundaries are a fixed-size lookup table (one row per area), so every job
here is a per-row transformation: the nested coordinate arrays are rewritten
with higher-order functions, and only ring simplification, which needs a
recursive algorithm, runs in an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.functions import (
    EARTH_RADIUS_M,
    inverse_mercator_lat,
    inverse_mercator_lon,
    mercator_x,
    mercator_y,
)

GEOMETRY_TYPE = "array<array<array<array<double>>>>"
POLYGON_TYPE = "array<array<array<double>>>"
_NUMBER = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"


def wkt_polygons(wkt: Column) -> tuple[Column, Column]:
    """Parse (MULTI)POLYGON WKT into nested arrays and a multipolygon flag.

    The result nests polygon, ring, vertex and ``[x, y]``.  A POLYGON becomes
    a list of one polygon; EMPTY gives an empty list; other or null text
    gives nulls.  Keywords match without regard to case.  Numbers are read
    by the JSON parser, i.e. as the double nearest their decimal text.
    """
    text = F.trim(wkt)
    keyword = F.upper(F.regexp_extract(text, r"^([A-Za-z]+)", 1))
    body = F.regexp_replace(text, r"^[A-Za-z]+\s*", "")
    empty = F.upper(body) == "EMPTY"
    # JSON wants digits on both sides of a point and no leading plus.
    for pattern, new in ((r"(?<![0-9])\.([0-9])", "0.$1"), (r"([0-9])\.(?![0-9])", "$1.0"), (r"(?<![eE])\+", "")):
        body = F.regexp_replace(body, pattern, new)
    as_json = F.translate(
        F.regexp_replace(body, f"({_NUMBER})\\s+({_NUMBER})", "[$1,$2]"), "()", "[]"
    )
    multi = F.from_json(as_json, GEOMETRY_TYPE)
    single = F.from_json(as_json, POLYGON_TYPE)
    empty_geom = F.array().cast(GEOMETRY_TYPE)
    polygons = (
        F.when(keyword == "MULTIPOLYGON", F.when(empty, empty_geom).otherwise(multi))
        .when(keyword == "POLYGON", F.when(empty, empty_geom).otherwise(F.when(single.isNotNull(), F.array(single))))
    )
    is_multi = F.when(keyword == "MULTIPOLYGON", True).when(keyword == "POLYGON", False)
    return polygons, is_multi


def load_boundaries(boundaries: DataFrame) -> DataFrame:
    """Boundary rows with ``polygons`` and ``is_multi`` parsed from WKT."""
    polygons, is_multi = wkt_polygons(F.col("geometry"))
    return boundaries.select(
        F.col("src_order").cast("long").alias("src_order"),
        "neighbourhood",
        "neighbourhood_group",
        "city",
        polygons.alias("polygons"),
        is_multi.alias("is_multi"),
    )


def _map_vertices(geometry: Column, fn) -> Column:
    return F.transform(
        geometry,
        lambda poly: F.transform(
            poly, lambda ring: F.transform(ring, lambda v: fn(v[0], v[1]))
        ),
    )


def project_geometry(geometry: Column, inverse: bool = False) -> Column:
    """Degrees <-> Web Mercator metres for every vertex; nesting unchanged."""
    if inverse:
        return _map_vertices(
            geometry, lambda x, y: F.array(inverse_mercator_lon(x), inverse_mercator_lat(y))
        )
    return _map_vertices(geometry, lambda lon, lat: F.array(mercator_x(lon), mercator_y(lat)))


def geometry_geojson(geometry: Column, is_multi: Column) -> Column:
    """GeoJSON geometry text: Polygon for a readable POLYGON, else MultiPolygon."""
    multi = F.to_json(
        F.struct(F.lit("MultiPolygon").alias("type"), geometry.alias("coordinates"))
    )
    single = F.to_json(
        F.struct(
            F.lit("Polygon").alias("type"),
            F.coalesce(F.get(geometry, 0), F.array().cast(POLYGON_TYPE)).alias("coordinates"),
        )
    )
    return F.when(~is_multi & geometry.isNotNull(), single).otherwise(multi)


def boundaries_to_geojson(neighbourhoods: DataFrame) -> DataFrame:
    """One GeoJSON Feature text per neighbourhood, with its properties.

    Expects ``neighbourhood_id, neighbourhood, neighbourhood_group, city_id,
    geometry, is_multi``.
    """
    props = F.to_json(
        F.struct("neighbourhood_id", "neighbourhood", "neighbourhood_group", "city_id"),
        {"ignoreNullFields": "false"},
    )
    feature = F.concat(
        F.lit('{"type":"Feature","geometry":'),
        geometry_geojson(F.col("geometry"), F.col("is_multi")),
        F.lit(',"properties":'),
        props,
        F.lit("}"),
    )
    return neighbourhoods.select("neighbourhood_id", feature.alias("feature"))


_FEATURE_SCHEMA = T.StructType(
    [
        T.StructField(
            "geometry",
            T.StructType(
                [
                    T.StructField("type", T.StringType()),
                    T.StructField("coordinates", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "properties",
            T.StructType(
                [
                    T.StructField("neighbourhood_id", T.IntegerType()),
                    T.StructField("neighbourhood", T.StringType()),
                    T.StructField("neighbourhood_group", T.StringType()),
                    T.StructField("city_id", T.IntegerType()),
                ]
            ),
        ),
    ]
)


def geojson_to_boundaries(features: DataFrame, col: str = "feature") -> DataFrame:
    """Read Feature texts back into the boundary table: properties, nested
    ``geometry`` and ``is_multi``."""
    parsed = features.select(F.from_json(col, _FEATURE_SCHEMA).alias("f"))
    gtype = F.col("f.geometry.type")
    coords = F.col("f.geometry.coordinates")
    geometry = F.when(gtype == "MultiPolygon", F.from_json(coords, GEOMETRY_TYPE)).when(
        gtype == "Polygon",
        F.when(coords == "[]", F.array().cast(GEOMETRY_TYPE)).otherwise(F.array(F.from_json(coords, POLYGON_TYPE))),
    )
    return parsed.select(
        F.col("f.properties.neighbourhood_id").alias("neighbourhood_id"),
        F.col("f.properties.neighbourhood").alias("neighbourhood"),
        F.col("f.properties.neighbourhood_group").alias("neighbourhood_group"),
        F.col("f.properties.city_id").alias("city_id"),
        geometry.alias("geometry"),
        (gtype == "MultiPolygon").alias("is_multi"),
    )


def export_geojson(neighbourhoods: DataFrame, path: str) -> DataFrame:
    """Write the Feature texts to ``path`` and check that they read back to
    the same boundary table; returns the stored features."""
    boundaries_to_geojson(neighbourhoods).write.mode("errorifexists").parquet(path)
    features = neighbourhoods.sparkSession.read.parquet(path)
    columns = ["neighbourhood_id", "neighbourhood", "neighbourhood_group", "city_id", "geometry"]
    lost = neighbourhoods.select(*columns).exceptAll(geojson_to_boundaries(features).select(*columns))
    wrong = [r["neighbourhood_id"] for r in lost.select("neighbourhood_id").take(5)]
    if wrong:
        raise ValueError(f"features do not read back to the same boundaries: {wrong}")
    return features


# ---------------------------------------------------------- simplification


def _ring_significance(xy: np.ndarray) -> np.ndarray:
    """Douglas-Peucker significance of each vertex of an open polyline.

    Runs the recursion with no tolerance and records, for every vertex
    chosen as the farthest of its span, its distance to the span's chord,
    capped by the significance of the vertex that opened the span.  A
    vertex's significance therefore exceeds a tolerance exactly when the
    recursion with that tolerance keeps it.  End points get +inf; the first
    vertex wins ties.
    """
    n = len(xy)
    sig = np.full(n, -1.0)
    if n == 0:
        return sig
    sig[0] = sig[-1] = np.inf
    stack = [(0, n - 1, np.inf)]
    while stack:
        a, b, cap = stack.pop()
        if b - a < 2:
            continue
        pts = xy[a + 1 : b]
        p, q = xy[a], xy[b]
        d = q - p
        seg2 = float(d @ d)
        if seg2 == 0.0:
            dist = np.hypot(pts[:, 0] - p[0], pts[:, 1] - p[1])
        else:
            t = np.clip(((pts - p) @ d) / seg2, 0.0, 1.0)
            proj = p + np.outer(t, d)
            dist = np.hypot(pts[:, 0] - proj[:, 0], pts[:, 1] - proj[:, 1])
        k = int(np.argmax(dist))
        level = min(float(dist[k]), cap)
        sig[a + 1 + k] = level
        stack.append((a, a + 1 + k, level))
        stack.append((a + 1 + k, b, level))
    return sig


def simplify_ring(ring: np.ndarray, tolerance: float, min_points: int = 4) -> np.ndarray:
    """Indices of the vertices a closed ring keeps.

    Douglas-Peucker in projected metres: a vertex stays when its distance to
    the chord between kept ends exceeds ``tolerance``.  At least
    ``min_points`` points stay (the most significant ones), and the closing
    vertex always stays.
    """
    n = len(ring)
    if n <= min_points:
        return np.arange(n)
    lon = ring[:, 0]
    lat = ring[:, 1]
    x = EARTH_RADIUS_M * np.radians(lon)
    y = EARTH_RADIUS_M * np.log(np.tan(math.pi / 4.0 + np.radians(lat) / 2.0))
    sig = _ring_significance(np.column_stack([x, y]))
    keep = sig > tolerance
    if keep.sum() < min_points:
        order = np.argsort(-sig, kind="stable")
        keep[order[:min_points]] = True
    return np.flatnonzero(keep)


def _simplify_geometry(geom, tolerance: float):
    if geom is None:
        return None, 0, 0
    out = []
    before = after = 0
    for poly in geom:
        new_poly = []
        for ring in poly:
            pts = np.array([np.asarray(v, dtype=float) for v in ring]).reshape(-1, 2)
            idx = simplify_ring(pts, tolerance)
            before += len(pts)
            after += len(idx)
            new_poly.append([[float(pts[i, 0]), float(pts[i, 1])] for i in idx])
        out.append(new_poly)
    return out, before, after


_SIMPLIFIED = T.StructType(
    [
        T.StructField("geometry", T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))),
        T.StructField("n_before", T.LongType()),
        T.StructField("n_after", T.LongType()),
    ]
)


def simplify_geometry(geometry: Column, tolerance: float = 0.01) -> Column:
    """Struct of the simplified geometry (in degrees) and vertex counts.

    Kept vertices are returned with their original coordinates, which is the
    projection round trip without its rounding.
    """

    # Ship this module's helpers with the function, so Python workers need
    # no installed copy of the package.
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    @F.pandas_udf(_SIMPLIFIED)
    def _simplify(geoms: pd.Series) -> pd.DataFrame:
        rows = [_simplify_geometry(g, tolerance) for g in geoms]
        return pd.DataFrame(
            {
                "geometry": [r[0] for r in rows],
                "n_before": [r[1] for r in rows],
                "n_after": [r[2] for r in rows],
            }
        )

    return _simplify(geometry)


# DuckDB statement of the parsed boundaries, used by the tests.
_SQL_NUMBER = "[-+]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][-+]?[0-9]+)?"

BOUNDARY_POLYGONS_CTE = f"""parsed_bounds AS (
  SELECT src_order, neighbourhood, neighbourhood_group, city,
    upper(regexp_extract(trim(geometry), '^([A-Za-z]+)', 1)) AS kw,
    regexp_replace(trim(geometry), '^[A-Za-z]+\\s*', '') AS body
  FROM area_boundaries
), loaded_bounds AS (
  SELECT src_order, neighbourhood, neighbourhood_group, city,
    CASE kw
      WHEN 'MULTIPOLYGON' THEN CASE WHEN upper(body) = 'EMPTY' THEN CAST([] AS DOUBLE[][][][])
        ELSE CAST(translate(regexp_replace(body, '({_SQL_NUMBER})\\s+({_SQL_NUMBER})', '[\\1,\\2]', 'g'),
          '()', '[]') AS DOUBLE[][][][]) END
      WHEN 'POLYGON' THEN CASE WHEN upper(body) = 'EMPTY' THEN CAST([] AS DOUBLE[][][][])
        ELSE [CAST(translate(regexp_replace(body, '({_SQL_NUMBER})\\s+({_SQL_NUMBER})', '[\\1,\\2]', 'g'),
          '()', '[]') AS DOUBLE[][][])] END
    END AS polygons,
    CASE kw WHEN 'MULTIPOLYGON' THEN true WHEN 'POLYGON' THEN false END AS is_multi
  FROM parsed_bounds
)"""

LOAD_BOUNDARIES_SQL = "WITH " + BOUNDARY_POLYGONS_CTE + "\nSELECT * FROM loaded_bounds\n"
