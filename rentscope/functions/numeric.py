"""Numeric rules: rounding, bands, rates, distances and map projections."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price bands of the finder, closed on the left, with their cut points.
PRICE_BAND_LABELS = (
    "Extremely Cheap (<$20)",
    "Very Cheap ($20-$50)",
    "Cheap ($50-$100)",
    "Moderate ($100-$200)",
    "Expensive ($200-$300)",
    "Very Expensive (>$300)",
)
PRICE_BAND_EDGES = (20.0, 50.0, 100.0, 200.0, 300.0)

# Map colour of each band, in the band order above, and of areas without data.
PRICE_CLASS_COLOURS = (
    "#d9f5d1",
    "#c3e2b7",
    "#86c77a",
    "#e2d0b3",
    "#e6a67b",
    "#b24949",
)
NO_DATA_CLASS = ("No data", "#b8b8b8")

EARTH_RADIUS_M = 6378137.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Round like NumPy: scale, ``rint`` (half to even), unscale.

    23/40 = 0.575 gives 0.57 here, where decimal rounding gives 0.58.
    """
    scale = float(10**places)
    return F.rint(_col(c) * scale) / scale


def round_to_int(c: Column | str) -> Column:
    """Half-to-even rounding to an int; 0.5 gives 0, 2.5 gives 2."""
    return F.bround(_col(c), 0).cast("int")


def price_band(c: Column | str) -> Column:
    """Finder price band; 300 and above, and a missing price, fall in the top
    band."""
    x = _col(c)
    out = F.when(x < PRICE_BAND_EDGES[0], PRICE_BAND_LABELS[0])
    for edge, label in zip(PRICE_BAND_EDGES[1:], PRICE_BAND_LABELS[1:-1]):
        out = out.when(x < edge, label)
    return out.otherwise(PRICE_BAND_LABELS[-1])


def price_class(c: Column | str) -> tuple[Column, Column]:
    """Map class and colour of an area's mean price; null has its own class."""
    x = _col(c)
    label = F.when(x.isNull(), NO_DATA_CLASS[0])
    colour = F.when(x.isNull(), NO_DATA_CLASS[1])
    for edge, name, hue in zip(PRICE_BAND_EDGES, PRICE_BAND_LABELS, PRICE_CLASS_COLOURS):
        label = label.when(x < edge, name)
        colour = colour.when(x < edge, hue)
    return (
        label.otherwise(PRICE_BAND_LABELS[-1]),
        colour.otherwise(PRICE_CLASS_COLOURS[-1]),
    )


def occupancy_rate(unavailable: Column | str, available: Column | str) -> Column:
    """unavailable / (unavailable + available) to two places, half to even;
    0/0 is null."""
    u = _col(unavailable).cast("double")
    a = _col(available).cast("double")
    return round_half_even(F.try_divide(u, u + a), 2)


def degree_distance(
    lat: Column | str, lon: Column | str, lat0: Column | str, lon0: Column | str
) -> Column:
    """Straight-line distance in degrees (not along the globe)."""
    return F.sqrt(
        F.pow(_col(lat) - _col(lat0), 2) + F.pow(_col(lon) - _col(lon0), 2)
    )


def mercator_x(lon_deg: Column) -> Column:
    return F.lit(EARTH_RADIUS_M) * lon_deg * F.lit(math.pi / 180.0)


def mercator_y(lat_deg: Column) -> Column:
    return F.lit(EARTH_RADIUS_M) * F.log(
        F.tan(F.lit(math.pi / 4.0) + lat_deg * F.lit(math.pi / 360.0))
    )


def inverse_mercator_lon(x: Column) -> Column:
    return x / F.lit(EARTH_RADIUS_M) * F.lit(180.0 / math.pi)


def inverse_mercator_lat(y: Column) -> Column:
    return (
        F.lit(2.0) * F.atan(F.exp(y / F.lit(EARTH_RADIUS_M))) - F.lit(math.pi / 2.0)
    ) * F.lit(180.0 / math.pi)
