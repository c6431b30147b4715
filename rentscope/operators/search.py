"""Listing finder and price-map searches, answered for a batch of requests.

A batch of requests is joined to the mart on its equality filters (city,
season, capacity) and the remaining filters are join conditions, so one
shuffle-or-broadcast join answers every request at once.  Optional filters
that are null or 'All' are skipped.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions import (
    EARTH_RADIUS_M,
    PRICE_BAND_LABELS,
    SEASON_ORDER,
    normalize_area_name,
    round_half_even,
)
from rentscope.operators.heavy_keys import ROWS_PER_TASK, heavy_key_join
from rentscope.operators.ranking import SORTED_ROWS, rank_within, rows_at
from rentscope.sources.workdir import stored

SERVICE_FEE = 0.15
MAP_SAMPLE_SEED = 17
# Share of a price-map result kept per city; others keep DEFAULT_MAP_FRACTION.
MAP_CITY_FRACTIONS = {"Madrid": 0.6, "Barcelona": 0.6}
DEFAULT_MAP_FRACTION = 0.9
CLUSTER_CELL_PX = 80
NO_CLUSTER_ZOOM = 18


def _optional(request_value: Column, matches: Column) -> Column:
    """A filter that null or 'All' switches off."""
    return request_value.isNull() | (request_value == "All") | matches


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """Resent copies share a request id and are counted once."""
    return requests.dropDuplicates(["request_id"])


def finder_matches(requests: DataFrame, recs: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Every (request, finder row) pair that satisfies the request.

    City, season and capacity are equi-join keys; nights must lie within the
    row's minimum and maximum; room type, price band and neighbourhood (the
    request's name normalised as listing names are) apply unless null or
    'All'.  A few cities hold most rows, so their pairs are spread over tasks.

    Further columns of ``requests`` whose names start with ``_`` are kept.
    """
    r = requests.select(
        "request_id",
        F.col("city").alias("r_city"),
        F.col("season").alias("r_season"),
        F.col("guests").alias("r_guests"),
        F.col("nights").alias("r_nights"),
        F.col("room_type").alias("r_room_type"),
        F.col("price_range").alias("r_price_range"),
        F.col("neighbourhood").alias("r_neighbourhood"),
        normalize_area_name("neighbourhood").alias("r_norm_neighbourhood"),
        F.col("sort_by").alias("r_sort_by"),
        *(c for c in requests.columns if c.startswith("_")),
    )
    condition = (
        F.col("r_nights").between(F.col("minimum_nights"), F.col("maximum_nights"))
        & _optional(F.col("r_room_type"), F.col("room_type") == F.col("r_room_type"))
        & _optional(F.col("r_price_range"), F.col("price_range") == F.col("r_price_range"))
        & _optional(F.col("r_neighbourhood"), F.col("neighbourhood") == F.col("r_norm_neighbourhood"))
    )
    keys = [("r_city", "city_name"), ("r_season", "season"), ("r_guests", "accommodates")]
    return heavy_key_join(r, recs, keys, ("request_id", "id"), condition, rows_per_task=rows_per_task)


def rank_key(sort_by: Column) -> Column:
    """First sort key: price ascending, rating descending (as its negation),
    or none for the default order.  Nulls go last."""
    return (
        F.when(sort_by == "price", F.col("price_float"))
        .when(sort_by == "rating", -F.col("review_scores_rating"))
    )


# Columns of a finder match kept for ranking and quoting.
MATCH_COLUMNS = (
    "request_id",
    "id",
    "season",
    "price_float",
    "review_scores_rating",
    "r_nights",
    "r_sort_by",
)


def rank_matches(matches: DataFrame) -> DataFrame:
    """1-based rank and match count per request: the request's sort key
    (nulls last), then id descending.  Ranking is range-partitioned, so a
    request with very many matches is spread over many tasks."""
    narrow = matches.select(*MATCH_COLUMNS).withColumn("_key", rank_key(F.col("r_sort_by")))
    ranked = rank_within(narrow, "request_id", [F.col("_key").asc_nulls_last(), F.col("id").desc()])
    return ranked.drop("_key").withColumn("n_results", F.col("n_results").cast("long"))


def quote(df: DataFrame, nights: str = "r_nights", fee: float = SERVICE_FEE) -> DataFrame:
    """Base price for the stay, the service fee on it and their total."""
    base = F.col("price_float") * F.col(nights)
    return (
        df.withColumn("base_price", base)
        .withColumn("service_fee", F.lit(fee) * F.col("base_price"))
        .withColumn("total_price", F.col("base_price") + F.col("service_fee"))
    )


def search_listings(requests: DataFrame, recs: DataFrame) -> DataFrame:
    """Ranked, quoted matches of every distinct request."""
    return quote(rank_matches(finder_matches(dedupe_requests(requests), recs)))


SEARCH_LISTINGS_COLUMNS = (
    "request_id",
    "id",
    "season",
    "rank",
    "n_results",
    "price_float",
    "review_scores_rating",
    "base_price",
    "service_fee",
    "total_price",
)


def search_result_page(requests: DataFrame, recs: DataFrame, sorted_rows: int = SORTED_ROWS) -> DataFrame:
    """The one result each distinct request views: its ``result_index`` clamped to the available results.

    Matches are only counted until few are left to sort; names and addresses
    are looked up for the chosen ones alone.
    """
    narrow = recs.drop("name", "listing_url")

    def matches_of(table: DataFrame) -> DataFrame:
        return finder_matches(table, narrow).withColumn("_key", rank_key(F.col("r_sort_by")))

    wanted = dedupe_requests(requests).withColumn("_position", F.col("result_index"))
    found = quote(rows_at(wanted, matches_of, position="_position", sorted_rows=sorted_rows))
    chosen = found.select("request_id", F.col("_position").alias("position"), F.col("_n_results").alias("n_results"), "id", "season", "total_price")
    shown = recs.select("id", "season", "name", "listing_url", "price_float")
    return chosen.join(shown, ["id", "season"]).select(
        "request_id", "position", "n_results", "id", "name", "listing_url", "price_float", "total_price"
    )


def rescue_searches(requests: DataFrame, recs: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """For each request without a match, each single filter whose removal brings matches.

    Every filter but the city can be dropped.  ``n_listings`` are the distinct
    listings that match then, ``min_price`` is their lowest price.
    """
    one = dedupe_requests(requests)
    found = finder_matches(one, recs, rows_per_task).select("request_id").distinct()
    lost = one.join(found, "request_id", "left_anti").select(
        "request_id",
        F.col("city").alias("r_city"),
        *(F.col(c).alias(f"r_{c}") for c in ("season", "guests", "nights", "room_type", "price_range", "neighbourhood")),
        normalize_area_name("neighbourhood").alias("r_norm_neighbourhood"),
    )
    optional = {"room_type": F.col("r_room_type"), "price_range": F.col("r_price_range"), "neighbourhood": F.col("r_norm_neighbourhood")}
    lost = lost.withColumns({f"r_{c}_key": F.when(_optional(F.col(f"r_{c}"), F.lit(False)), "All").otherwise(value) for c, value in optional.items()})
    lost = stored(lost, "lost_searches")  # each join below reads them
    fits = {
        "season": F.col("season") == F.col("r_season"),
        "guests": F.col("accommodates") == F.col("r_guests"),
        "nights": F.col("r_nights").between(F.col("minimum_nights"), F.col("maximum_nights")),
        "room_type": _optional(F.col("r_room_type"), F.col("room_type") == F.col("r_room_type")),
        "price_range": _optional(F.col("r_price_range"), F.col("price_range") == F.col("r_price_range")),
        "neighbourhood": _optional(F.col("r_neighbourhood"), F.col("neighbourhood") == F.col("r_norm_neighbourhood")),
    }
    # A row helps if it fails exactly one filter; that filter is the one to drop.
    # Every pair is judged by this, so failures are summed up instead of being listed.
    failed = {name: ~F.coalesce(ok, F.lit(False)) for name, ok in fits.items()}
    helps = sum(f.cast("int") for f in failed.values()) == 1
    dropped_filter = F.coalesce(*(F.when(f, name) for name, f in failed.items()))
    narrow = recs.select(
        "id", "city_name", "season", "accommodates", "minimum_nights", "maximum_nights", "room_type", "price_range", "neighbourhood", "price_float"
    )
    # Filters that stay are join keys.  Each row stands under its own value and under 'All', so that optional ones can be keys too.
    keyed = narrow
    for c in optional:
        keyed = keyed.withColumn(f"{c}_key", F.explode(F.array(F.lit("All"), c)))
    city, season, guests = ("r_city", "city_name"), ("r_season", "season"), ("r_guests", "accommodates")
    others = [(f"r_{c}_key", f"{c}_key") for c in optional]
    joins = (
        (["season"], keyed, [city, guests, *others]),
        (["guests"], keyed, [city, season, *others]),
        (["nights", *optional], narrow, [city, season, guests]),
    )
    helping = [
        heavy_key_join(lost, rows, keys, ("request_id", "id"), helps & dropped_filter.isin(*dropped), rows_per_task=rows_per_task).select(
            "request_id", dropped_filter.alias("dropped_filter"), "id", "price_float"
        )
        for dropped, rows, keys in joins
    ]
    near = reduce(DataFrame.unionByName, helping)
    per_listing = near.groupBy("request_id", "dropped_filter", "id").agg(F.min("price_float").alias("min_price"))
    return per_listing.groupBy("request_id", "dropped_filter").agg(F.count(F.lit(1)).alias("n_listings"), F.min("min_price").alias("min_price"))


# --------------------------------------------------------------- price map


def map_matches(requests: DataFrame, agg: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Every (map request, listing) pair that satisfies the request, with
    the stay total (no fee) rounded half to even to cents."""
    r = requests.select(
        "request_id",
        F.col("city").alias("r_city"),
        F.col("room_type").alias("r_room_type"),
        F.col("guests").alias("r_guests"),
        F.col("nights").alias("r_nights"),
        normalize_area_name("neighbourhood").alias("r_norm_neighbourhood"),
        F.col("neighbourhood").alias("r_neighbourhood"),
        F.col("zoom").alias("r_zoom"),
    )
    condition = (
        F.col("r_nights").between(F.col("minimum_nights"), F.col("maximum_nights"))
        & _optional(F.col("r_room_type"), F.col("room_type") == F.col("r_room_type"))
        & _optional(F.col("r_neighbourhood"), F.col("neighbourhood") == F.col("r_norm_neighbourhood"))
    )
    keys = [("r_city", "city_name"), ("r_guests", "accommodates")]
    j = heavy_key_join(r, agg, keys, ("request_id", "id"), condition, rows_per_task=rows_per_task)
    return j.withColumn(
        "stay_total", round_half_even(F.col("price_float") * F.col("r_nights"), 2)
    )


SEARCH_MAP_COLUMNS = (
    "request_id",
    "id",
    "neighbourhood",
    "latitude",
    "longitude",
    "price_float",
    "stay_total",
)


def uniform_hash(seed: int, *cols: Column) -> Column:
    """A number in [0, 1) that depends only on the seed and the values, so a
    sample keeps the same rows whatever the partitioning."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))


def sample_by_city(
    matches: DataFrame,
    city_col: str = "r_city",
    fractions: dict[str, float] | None = None,
    default: float = DEFAULT_MAP_FRACTION,
    seed: int = MAP_SAMPLE_SEED,
) -> DataFrame:
    """Keep each match with its city's probability; repeatable by hashing
    (request, listing) with the seed.  A fraction of 1 keeps every row."""
    fr = MAP_CITY_FRACTIONS if fractions is None else fractions
    f = F.lit(default)
    expr = None
    for city, frac in fr.items():
        expr = F.when(F.col(city_col) == city, F.lit(frac)) if expr is None else expr.when(
            F.col(city_col) == city, F.lit(frac)
        )
    frac_col = f if expr is None else expr.otherwise(f)
    return matches.where(uniform_hash(seed, F.col("request_id"), F.col("id")) < frac_col)


def map_center(matches: DataFrame) -> DataFrame:
    """Mean position of each request's matches."""
    return matches.groupBy("request_id").agg(
        F.avg("latitude").alias("center_latitude"),
        F.avg("longitude").alias("center_longitude"),
        F.count(F.lit(1)).alias("n_points"),
    )


def pixel_xy(lat: Column, lon: Column, zoom: Column) -> tuple[Column, Column]:
    """Web Mercator pixel coordinates at ``zoom`` (256-pixel tiles)."""
    r = EARTH_RADIUS_M
    x = F.lit(r) * F.radians(lon)
    y = F.lit(r) * F.log(F.tan(F.lit(math.pi / 4.0) + F.radians(lat) / 2.0))
    world = F.lit(2.0 * math.pi * r)
    scale = F.lit(256.0) * F.pow(F.lit(2.0), zoom.cast("double"))
    px = (x + F.lit(math.pi * r)) / world * scale
    py = (F.lit(math.pi * r) - y) / world * scale
    return px, py


def cluster_points(matches: DataFrame, cell_px: int = CLUSTER_CELL_PX, no_cluster_zoom: int = NO_CLUSTER_ZOOM) -> DataFrame:
    """Group each request's points into ``cell_px`` grid cells at its zoom:
    count, mean position and price range per cell; from ``no_cluster_zoom``
    every point is its own row."""
    px, py = pixel_xy(F.col("latitude"), F.col("longitude"), F.col("r_zoom"))
    cells = matches.select(
        "request_id",
        "id",
        "r_zoom",
        "latitude",
        "longitude",
        "price_float",
        F.floor(px / cell_px).cast("long").alias("cell_x"),
        F.floor(py / cell_px).cast("long").alias("cell_y"),
    )
    grouped = (
        cells.where(F.col("r_zoom") < no_cluster_zoom)
        .groupBy("request_id", "cell_x", "cell_y")
        .agg(
            F.count(F.lit(1)).alias("n_points"),
            F.avg("latitude").alias("latitude"),
            F.avg("longitude").alias("longitude"),
            F.min("price_float").alias("min_price"),
            F.max("price_float").alias("max_price"),
        )
    )
    single = cells.where(F.col("r_zoom") >= no_cluster_zoom).select(
        "request_id",
        "cell_x",
        "cell_y",
        F.lit(1).cast("long").alias("n_points"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("price_float").alias("min_price"),
        F.col("price_float").alias("max_price"),
    )
    return grouped.unionByName(single)


def point_pyramid(listings: DataFrame, zooms: range = range(10, NO_CLUSTER_ZOOM), cell_px: int = CLUSTER_CELL_PX) -> DataFrame:
    """Whole cities grouped into the map's cells at every zoom, ready to be shown before any search.

    Listings are counted once, at the finest zoom.  A cell there lies in one
    cell of the zoom above, half as fine, so each zoom is summed up from the
    next: the listings themselves are not touched again.
    """
    px, py = pixel_xy(F.col("latitude"), F.col("longitude"), F.lit(zooms[-1]))
    sums = {"n_points": F.sum, "latitudes": F.sum, "longitudes": F.sum, "min_price": F.min, "max_price": F.max}
    cells = listings.select(
        "city_name",
        F.floor(px / cell_px).alias("cell_x"),
        F.floor(py / cell_px).alias("cell_y"),
        F.lit(1).cast("long").alias("n_points"),
        F.col("latitude").alias("latitudes"),
        F.col("longitude").alias("longitudes"),
        F.col("price_float").alias("min_price"),
        F.col("price_float").alias("max_price"),
    ).where(F.col("cell_x").isNotNull() & F.col("cell_y").isNotNull())

    def summed(table: DataFrame) -> DataFrame:
        return table.groupBy("city_name", "cell_x", "cell_y").agg(*(f(c).alias(c) for c, f in sums.items()))

    levels = [stored(summed(cells), "finest_cells")]
    for _ in zooms[1:]:
        levels.append(summed(levels[-1].withColumns({c: F.floor(F.col(c) / 2) for c in ("cell_x", "cell_y")})))
    out = [level.withColumn("zoom", F.lit(zoom)) for level, zoom in zip(levels, reversed(zooms))]
    return reduce(DataFrame.unionByName, out).select(
        "city_name",
        "zoom",
        "cell_x",
        "cell_y",
        "n_points",
        (F.col("latitudes") / F.col("n_points")).alias("latitude"),
        (F.col("longitudes") / F.col("n_points")).alias("longitude"),
        "min_price",
        "max_price",
    )


# ----------------------------------------------------------------- options


def ordered_values(values: DataFrame, col: str, order: tuple[str, ...] | None) -> DataFrame:
    """Distinct non-null values with 0-based positions: in ``order`` first,
    other values after them in ascending text order.  The window sees only
    distinct values."""
    v = values.select(F.col(col).alias("value")).where(F.col("value").isNotNull()).distinct()
    if order:
        pos = F.array_position(F.array(*[F.lit(o) for o in order]), F.col("value"))
        first = F.when(pos > 0, pos)
        w = Window.orderBy(first.asc_nulls_last(), F.col("value"))
    else:
        w = Window.orderBy("value")
    return v.select((F.row_number().over(w) - 1).cast("int").alias("position"), "value")


def search_options(city: DataFrame, room_types: DataFrame, fact: DataFrame, recs: DataFrame) -> DataFrame:
    """Choices offered to searchers: cities and room types sorted, seasons
    and price bands in their fixed order."""
    parts = [
        ("city", ordered_values(city, "city_name", None)),
        ("room_type", ordered_values(room_types, "room_type", None)),
        ("season", ordered_values(fact, "season", SEASON_ORDER)),
        ("price_range", ordered_values(recs, "price_range", PRICE_BAND_LABELS)),
    ]
    out = None
    for kind, df in parts:
        d = df.select(F.lit(kind).alias("kind"), "position", "value")
        out = d if out is None else out.unionByName(d)
    return out


def filter_domains(fact: DataFrame, room_types: DataFrame) -> DataFrame:
    """Distinct capacities and room type labels present in the fact, as two
    sorted arrays (distinct values are found with a shuffle first)."""
    caps = fact.select("accommodates").where(F.col("accommodates").isNotNull()).distinct()
    rts = (
        fact.select("room_type_id").distinct()
        .join(room_types, "room_type_id")
        .select("room_type")
        .where(F.col("room_type").isNotNull())
        .distinct()
    )
    a = caps.agg(F.sort_array(F.collect_list("accommodates")).alias("accommodates_values"))
    b = rts.agg(F.sort_array(F.collect_list("room_type")).alias("room_type_values"))
    return a.crossJoin(b)


def neighbourhoods_by_city(neighbourhoods: DataFrame, city: DataFrame) -> DataFrame:
    """Neighbourhood names and ids of each city; areas without a known city
    appear nowhere."""
    return neighbourhoods.join(city, "city_id", "inner").select(
        "city_name", "neighbourhood_id", "neighbourhood"
    )


def _search_sql(select: str, more_ctes: str = "") -> str:
    from rentscope.operators.marts import _gold_sql

    return _gold_sql(select, more_ctes)


_SQL_NORM = "lower(regexp_replace({}, '[^A-Za-z0-9_\\t\\n\\x0B\\f\\r ''.\\-\\p{{L}}]+', '', 'g'))"

# DuckDB statements of the batch searches, used by the tests.
SEARCH_LISTINGS_SQL = _search_sql(
    f"""SELECT request_id, id, season, CAST(rank AS INTEGER) AS rank, n_results, price_float,
  review_scores_rating, base_price, 0.15 * base_price AS service_fee, base_price + 0.15 * base_price AS total_price
FROM (
  SELECT q.request_id, r.id, r.season, r.price_float, r.review_scores_rating, r.price_float * q.nights AS base_price,
    row_number() OVER (PARTITION BY q.request_id ORDER BY
      CASE q.sort_by WHEN 'price' THEN r.price_float WHEN 'rating' THEN -r.review_scores_rating END NULLS LAST,
      r.id DESC) AS rank,
    count(*) OVER (PARTITION BY q.request_id) AS n_results
  FROM (SELECT * FROM search_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1) q
  JOIN recommendations r ON r.city_name = q.city AND r.season = q.season AND r.accommodates = q.guests
    AND r.minimum_nights <= q.nights AND r.maximum_nights >= q.nights
    AND (q.room_type IS NULL OR q.room_type = 'All' OR r.room_type = q.room_type)
    AND (q.price_range IS NULL OR q.price_range = 'All' OR r.price_range = q.price_range)
    AND (q.neighbourhood IS NULL OR q.neighbourhood = 'All'
      OR r.neighbourhood = {_SQL_NORM.format("q.neighbourhood")}))"""
)

SEARCH_MAP_LISTINGS_SQL = _search_sql(
    f"""SELECT q.request_id, a.id, a.neighbourhood, a.latitude, a.longitude, a.price_float,
  round_even(a.price_float * q.nights * 100, 0) / 100 AS stay_total
FROM map_requests q
JOIN listings_aggregated a ON a.city_name = q.city AND a.accommodates = q.guests
  AND a.minimum_nights <= q.nights AND a.maximum_nights >= q.nights
  AND (q.room_type IS NULL OR q.room_type = 'All' OR a.room_type = q.room_type)
  AND (q.neighbourhood IS NULL OR q.neighbourhood = 'All'
    OR a.neighbourhood = {_SQL_NORM.format("q.neighbourhood")})"""
)

FILTER_DOMAINS_SQL = _search_sql(
    """SELECT (SELECT list_sort(list(DISTINCT accommodates)) FROM listings WHERE accommodates IS NOT NULL)
    AS accommodates_values,
  (SELECT list_sort(list(DISTINCT r.room_type)) FROM listings l JOIN room_types r ON l.room_type_id = r.room_type_id
   WHERE r.room_type IS NOT NULL) AS room_type_values"""
)

_MAP_MATCHES = f"""map_matches AS (
  SELECT q.request_id, q.zoom, a.id, a.neighbourhood_id, a.neighbourhood, a.latitude, a.longitude, a.price_float
  FROM map_requests q
  JOIN listings_aggregated a ON a.city_name = q.city AND a.accommodates = q.guests
    AND a.minimum_nights <= q.nights AND a.maximum_nights >= q.nights
    AND (q.room_type IS NULL OR q.room_type = 'All' OR a.room_type = q.room_type)
    AND (q.neighbourhood IS NULL OR q.neighbourhood = 'All'
      OR a.neighbourhood = {_SQL_NORM.format("q.neighbourhood")})
)"""

MAP_CENTER_SQL = _search_sql(
    """SELECT request_id, avg(latitude) AS center_latitude, avg(longitude) AS center_longitude,
  count(*) AS n_points
FROM map_matches GROUP BY request_id""",
    _MAP_MATCHES,
)

CLUSTER_MAP_POINTS_SQL = _search_sql(
    """SELECT request_id, cell_x, cell_y, count(*) AS n_points, avg(latitude) AS latitude,
  avg(longitude) AS longitude, min(price_float) AS min_price, max(price_float) AS max_price
FROM px WHERE zoom < 18 GROUP BY request_id, cell_x, cell_y
UNION ALL
SELECT request_id, cell_x, cell_y, 1, latitude, longitude, price_float, price_float FROM px WHERE zoom >= 18""",
    _MAP_MATCHES
    + """, px AS (
  SELECT request_id, id, zoom, latitude, longitude, price_float,
    CAST(floor((6378137 * radians(longitude) + pi() * 6378137) / (2 * pi() * 6378137) * 256 * pow(2, zoom) / 80)
      AS BIGINT) AS cell_x,
    CAST(floor((pi() * 6378137 - 6378137 * ln(tan(pi() / 4 + radians(latitude) / 2)))
      / (2 * pi() * 6378137) * 256 * pow(2, zoom) / 80) AS BIGINT) AS cell_y
  FROM map_matches
)""",
)

SEARCH_RESULT_PAGE_SQL = _search_sql(
    f"""SELECT request_id, CAST(position AS INTEGER) AS position, n_results, id, name, listing_url, price_float,
  total_price
FROM (
  SELECT q.request_id, r.id, r.name, r.listing_url, r.price_float,
    r.price_float * q.nights + 0.15 * (r.price_float * q.nights) AS total_price,
    row_number() OVER (PARTITION BY q.request_id ORDER BY
      CASE q.sort_by WHEN 'price' THEN r.price_float WHEN 'rating' THEN -r.review_scores_rating END NULLS LAST,
      r.id DESC) AS rank,
    count(*) OVER (PARTITION BY q.request_id) AS n_results,
    q.result_index
  FROM (SELECT * FROM search_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1) q
  JOIN recommendations r ON r.city_name = q.city AND r.season = q.season AND r.accommodates = q.guests
    AND r.minimum_nights <= q.nights AND r.maximum_nights >= q.nights
    AND (q.room_type IS NULL OR q.room_type = 'All' OR r.room_type = q.room_type)
    AND (q.price_range IS NULL OR q.price_range = 'All' OR r.price_range = q.price_range)
    AND (q.neighbourhood IS NULL OR q.neighbourhood = 'All'
      OR r.neighbourhood = {_SQL_NORM.format("q.neighbourhood")}))
  CROSS JOIN LATERAL (SELECT least(greatest(result_index, 0), n_results - 1) AS position)
WHERE rank = position + 1"""
)

RESCUE_SEARCHES_SQL = _search_sql(
    """SELECT request_id, dropped_filter, count(DISTINCT id) AS n_listings, min(price_float) AS min_price
FROM rescued, (VALUES ('season'), ('guests'), ('nights'), ('room_type'), ('price_range'), ('neighbourhood')) f(dropped_filter)
WHERE (season OR dropped_filter = 'season') AND (guests OR dropped_filter = 'guests') AND (nights OR dropped_filter = 'nights')
  AND (room_type OR dropped_filter = 'room_type') AND (price_range OR dropped_filter = 'price_range')
  AND (neighbourhood OR dropped_filter = 'neighbourhood')
  AND request_id NOT IN (SELECT request_id FROM rescued
    WHERE season AND guests AND nights AND room_type AND price_range AND neighbourhood)
GROUP BY request_id, dropped_filter""",
    f"""rescued AS (
  SELECT q.request_id, r.id, r.price_float, r.season = q.season AS season, r.accommodates = q.guests AS guests,
    q.nights BETWEEN r.minimum_nights AND r.maximum_nights AS nights,
    q.room_type IS NULL OR q.room_type = 'All' OR coalesce(r.room_type = q.room_type, false) AS room_type,
    q.price_range IS NULL OR q.price_range = 'All' OR r.price_range = q.price_range AS price_range,
    q.neighbourhood IS NULL OR q.neighbourhood = 'All'
      OR coalesce(r.neighbourhood = {_SQL_NORM.format("q.neighbourhood")}, false) AS neighbourhood
  FROM (SELECT * FROM search_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1) q
  JOIN recommendations r ON r.city_name = q.city
)""",
)

SEARCH_OPTIONS_SQL = _search_sql(
    """SELECT 'city' AS kind, CAST(row_number() OVER (ORDER BY city_name) - 1 AS INTEGER) AS position,
  city_name AS value FROM city WHERE city_name IS NOT NULL
UNION ALL
SELECT 'room_type', CAST(row_number() OVER (ORDER BY room_type) - 1 AS INTEGER), room_type
FROM room_types WHERE room_type IS NOT NULL
UNION ALL
SELECT 'season', CAST(row_number() OVER (ORDER BY
    nullif(list_position(['Early Spring', 'Early Summer', 'Early Autumn', 'Early Winter'], season), 0) NULLS LAST,
    season) - 1 AS INTEGER), season
FROM (SELECT DISTINCT season FROM listings WHERE season IS NOT NULL)
UNION ALL
SELECT 'price_range', CAST(row_number() OVER (ORDER BY
    nullif(list_position(['Extremely Cheap (<$20)', 'Very Cheap ($20-$50)', 'Cheap ($50-$100)',
      'Moderate ($100-$200)', 'Expensive ($200-$300)', 'Very Expensive (>$300)'], price_range), 0) NULLS LAST,
    price_range) - 1 AS INTEGER), price_range
FROM (SELECT DISTINCT price_range FROM recommendations WHERE price_range IS NOT NULL)"""
)


def page_results(df: DataFrame, order: list[Column], offset: int, n: int) -> DataFrame:
    """Results ``offset`` to ``offset + n - 1`` of ``df`` in ``order`` (a
    global sort, then the page), for paging through one ranked result."""
    return df.orderBy(*order).offset(offset).limit(n)
