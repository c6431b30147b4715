"""Gold marts: the one-row-per-listing table, the earnings mart and the
finder mart, plus their flattened and JSON views.

Per-listing picks ("the oldest non-null value") are ``min_by`` aggregates
whose ordering is null where the value is null; they aggregate partially on
the map side and are joined back by listing id, so no listing's rows are
gathered into one window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions import (
    SEASON_ORDER,
    encode_superhost,
    encode_tf,
    price_band,
    round_half_even,
    round_to_int,
)
from rentscope.operators.heavy_keys import heavy_key_join
from rentscope.operators.star import Silver

LISTINGS_AGGREGATED_COLUMNS = (
    "id",
    "neighbourhood_id",
    "neighbourhood",
    "city_name",
    "property_type",
    "room_type",
    "accommodates",
    "bedrooms",
    "bathrooms",
    "minimum_nights",
    "maximum_nights",
    "listing_url",
    "picture_url",
    "latitude",
    "longitude",
    "review_missing",
    "review_scores_rating",
    "categorized_amenities",
    "price_float",
    "seasonal_prices",
)

EARNINGS_SUMMARY_COLUMNS = (
    "id",
    "neighbourhood_id",
    "neighbourhood",
    "city_name",
    "season",
    "property_type",
    "room_type",
    "accommodates",
    "bedrooms",
    "bathrooms",
    "latitude",
    "longitude",
    "host_is_superhost",
    "host_identity_verified",
    "host_response_time",
    "review_missing",
    "review_scores_rating",
    "categorized_amenities",
    "unavailable_days",
    "available_days",
    "price_float",
)

RECOMMENDATIONS_COLUMNS = (
    "id",
    "name",
    "description",
    "listing_url",
    "picture_url",
    "season",
    "city_name",
    "neighbourhood",
    "room_type",
    "accommodates",
    "bedrooms",
    "bathrooms",
    "latitude",
    "longitude",
    "host_name",
    "host_about",
    "host_response_time",
    "host_picture_url",
    "minimum_nights",
    "maximum_nights",
    "review_scores_rating",
    "categorized_amenities",
    "price_float",
    "price_range",
)


def non_null_value(c: str, pick: str = "oldest", order: str = "date_id") -> Column:
    """Value of ``c`` at the smallest (``oldest``) or greatest (``newest``) ``order`` among rows where it is set."""
    if pick not in ("oldest", "newest"):
        raise ValueError(f"unknown pick: {pick}")
    choose = F.min_by if pick == "oldest" else F.max_by
    return choose(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))


def with_labels(fact: DataFrame, silver: Silver, labels=("neighbourhood", "city_name", "property_type", "room_type")) -> DataFrame:
    """Left-join dimension labels back onto the fact by id."""
    out = fact
    lookups = {
        "neighbourhood": (silver.neighbourhoods, "neighbourhood_id"),
        "city_name": (silver.city, "city_id"),
        "property_type": (silver.property_types, "property_id"),
        "room_type": (silver.room_types, "room_type_id"),
    }
    for label in labels:
        table, key = lookups[label]
        dim = table.select(F.col(key).alias(f"_{key}"), label)
        out = out.join(dim, out[key] == dim[f"_{key}"], "left").drop(f"_{key}")
    return out


def with_host_activity(fact: DataFrame, silver: Silver, columns: Sequence[str]) -> DataFrame:
    """Add the host's attributes at the time of each fact row.

    Both stored tables are bucketed by host and listing, so this join needs no
    shuffle.  The period is compared by range, which keeps it out of the keys.
    """
    activity = silver.host_activity.select(
        F.col("host_id").alias("ha_host_id"), F.col("date_id").alias("ha_date_id"), "listing_id", *columns
    )
    same = (
        (fact["host_id"] == activity["ha_host_id"])
        & (fact["id"] == activity["listing_id"])
        & fact["date_id"].between(activity["ha_date_id"], activity["ha_date_id"])
    )
    return fact.join(activity, same, "left").drop("ha_host_id", "ha_date_id", "listing_id")


def pivot_availability(calendar: DataFrame) -> DataFrame:
    """Mean unavailable (available = 0) and available (= 1) day counts per
    (id, season); rows with null availability are ignored and repeats are
    averaged, not summed."""
    a = F.col("available")
    return (
        calendar.where(a.isNotNull())
        .groupBy("id", "season")
        .agg(
            F.avg(F.when(a == 0, F.col("count"))).alias("unavailable_days"),
            F.avg(F.when(a == 1, F.col("count"))).alias("available_days"),
        )
    )


def seasonal_price_map(seasons=SEASON_ORDER) -> Column:
    """Aggregate: season -> price of the listing's oldest row of that season.

    Seasons come from a fixed list, so each entry is its own ``min_by``
    aggregate and no per-listing list is collected.  No season gives null.
    """
    entries = []
    for s in seasons:
        present = F.max((F.col("season") == s).cast("int")) == 1
        price = F.min_by(F.col("price_float"), F.when(F.col("season") == s, F.col("date_id")))
        entries.append(F.when(present, F.struct(F.lit(s).alias("key"), price.alias("value"))))
    arr = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return F.when(F.size(arr) > 0, F.map_from_entries(arr))


def listings_aggregated(silver: Silver, pick: str = "oldest") -> DataFrame:
    """One row per listing: oldest (or newest) non-null labels, means of the
    measures (six rounded half to even), and the season -> price map."""
    f = with_labels(silver.listings, silver)
    picks = [
        "picture_url",
        "categorized_amenities",
        "neighbourhood_id",
        "neighbourhood",
        "property_type",
        "room_type",
        "city_name",
        "listing_url",
    ]
    rounded = ["accommodates", "bedrooms", "bathrooms", "minimum_nights", "maximum_nights", "review_missing"]
    plain = ["latitude", "longitude", "review_scores_rating", "price_float"]
    agg = f.groupBy("id").agg(
        *[non_null_value(c, pick).alias(c) for c in picks],
        *[round_to_int(F.avg(c)).alias(c) for c in rounded],
        *[F.avg(c).alias(c) for c in plain],
        seasonal_price_map().alias("seasonal_prices"),
    )
    return agg.select(*LISTINGS_AGGREGATED_COLUMNS)


def earnings_summary(silver: Silver) -> DataFrame:
    """Listing x season rows with host flags as integers and calendar days.

    Rows whose raw identity flag is missing are left out; day counts are the
    pivot means truncated toward zero, 0 when missing.
    """
    flags = ("host_is_superhost", "host_identity_verified", "host_response_time")
    active = with_host_activity(silver.listings, silver, flags).where(F.col("host_identity_verified").isNotNull())
    j = with_labels(active, silver)
    pv = pivot_availability(silver.calendar).select(
        F.col("id").alias("pv_id"), F.col("season").alias("pv_season"), "unavailable_days", "available_days"
    )
    j = j.join(pv, (j["id"] == pv["pv_id"]) & (j["season"] == pv["pv_season"]), "left")
    encoded = {
        "host_is_superhost": encode_superhost("host_is_superhost"),
        "host_identity_verified": encode_tf("host_identity_verified"),
        "unavailable_days": F.coalesce(F.col("unavailable_days").cast("int"), F.lit(0)),
        "available_days": F.coalesce(F.col("available_days").cast("int"), F.lit(0)),
    }
    return j.select(*[encoded[c].alias(c) if c in encoded else F.col(c) for c in EARNINGS_SUMMARY_COLUMNS])


def recommendations(silver: Silver, pick: str = "oldest") -> DataFrame:
    """Listing x season finder rows with host text, the listing's oldest
    picture on every row, amenities backfilled from the oldest non-null map
    and the price band.  ``pick`` may be ``newest`` instead."""
    active = with_host_activity(silver.listings, silver, ("host_about", "host_response_time", "host_picture_url"))
    hosts = silver.host_details.select(F.col("host_id").alias("hd_host_id"), "host_name")
    # One host may own a large share of the listings.
    hosted = heavy_key_join(
        active, hosts, [("host_id", "hd_host_id")], ("id", "hd_host_id"), how="left", counted=silver.listings
    )
    f = with_labels(hosted, silver, labels=("neighbourhood", "city_name", "room_type"))
    firsts = silver.listings.groupBy(F.col("id").alias("first_id")).agg(
        non_null_value("picture_url", pick).alias("first_picture_url"),
        non_null_value("categorized_amenities", pick).alias("first_amenities"),
    )
    j = f.join(firsts, f["id"] == firsts["first_id"], "left")
    derived = {
        "picture_url": F.col("first_picture_url"),
        "categorized_amenities": F.coalesce("categorized_amenities", "first_amenities"),
        "price_range": price_band("price_float"),
    }
    return j.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in RECOMMENDATIONS_COLUMNS])


def flatten_seasonal_prices(agg: DataFrame) -> DataFrame:
    """One row per season entry with the price as fixed two-decimal text; a
    listing without a map gives one row of nulls."""
    e = agg.select("id", F.explode_outer("seasonal_prices").alias("season", "price"))
    return e.select(
        "id",
        "season",
        "price",
        F.when(
            F.col("price").isNotNull(),
            F.format_string("%.2f", round_half_even("price", 2)),
        ).alias("price_text"),
    )


# -------------------------------------------------------------------- JSON

AMENITIES_MAP = "map<string,array<string>>"
PRICES_MAP = "map<string,double>"


def maps_to_json(agg: DataFrame) -> DataFrame:
    """Map columns as JSON objects; a null map stays null."""
    return agg.select(
        "id",
        F.when(F.col("categorized_amenities").isNotNull(), F.to_json("categorized_amenities")).alias(
            "amenities_json"
        ),
        F.when(F.col("seasonal_prices").isNotNull(), F.to_json("seasonal_prices")).alias("prices_json"),
    )


def json_to_map(c: Column, map_type: str) -> Column:
    """Read JSON text into a map: 'null' and 'None' mean null, and a JSON
    string whose content is itself an object is decoded once more."""
    text = F.trim(c)
    missing = text.isNull() | text.isin("null", "None", "")
    inner = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string")["v"]
    unwrapped = F.when(text.startswith('"'), inner).otherwise(text)
    return F.when(missing, F.lit(None).cast(map_type)).otherwise(
        F.when(
            F.trim(unwrapped).isin("null", "None"), F.lit(None).cast(map_type)
        ).otherwise(F.from_json(unwrapped, map_type))
    )


def _entries(m: Column) -> Column:
    return F.array_sort(F.map_entries(m))


def export_maps_json(agg: DataFrame, path: str) -> DataFrame:
    """Write the JSON export of the map columns to ``path``, read it back and
    check that it decodes to the original maps; returns the stored export."""
    maps_to_json(agg).write.mode("errorifexists").parquet(path)
    stored = agg.sparkSession.read.parquet(path)
    back = json_to_maps(stored).select(
        F.col("id").alias("_id"),
        F.col("categorized_amenities").alias("_a"),
        F.col("seasonal_prices").alias("_p"),
    )
    j = agg.join(back, agg["id"] == back["_id"], "full")
    same_a = F.coalesce(_entries(F.col("categorized_amenities")) == _entries(F.col("_a")), F.lit(False)) | (
        F.col("categorized_amenities").isNull() & F.col("_a").isNull()
    )
    same_p = F.coalesce(_entries(F.col("seasonal_prices")) == _entries(F.col("_p")), F.lit(False)) | (
        F.col("seasonal_prices").isNull() & F.col("_p").isNull()
    )
    bad = j.where(~(same_a & same_p) | F.col("id").isNull() | F.col("_id").isNull()).select("id", "_id")
    mismatch = bad.limit(5).collect()
    if mismatch:
        raise ValueError(f"JSON export does not read back to the same maps: {mismatch}")
    return stored


def json_to_maps(df: DataFrame) -> DataFrame:
    return df.select(
        "id",
        json_to_map(F.col("amenities_json"), AMENITIES_MAP).alias("categorized_amenities"),
        json_to_map(F.col("prices_json"), PRICES_MAP).alias("seasonal_prices"),
    )


# DuckDB SQL of the availability pivot, used by the tests.
PIVOT_AVAILABILITY_SQL = """
WITH c AS (
  SELECT CAST(listing_id AS BIGINT) AS id, season,
    CASE available WHEN 't' THEN 1 WHEN 'f' THEN 0 END AS available, date AS count
  FROM calendar_counts
)
SELECT id, season,
  avg(CASE WHEN available = 0 THEN count END) AS unavailable_days,
  avg(CASE WHEN available = 1 THEN count END) AS available_days
FROM c WHERE available IS NOT NULL GROUP BY id, season
"""

# The gold marts as DuckDB common table expressions over the silver ones.
MARTS_CTE = """,
labelled AS (
  SELECT l.*, n.neighbourhood, c.city_name, p.property_type, r.room_type
  FROM listings l
  LEFT JOIN neighbourhoods n ON l.neighbourhood_id = n.neighbourhood_id
  LEFT JOIN city c ON l.city_id = c.city_id
  LEFT JOIN property_types p ON l.property_id = p.property_id
  LEFT JOIN room_types r ON l.room_type_id = r.room_type_id
), season_prices AS (
  SELECT id, season, arg_min_null(price_float, date_id) AS price FROM labelled
  WHERE season IS NOT NULL GROUP BY id, season
), season_maps AS (
  SELECT id, map_from_entries(list(struct_pack(k := season, v := price))) AS seasonal_prices
  FROM season_prices GROUP BY id
), listings_aggregated AS (
  SELECT l.id,
    arg_min(neighbourhood_id, date_id) FILTER (WHERE neighbourhood_id IS NOT NULL) AS neighbourhood_id,
    arg_min(neighbourhood, date_id) FILTER (WHERE neighbourhood IS NOT NULL) AS neighbourhood,
    arg_min(city_name, date_id) FILTER (WHERE city_name IS NOT NULL) AS city_name,
    arg_min(property_type, date_id) FILTER (WHERE property_type IS NOT NULL) AS property_type,
    arg_min(room_type, date_id) FILTER (WHERE room_type IS NOT NULL) AS room_type,
    CAST(round_even(avg(accommodates), 0) AS INTEGER) AS accommodates,
    CAST(round_even(avg(bedrooms), 0) AS INTEGER) AS bedrooms,
    CAST(round_even(avg(bathrooms), 0) AS INTEGER) AS bathrooms,
    CAST(round_even(avg(minimum_nights), 0) AS INTEGER) AS minimum_nights,
    CAST(round_even(avg(maximum_nights), 0) AS INTEGER) AS maximum_nights,
    arg_min(listing_url, date_id) FILTER (WHERE listing_url IS NOT NULL) AS listing_url,
    arg_min(picture_url, date_id) FILTER (WHERE picture_url IS NOT NULL) AS picture_url,
    avg(latitude) AS latitude, avg(longitude) AS longitude,
    CAST(round_even(avg(review_missing), 0) AS INTEGER) AS review_missing,
    avg(review_scores_rating) AS review_scores_rating,
    arg_min(categorized_amenities, date_id) FILTER (WHERE categorized_amenities IS NOT NULL) AS categorized_amenities,
    avg(price_float) AS price_float,
    any_value(m.seasonal_prices) AS seasonal_prices
  FROM labelled l LEFT JOIN season_maps m ON l.id = m.id
  GROUP BY l.id
), avail_pivot AS (
  SELECT id, season,
    avg(CASE WHEN available = 0 THEN count END) AS unavailable_days,
    avg(CASE WHEN available = 1 THEN count END) AS available_days
  FROM calendar WHERE available IS NOT NULL GROUP BY id, season
), earnings_summary AS (
  SELECT l.id, l.neighbourhood_id, l.neighbourhood, l.city_name, l.season, l.property_type, l.room_type,
    l.accommodates, l.bedrooms, l.bathrooms, l.latitude, l.longitude,
    CAST(CASE h.host_is_superhost WHEN 'f' THEN 0 WHEN 't' THEN 1 WHEN 'unknown' THEN 2 END AS INTEGER)
      AS host_is_superhost,
    CAST(CASE h.host_identity_verified WHEN 't' THEN 1 WHEN 'f' THEN 0 END AS INTEGER) AS host_identity_verified,
    h.host_response_time, l.review_missing, l.review_scores_rating, l.categorized_amenities,
    CAST(coalesce(trunc(p.unavailable_days), 0) AS INTEGER) AS unavailable_days,
    CAST(coalesce(trunc(p.available_days), 0) AS INTEGER) AS available_days,
    l.price_float
  FROM labelled l
  JOIN host_activity h ON l.host_id IS NOT DISTINCT FROM h.host_id AND l.date_id = h.date_id
    AND l.id = h.listing_id
  LEFT JOIN avail_pivot p ON l.id = p.id AND l.season = p.season
  WHERE h.host_identity_verified IS NOT NULL
), firsts AS (
  SELECT id,
    arg_min(picture_url, date_id) FILTER (WHERE picture_url IS NOT NULL) AS first_picture,
    arg_min(categorized_amenities, date_id) FILTER (WHERE categorized_amenities IS NOT NULL) AS first_amenities
  FROM listings GROUP BY id
), recommendations AS (
  SELECT l.id, l.name, l.description, l.listing_url, f.first_picture AS picture_url, l.season, l.city_name,
    l.neighbourhood, l.room_type, l.accommodates, l.bedrooms, l.bathrooms, l.latitude, l.longitude,
    d.host_name, h.host_about, h.host_response_time, h.host_picture_url, l.minimum_nights,
    l.maximum_nights, l.review_scores_rating,
    coalesce(l.categorized_amenities, f.first_amenities) AS categorized_amenities, l.price_float,
    CASE WHEN l.price_float < 20 THEN 'Extremely Cheap (<$20)'
      WHEN l.price_float < 50 THEN 'Very Cheap ($20-$50)'
      WHEN l.price_float < 100 THEN 'Cheap ($50-$100)'
      WHEN l.price_float < 200 THEN 'Moderate ($100-$200)'
      WHEN l.price_float < 300 THEN 'Expensive ($200-$300)'
      ELSE 'Very Expensive (>$300)' END AS price_range
  FROM labelled l
  LEFT JOIN host_details d ON l.host_id IS NOT DISTINCT FROM d.host_id
  LEFT JOIN host_activity h ON l.host_id IS NOT DISTINCT FROM h.host_id AND l.date_id = h.date_id
    AND l.id = h.listing_id
  LEFT JOIN firsts f ON l.id = f.id
)"""


def _gold_sql(select: str, more_ctes: str = "") -> str:
    """A statement over the gold marts; ``more_ctes`` adds expressions."""
    from rentscope.operators.cleaning import CLEAN_CTE
    from rentscope.operators.star import SILVER_CTE

    extra = ",\n" + more_ctes if more_ctes else ""
    return "WITH" + CLEAN_CTE + SILVER_CTE + MARTS_CTE + extra + "\n" + select


LISTINGS_AGGREGATED_SQL = _gold_sql("SELECT * FROM listings_aggregated")
EARNINGS_SUMMARY_SQL = _gold_sql("SELECT * FROM earnings_summary")
RECOMMENDATIONS_SQL = _gold_sql("SELECT * FROM recommendations")

FLATTEN_AMENITIES_SQL = _gold_sql(
    """SELECT id, season, category, CAST(pos - 1 AS INTEGER) AS position, item
FROM (SELECT id, season, e.key AS category, e.value AS items
      FROM (SELECT id, season, unnest(map_entries(categorized_amenities)) AS e
            FROM recommendations WHERE categorized_amenities IS NOT NULL)) t,
  LATERAL (SELECT generate_subscripts(items, 1) AS pos, unnest(items) AS item)"""
)

FLATTEN_SEASONAL_PRICES_SQL = _gold_sql(
    """SELECT id, e.key AS season, e.value AS price,
  CASE WHEN e.value IS NOT NULL THEN printf('%.2f', round_even(e.value * 100, 0) / 100) END AS price_text
FROM (SELECT id, unnest(map_entries(seasonal_prices)) AS e FROM listings_aggregated
      WHERE seasonal_prices IS NOT NULL)
UNION ALL
SELECT id, NULL, NULL, NULL FROM listings_aggregated WHERE seasonal_prices IS NULL"""
)

MART_KEY_VIOLATIONS_SQL = _gold_sql(
    """SELECT 'listings_aggregated' AS table_name, id, CAST(NULL AS VARCHAR) AS season, count(*) AS n_rows
FROM listings_aggregated GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL
SELECT 'earnings_summary', id, season, count(*) FROM earnings_summary GROUP BY id, season
HAVING count(*) > 1 OR id IS NULL OR season IS NULL
UNION ALL
SELECT 'recommendations', id, season, count(*) FROM recommendations GROUP BY id, season
HAVING count(*) > 1 OR id IS NULL OR season IS NULL"""
)

AREA_PRICE_LAYER_SQL = _gold_sql(
    """SELECT n.neighbourhood_id, n.neighbourhood, n.city_id, coalesce(p.n_listings, 0) AS n_listings, p.mean_price,
  CASE WHEN p.mean_price IS NULL THEN 'No data' WHEN p.mean_price < 20 THEN 'Extremely Cheap (<$20)'
    WHEN p.mean_price < 50 THEN 'Very Cheap ($20-$50)' WHEN p.mean_price < 100 THEN 'Cheap ($50-$100)'
    WHEN p.mean_price < 200 THEN 'Moderate ($100-$200)' WHEN p.mean_price < 300 THEN 'Expensive ($200-$300)'
    ELSE 'Very Expensive (>$300)' END AS price_class,
  CASE WHEN p.mean_price IS NULL THEN '#b8b8b8' WHEN p.mean_price < 20 THEN '#d9f5d1'
    WHEN p.mean_price < 50 THEN '#c3e2b7' WHEN p.mean_price < 100 THEN '#86c77a'
    WHEN p.mean_price < 200 THEN '#e2d0b3' WHEN p.mean_price < 300 THEN '#e6a67b' ELSE '#b24949' END AS colour
FROM neighbourhoods n
LEFT JOIN (SELECT neighbourhood_id, count(price_float) AS n_listings, avg(price_float) AS mean_price
           FROM listings_aggregated WHERE neighbourhood_id IS NOT NULL GROUP BY neighbourhood_id) p
  ON n.neighbourhood_id = p.neighbourhood_id"""
)
