"""Silver star schema: dimensions, host tables, calendar and the listing fact.

Dimensions hold distinct labels, so they are small; Spark sees their size and
chooses how to join them.  Host tables
grow with the data and are built with aggregates, never with windows over a
host, because one host may own a large share of all rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions import normalize_area_name
from rentscope.operators.geo import load_boundaries

# (dimension name, clean column, id column, label column, table name)
LABEL_DIMENSIONS = (
    ("city", "city", "city_id", "city_name", "city"),
    ("property_type", "property_type", "property_id", "property_type", "property_types"),
    ("room_type", "room_type", "room_type_id", "room_type", "room_types"),
)

FACT_COLUMNS = (
    "id",
    "name",
    "description",
    "listing_url",
    "picture_url",
    "latitude",
    "longitude",
    "accommodates",
    "bedrooms",
    "bathrooms",
    "minimum_nights",
    "maximum_nights",
    "season",
    "review_missing",
    "review_scores_rating",
    "categorized_amenities",
    "host_id",
    "price_float",
    "property_id",
    "room_type_id",
    "city_id",
    "neighbourhood_id",
    "date_id",
)

HOST_ACTIVITY_COLUMNS = (
    "host_id",
    "date_id",
    "listing_id",
    "host_about",
    "host_picture_url",
    "host_is_superhost",
    "host_identity_verified",
    "host_response_time",
)


def conform_calendar(calendar_counts: DataFrame) -> DataFrame:
    """Silver calendar: ``id``, ``season``, ``available`` (1 for exactly 't',
    0 for exactly 'f', else null) and ``count`` (a day count)."""
    a = F.col("available")
    return calendar_counts.select(
        F.col("listing_id").cast("long").alias("id"),
        "season",
        F.when(a == "t", 1).when(a == "f", 0).cast("int").alias("available"),
        F.col("date").cast("long").alias("count"),
    )


def label_dimension(clean: DataFrame, column: str, id_col: str, label_col: str) -> DataFrame:
    """Distinct labels of ``column`` with dense 0-based ids in ascending
    (byte) order, null last.  The window sees only distinct labels."""
    labels = clean.select(F.col(column).alias(label_col)).distinct()
    order = Window.orderBy(F.col(label_col).asc_nulls_last())
    return labels.select(
        (F.row_number().over(order) - 1).cast("int").alias(id_col), label_col
    )


def label_dimensions(clean: DataFrame) -> dict[str, DataFrame]:
    """The city, property type and room type tables, by table name."""
    return {
        table: label_dimension(clean, column, id_col, label_col)
        for _, column, id_col, label_col, table in LABEL_DIMENSIONS
    }


def label_dimensions_long(dims: dict[str, DataFrame]) -> DataFrame:
    """The three label dimensions as (dimension, id, label) rows."""
    parts = []
    for name, _, id_col, label_col, table in LABEL_DIMENSIONS:
        parts.append(
            dims[table].select(
                F.lit(name).alias("dimension"),
                F.col(id_col).alias("id"),
                F.col(label_col).alias("label"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def period_order(date: str = "date") -> Column:
    """Sorts period labels in time order.

    Labels 'Q<1-4>_<yy>' sort by year then quarter; other labels follow in
    ascending text order, null last.
    """
    pattern = r"^Q([1-4])_([0-9]{2})$"
    valid = F.col(date).rlike(pattern)
    year = F.regexp_extract(date, pattern, 2).try_cast("int")
    quarter = F.regexp_extract(date, pattern, 1).try_cast("int")
    return F.struct(
        F.when(valid, 0).otherwise(1).alias("other"),
        F.when(valid, year).alias("year"),
        F.when(valid, quarter).alias("quarter"),
        F.col(date).isNull().alias("unknown"),
        F.col(date).alias("label"),
    )


def period_dimension(clean: DataFrame) -> DataFrame:
    """Distinct period labels numbered in time order."""
    labels = clean.select("date").distinct()
    return labels.select((F.row_number().over(Window.orderBy(period_order())) - 1).cast("int").alias("date_id"), "date")


def with_date_id(clean: DataFrame, dates: DataFrame) -> DataFrame:
    d = dates
    return clean.join(d, clean["date"].eqNullSafe(d["date"]), "left").drop(d["date"])


def build_host_details(clean_dated: DataFrame) -> DataFrame:
    """One row per host: name and start date from its first row by
    (date_id, listing id).  An aggregate, so a host owning many rows is
    pre-aggregated on the map side."""
    return clean_dated.groupBy("host_id").agg(
        F.min_by(
            F.struct("host_name", "host_since"), F.struct("date_id", "id")
        ).alias("h")
    ).select("host_id", F.col("h.host_name").alias("host_name"), F.col("h.host_since").alias("host_since"))


def build_host_activity(clean_dated: DataFrame) -> DataFrame:
    """Host attributes per host, period and listing, as unique as the listing rows."""
    return clean_dated.withColumnRenamed("id", "listing_id").select(*HOST_ACTIVITY_COLUMNS)


def build_neighbourhoods(
    boundaries: DataFrame, city: DataFrame, names_per_city: bool = False
) -> tuple[DataFrame, DataFrame]:
    """The neighbourhood dimension and the boundary rows it drops.

    Names are normalised with the listing rule; per normalised name only the
    row with the smallest ``src_order`` stays, whatever its city.  With
    ``names_per_city`` areas of one name in several cities all stay.  Ids are
    0-based positions in ``src_order``; ``city_id`` is the id of the city
    label equal to the boundary's city.  Returns (neighbourhoods with
    ``is_multi``, dropped rows).
    """
    loaded = load_boundaries(boundaries).withColumn("norm", normalize_area_name("neighbourhood"))
    same = ["norm", "city"] if names_per_city else ["norm"]
    first = loaded.groupBy(*(F.col(c).alias(f"f_{c}") for c in same)).agg(
        F.min_by(F.struct("src_order", "city"), F.col("src_order")).alias("k")
    )
    # Numbered without the shapes, which stay out of the one task that numbers.
    numbered = first.select(
        *(f"f_{c}" for c in same),
        F.col("k.src_order").alias("kept_src_order"),
        F.col("k.city").alias("kept_city"),
        (F.row_number().over(Window.orderBy("k.src_order")) - 1).cast("int").alias("neighbourhood_id"),
    )
    matched = loaded.join(numbered, reduce(and_, [F.col(c).eqNullSafe(F.col(f"f_{c}")) for c in same]))
    with_city = (
        matched.where(F.col("src_order") == F.col("kept_src_order"))
        .join(city, F.col("city") == F.col("city_name"), "left")
        .select(
            "neighbourhood_id",
            F.col("norm").alias("neighbourhood"),
            "neighbourhood_group",
            F.col("polygons").alias("geometry"),
            F.col("city_id").cast("int").alias("city_id"),
            "is_multi",
            "src_order",
        )
    )
    dropped = matched.where(F.col("src_order") != F.col("kept_src_order")).select(
        "src_order",
        F.col("norm").alias("neighbourhood"),
        "city",
        "kept_src_order",
        "kept_city",
        (F.col("city") == F.col("kept_city")).alias("same_city"),
    )
    return with_city, dropped


def neighbourhood_table(neighbourhoods: DataFrame) -> DataFrame:
    return neighbourhoods.select(
        "neighbourhood_id", "neighbourhood", "neighbourhood_group", "geometry", "city_id"
    )


def _label_ids(clean: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    out = clean
    for _, column, id_col, label_col, table in LABEL_DIMENSIONS:
        if column not in clean.columns:
            continue
        d = dims[table]
        out = out.join(d, out[column].eqNullSafe(d[label_col]), "left").drop(d[label_col])
    return out


def _match_neighbourhood(labelled: DataFrame, neighbourhoods: DataFrame, how: str) -> DataFrame:
    n = (
        neighbourhoods.select(
            F.col("neighbourhood_id"),
            F.col("neighbourhood").alias("nb_name"),
            F.col("city_id").alias("nb_city_id"),
        )
    )
    cond = labelled["neighbourhood"].eqNullSafe(n["nb_name"]) & labelled["city_id"].eqNullSafe(
        n["nb_city_id"]
    )
    return labelled.join(n, cond, how)


def build_listing_fact(
    clean: DataFrame,
    dims: dict[str, DataFrame],
    dates: DataFrame,
    neighbourhoods: DataFrame,
) -> DataFrame:
    """Cleaned rows with labels swapped for ids, kept only when the
    normalised neighbourhood and the city id match a neighbourhood row.
    Key (id, date_id)."""
    labelled = with_date_id(_label_ids(clean, dims), dates)
    matched = _match_neighbourhood(labelled, neighbourhoods, "inner")
    return matched.select(*FACT_COLUMNS)


def unmatched_neighbourhood_rows(
    clean: DataFrame, dims: dict[str, DataFrame], neighbourhoods: DataFrame
) -> DataFrame:
    """Cleaned rows the fact drops, with the reason: 'unknown name' when no
    neighbourhood has the name, else 'other city'."""
    labelled = _label_ids(clean.select("id", "date", "city", "neighbourhood"), dims)
    rejected = _match_neighbourhood(labelled, neighbourhoods, "left_anti")
    names = neighbourhoods.select(F.col("neighbourhood").alias("nb_name")).distinct()
    flagged = rejected.join(names, rejected["neighbourhood"].eqNullSafe(names["nb_name"]), "left")
    return flagged.select(
        "id",
        "date",
        "city",
        "neighbourhood",
        F.when(F.col("nb_name").isNull(), "unknown name").otherwise("other city").alias("reason"),
    )


@dataclass
class Silver:
    """The nine silver tables."""

    calendar: DataFrame
    city: DataFrame
    property_types: DataFrame
    room_types: DataFrame
    dates: DataFrame
    neighbourhoods: DataFrame
    host_details: DataFrame
    host_activity: DataFrame
    listings: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "calendar": self.calendar,
            "city": self.city,
            "property_types": self.property_types,
            "room_types": self.room_types,
            "dates": self.dates,
            "neighbourhoods": self.neighbourhoods,
            "host_details": self.host_details,
            "host_activity": self.host_activity,
            "listings": self.listings,
        }


def build_silver_tables(
    clean: DataFrame,
    calendar_counts: DataFrame,
    boundaries: DataFrame,
    keep: Callable[[str, DataFrame], DataFrame] = lambda name, table: table,
    names_per_city: bool = False,
) -> tuple[Silver, DataFrame]:
    """All silver tables from cleaned listings, calendar counts and boundary
    rows, plus the dropped same-name boundary rows.

    ``keep(name, table)`` may store each table as soon as it is defined; later
    tables then build on what it returns.  ``names_per_city`` is explained at
    :func:`build_neighbourhoods`.
    """
    dims = {name: keep(name, d) for name, d in label_dimensions(clean).items()}
    dates = keep("dates", period_dimension(clean))
    nbh, dropped = build_neighbourhoods(boundaries, dims["city"], names_per_city)
    neighbourhoods = keep("neighbourhoods", neighbourhood_table(nbh))
    dated = with_date_id(clean, dates)
    silver = Silver(
        calendar=keep("calendar", conform_calendar(calendar_counts)),
        city=dims["city"],
        property_types=dims["property_types"],
        room_types=dims["room_types"],
        dates=dates,
        neighbourhoods=neighbourhoods,
        host_details=keep("host_details", build_host_details(dated)),
        host_activity=keep("host_activity", build_host_activity(dated)),
        listings=keep("listings", build_listing_fact(clean, dims, dates, neighbourhoods)),
    )
    return silver, dropped


# DuckDB SQL of the conformed calendar, used by the tests.
CONFORM_CALENDAR_SQL = """
SELECT CAST(listing_id AS BIGINT) AS id, season,
  CAST(CASE available WHEN 't' THEN 1 WHEN 'f' THEN 0 END AS INTEGER) AS available,
  CAST(date AS BIGINT) AS count
FROM calendar_counts
"""

DUPLICATE_AREA_NAMES_SQL = """
WITH b AS (
  SELECT src_order, city,
    lower(regexp_replace(neighbourhood, '[^A-Za-z0-9_\\t\\n\\x0B\\f\\r ''.\\-\\p{L}]+', '', 'g')) AS norm
  FROM area_boundaries
), k AS (
  SELECT norm, arg_min(src_order, src_order) AS kept_src_order, arg_min(city, src_order) AS kept_city
  FROM b GROUP BY norm
)
SELECT b.src_order, b.norm AS neighbourhood, b.city, k.kept_src_order, k.kept_city,
  b.city = k.kept_city AS same_city
FROM b JOIN k ON b.norm IS NOT DISTINCT FROM k.norm
WHERE b.src_order <> k.kept_src_order
"""

# The silver tables as DuckDB common table expressions over ``clean``.
SILVER_CTE = """,
city AS (
  SELECT CAST(row_number() OVER (ORDER BY city_name NULLS LAST) - 1 AS INTEGER) AS city_id, city_name
  FROM (SELECT DISTINCT city AS city_name FROM clean)
), property_types AS (
  SELECT CAST(row_number() OVER (ORDER BY property_type NULLS LAST) - 1 AS INTEGER) AS property_id, property_type
  FROM (SELECT DISTINCT property_type FROM clean)
), room_types AS (
  SELECT CAST(row_number() OVER (ORDER BY room_type NULLS LAST) - 1 AS INTEGER) AS room_type_id, room_type
  FROM (SELECT DISTINCT room_type FROM clean)
), dates AS (
  SELECT CAST(row_number() OVER (ORDER BY
      CASE WHEN regexp_full_match(date, 'Q[1-4]_[0-9]{2}') THEN 0 ELSE 1 END,
      CASE WHEN regexp_full_match(date, 'Q[1-4]_[0-9]{2}') THEN CAST(substr(date, 4, 2) AS INTEGER) END,
      CASE WHEN regexp_full_match(date, 'Q[1-4]_[0-9]{2}') THEN CAST(substr(date, 2, 1) AS INTEGER) END,
      date NULLS LAST) - 1 AS INTEGER) AS date_id, date
  FROM (SELECT DISTINCT date FROM clean)
), nb_all AS (
  SELECT src_order, neighbourhood_group, city,
    lower(regexp_replace(neighbourhood, '[^A-Za-z0-9_\\t\\n\\x0B\\f\\r ''.\\-\\p{L}]+', '', 'g')) AS norm
  FROM area_boundaries
), nb_kept AS (
  SELECT * FROM nb_all QUALIFY row_number() OVER (PARTITION BY norm ORDER BY src_order) = 1
), neighbourhoods AS (
  SELECT CAST(row_number() OVER (ORDER BY k.src_order) - 1 AS INTEGER) AS neighbourhood_id,
    k.norm AS neighbourhood, k.neighbourhood_group, c.city_id
  FROM nb_kept k LEFT JOIN city c ON k.city = c.city_name
), clean_dated AS (
  SELECT c.*, d.date_id FROM clean c LEFT JOIN dates d ON c.date IS NOT DISTINCT FROM d.date
), host_details AS (
  SELECT host_id, arg_min(host_name, struct_pack(d := date_id, i := id)) AS host_name,
    arg_min(host_since, struct_pack(d := date_id, i := id)) AS host_since
  FROM (SELECT host_id, host_name, host_since, date_id, id,
          row_number() OVER (PARTITION BY host_id ORDER BY date_id, id) AS rn FROM clean_dated)
  WHERE rn = 1 GROUP BY host_id
), host_activity AS (
  SELECT DISTINCT host_id, date_id, id AS listing_id, host_about, host_picture_url,
    host_is_superhost, host_identity_verified, host_response_time
  FROM clean_dated
), listings AS (
  SELECT cd.id, cd.name, cd.description, cd.listing_url, cd.picture_url, cd.latitude, cd.longitude,
    cd.accommodates, cd.bedrooms, cd.bathrooms, cd.minimum_nights, cd.maximum_nights, cd.season,
    cd.review_missing, cd.review_scores_rating, cd.categorized_amenities, cd.host_id, cd.price_float,
    p.property_id, r.room_type_id, ci.city_id, n.neighbourhood_id, cd.date_id
  FROM clean_dated cd
  LEFT JOIN city ci ON cd.city IS NOT DISTINCT FROM ci.city_name
  LEFT JOIN property_types p ON cd.property_type IS NOT DISTINCT FROM p.property_type
  LEFT JOIN room_types r ON cd.room_type IS NOT DISTINCT FROM r.room_type
  JOIN neighbourhoods n ON cd.neighbourhood IS NOT DISTINCT FROM n.neighbourhood
    AND ci.city_id IS NOT DISTINCT FROM n.city_id
), calendar AS (
  SELECT CAST(listing_id AS BIGINT) AS id, season,
    CAST(CASE available WHEN 't' THEN 1 WHEN 'f' THEN 0 END AS INTEGER) AS available,
    CAST(date AS BIGINT) AS count
  FROM calendar_counts
)"""

LABEL_DIMENSIONS_SQL = """
SELECT 'city' AS dimension, city_id AS id, city_name AS label FROM city
UNION ALL SELECT 'property_type', property_id, property_type FROM property_types
UNION ALL SELECT 'room_type', room_type_id, room_type FROM room_types
"""


def _silver_sql(select: str) -> str:
    from rentscope.operators.cleaning import CLEAN_CTE

    return "WITH" + CLEAN_CTE + SILVER_CTE + "\n" + select


BUILD_LABEL_DIMENSIONS_SQL = _silver_sql(LABEL_DIMENSIONS_SQL)
PERIOD_DIMENSION_SQL = _silver_sql("SELECT date_id, date FROM dates")
BUILD_HOST_DETAILS_SQL = _silver_sql("SELECT * FROM host_details")
BUILD_HOST_ACTIVITY_SQL = _silver_sql("SELECT * FROM host_activity")
BUILD_LISTING_FACT_SQL = _silver_sql("SELECT * FROM listings")
NEIGHBOURHOODS_BY_CITY_SQL = _silver_sql(
    "SELECT c.city_name, n.neighbourhood_id, n.neighbourhood FROM neighbourhoods n "
    "JOIN city c ON n.city_id = c.city_id"
)
UNMATCHED_NEIGHBOURHOOD_ROWS_SQL = _silver_sql(
    """SELECT cd.id, cd.date, cd.city, cd.neighbourhood,
  CASE WHEN cd.neighbourhood IN (SELECT neighbourhood FROM neighbourhoods WHERE neighbourhood IS NOT NULL)
    THEN 'other city' ELSE 'unknown name' END AS reason
FROM clean_dated cd
LEFT JOIN city ci ON cd.city IS NOT DISTINCT FROM ci.city_name
WHERE NOT EXISTS (SELECT 1 FROM neighbourhoods n WHERE cd.neighbourhood IS NOT DISTINCT FROM n.neighbourhood
  AND ci.city_id IS NOT DISTINCT FROM n.city_id)"""
)


def _neighbourhoods_sql() -> str:
    from rentscope.operators.cleaning import CLEAN_CTE
    from rentscope.operators.geo import BOUNDARY_POLYGONS_CTE

    return (
        "WITH"
        + CLEAN_CTE
        + SILVER_CTE
        + ",\n"
        + BOUNDARY_POLYGONS_CTE
        + """
SELECT CAST(row_number() OVER (ORDER BY k.src_order) - 1 AS INTEGER) AS neighbourhood_id,
  k.norm AS neighbourhood, k.neighbourhood_group, g.polygons AS geometry, c.city_id
FROM nb_kept k
JOIN loaded_bounds g ON k.src_order = g.src_order
LEFT JOIN city c ON k.city = c.city_name
"""
    )


BUILD_NEIGHBOURHOODS_SQL = _neighbourhoods_sql()
