"""Neighbourhoods compared by amenities and earnings, and found by coordinates.

An area is a city and a normalised neighbourhood name that occur together in
the boundaries, so areas of different cities stay apart if they share a name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions import SEASON_ORDER, normalize_area_name, occupancy_rate
from rentscope.operators import geo, marts, star, stats

AREA = ("city_name", "neighbourhood")


def in_known_areas(rows: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Rows whose ``city_name`` and ``neighbourhood`` name an area of the boundaries."""
    areas = boundaries.select(F.col("city").alias("city_name"), normalize_area_name("neighbourhood").alias("neighbourhood"))
    return rows.join(areas, list(AREA), "left_semi")


def area_amenities(clean: DataFrame, taxonomy: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Share of each area's listings that offer each category of amenities.

    A listing counts once, where its newest row places it, with the amenities
    of its newest row that has any.  ``city_share`` is the share over all
    areas of the city.
    """
    # Numbering the periods by a join would send all rows of a period to one task.
    period = star.period_order()
    offered = F.map_keys(F.map_filter("categorized_amenities", lambda _, items: F.size(items) > 0))
    newest = clean.groupBy("id").agg(
        F.max_by(F.struct(F.col("city").alias("city_name"), "neighbourhood"), period).alias("area"),
        F.max_by(offered, F.when(F.col("categorized_amenities").isNotNull(), period)).alias("offered"),
    )
    listings = in_known_areas(newest.select("area.*", "offered"), boundaries)
    # One row per listing and category it offers, and one with a null category for the listing itself.
    each = listings.select(*AREA, F.explode(F.concat(F.array(F.lit(None).cast("string")), F.coalesce("offered", F.array().cast("array<string>")))).alias("category"))
    counts = each.groupBy(*AREA).agg(F.count_if(F.col("category").isNull()).alias("n_listings"))
    having = each.where("category is not null").groupBy(*AREA, "category").agg(F.count(F.lit(1)).alias("n_with"))
    categories = taxonomy.agg(F.collect_set("category").alias("categories"))
    rows = counts.crossJoin(F.broadcast(categories)).select(*AREA, "n_listings", F.explode("categories").alias("category"))
    rows = rows.join(having, [*AREA, "category"], "left").withColumn("n_with", F.coalesce("n_with", F.lit(0)))
    city = Window.partitionBy("city_name", "category")
    return rows.select(
        *AREA, "category", "n_listings", "n_with",
        (F.col("n_with") / F.col("n_listings")).alias("share"),
        (F.sum("n_with").over(city) / F.sum("n_listings").over(city)).alias("city_share"),
    )


def with_monthly_earnings(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``occupancy`` and ``monthly`` earnings, exact to the cent; rows without the latter are left out.

    ``rows`` has ``id``, ``season`` and ``price_float``, ``calendar`` is the silver calendar.
    """
    rows = rows.join(marts.pivot_availability(calendar), ["id", "season"], "left")
    whole = [F.coalesce(F.col(c).cast("int"), F.lit(0)) for c in ("unavailable_days", "available_days")]
    rows = rows.withColumn("occupancy", occupancy_rate(*whole))
    rows = rows.withColumn("monthly", stats.monthly_earnings(F.col("price_float"), F.col("occupancy")).cast("decimal(20,2)"))
    return rows.where("monthly is not null")


def amenity_earnings(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """What listings with each amenity charge and earn, beside their like without it.

    Listings are alike if period, city, room type and capacity are equal.  Only
    groups with listings on both sides count.  ``without_price`` and
    ``without_monthly`` weigh each group's mean without the amenity by its
    listings that have it, so both sides are the same mix of groups.

    Groups are summed up once; those without an amenity are the group less
    those with it.
    """
    columns = ("id", "season", "date", F.col("city").alias("city_name"), "room_type", "accommodates", "price_float", "categorized_amenities")
    rows = with_monthly_earnings(clean.select(*columns).where("city_name is not null"), calendar)
    like = ["date", "city_name", "room_type", "accommodates"]

    def sums(end: str) -> list[Column]:
        return [F.count(F.lit(1)).alias(f"n{end}"), F.sum("price_float").alias(f"price{end}"), F.sum("monthly").cast("double").alias(f"monthly{end}")]

    items = rows.select(*like, "price_float", "monthly", F.explode("categorized_amenities").alias("category", "items")).select(
        *like, "price_float", "monthly", "category", F.explode(F.array_distinct("items")).alias("amenity")
    )
    having = items.groupBy(*like, "category", "amenity").agg(*sums("_with"))
    both = having.join(rows.groupBy(*like).agg(*sums("")), like).where("n > n_with")
    weight = F.col("n_with") / (F.col("n") - F.col("n_with"))
    total = F.sum("n_with")
    means = both.groupBy("city_name", "amenity", "category").agg(
        total.alias("n_rows"),
        (F.sum("price_with") / total).alias("avg_price"),
        (F.sum((F.col("price") - F.col("price_with")) * weight) / total).alias("without_price"),
        (F.sum("monthly_with") / total).alias("avg_monthly"),
        (F.sum((F.col("monthly") - F.col("monthly_with")) * weight) / total).alias("without_monthly"),
    )
    return means.select("city_name", "amenity", "category", "n_rows", "avg_price", "without_price", "avg_monthly", "without_monthly",
                        F.try_divide("avg_monthly", "without_monthly").alias("earnings_ratio"))


def best_host_areas(clean: DataFrame, calendar: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Areas of each city ranked by the mean monthly earnings of their listings.

    ``calendar`` is the silver calendar.  Rows without monthly earnings are
    left out.  Earnings are summed in cents, so that equal means tie exactly.
    """
    rows = in_known_areas(clean.select("id", "season", F.col("city").alias("city_name"), "neighbourhood", "price_float"), boundaries)
    rows = with_monthly_earnings(rows, calendar)

    seasons = rows.groupBy(*AREA, "season").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price_float").alias("price"),
        F.sum(F.col("occupancy").cast("decimal(10,2)")).alias("occupancy"), F.sum("monthly").alias("monthly"),
    )
    earlier_first = F.array_position(F.array(*map(F.lit, SEASON_ORDER)), F.col("season"))
    best = F.max_by("season", F.struct(F.col("monthly").cast("double") / F.col("n"), -earlier_first))
    total = F.sum("n")
    areas = seasons.groupBy(*AREA).agg(
        (F.sum("price") / total).alias("avg_price"),
        (F.sum("occupancy").cast("double") * 100 / total).alias("avg_occupancy_pct"),
        (F.sum("monthly").cast("double") / total).alias("avg_monthly"),
        best.alias("best_season"),
    )
    listings = rows.select(*AREA, "id").distinct().groupBy(*AREA).agg(F.count(F.lit(1)).alias("n_listings"))
    order = Window.partitionBy("city_name").orderBy(F.desc("avg_monthly"))
    return areas.join(listings, list(AREA)).select(
        *AREA, "n_listings", "avg_price", "avg_occupancy_pct", "avg_monthly", "best_season", F.rank().over(order).alias("rank")
    )


def _edges(polygon: Column) -> Column:
    """The sides of all rings that are not level: lower and upper end, a point and the slope."""

    def sides(ring: Column) -> Column:
        after = F.concat(F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(0))), F.slice(ring, 1, 1))
        return F.zip_with(ring, after, lambda a, b: F.struct(
            F.least(a[1], b[1]).alias("low"), F.greatest(a[1], b[1]).alias("high"), a[0].alias("x"), a[1].alias("y"),
            F.try_divide(b[0] - a[0], b[1] - a[1]).alias("slope"),
        ))

    return F.filter(F.flatten(F.transform(polygon, sides)), lambda e: e["slope"].isNotNull())


def locate_listings(bronze: DataFrame, boundaries: DataFrame, cell: float = 0.05) -> DataFrame:
    """The boundary that contains each listing, and whether the listing names it.

    A polygon contains a point if a ray from it crosses the rings an odd
    number of times.  Only polygons whose bounding box reaches into the
    listing's cell of ``cell`` degrees are tried.  Of several boundaries the
    first in file order counts.
    """
    shapes = geo.load_boundaries(boundaries).select(
        "src_order", F.col("city").alias("located_city"), normalize_area_name("neighbourhood").alias("located_neighbourhood"),
        F.explode("polygons").alias("polygon"),
    )
    corners = F.flatten("polygon")
    box = {
        "west": F.array_min(F.transform(corners, lambda v: v[0])), "east": F.array_max(F.transform(corners, lambda v: v[0])),
        "south": F.array_min(F.transform(corners, lambda v: v[1])), "north": F.array_max(F.transform(corners, lambda v: v[1])),
    }
    shapes = shapes.withColumns({**box, "edges": _edges(F.col("polygon"))}).drop("polygon").where("west is not null")

    def cells(low: str, high: str) -> Column:
        return F.explode(F.sequence(F.floor(F.col(low) / cell), F.floor(F.col(high) / cell)))

    shapes = shapes.withColumn("cell_x", cells("west", "east")).withColumn("cell_y", cells("south", "north"))
    rows = bronze.select(
        "id", "quarter", F.col("year").cast("int").alias("year"), "city", normalize_area_name("neighbourhood_cleansed").alias("neighbourhood"),
        F.col("longitude").cast("double").alias("lon"), F.col("latitude").cast("double").alias("lat"),
    )
    lon, lat = F.col("lon"), F.col("lat")
    crossed = F.filter("edges", lambda e: (e["low"] <= lat) & (lat < e["high"]) & (lon < e["x"] + e["slope"] * (lat - e["y"])))
    inside = lon.between(F.col("west"), F.col("east")) & lat.between(F.col("south"), F.col("north")) & (F.size(crossed) % 2 == 1)
    same_cell = (F.floor(lon / cell) == F.col("cell_x")) & (F.floor(lat / cell) == F.col("cell_y"))
    found = rows.join(shapes, same_cell & inside, "left").groupBy("id", "quarter", "year", "city", "neighbourhood").agg(
        F.min(F.struct("src_order", "located_city", "located_neighbourhood")).alias("at")
    )
    agrees = F.coalesce((F.col("city") == F.col("at.located_city")) & (F.col("neighbourhood") == F.col("at.located_neighbourhood")), F.lit(False))
    return found.select(
        "id", "quarter", "year", "city", "neighbourhood", F.col("at.src_order").alias("located_order"), "at.located_city",
        "at.located_neighbourhood", F.when(F.col("at.src_order").isNotNull(), agrees).alias("agrees"),
    )
