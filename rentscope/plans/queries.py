"""One callable per named query: ``fn(spark, root) -> DataFrame``.

``root`` is a folder holding the input tables as ``<name>.parquet``.  The
layers that a query needs are stored first, if they aren't yet (see
:class:`Layers`); the query itself is returned unevaluated.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators import (
    amenities,
    areas,
    cleaning,
    geo,
    market,
    marts,
    quality,
    search,
    shared_borders,
    star,
    stats,
)
from rentscope.plans import build
from rentscope.plans.layers import Layers
from rentscope.sources import new_run_dir, table_path

# ----------------------------------------------------------- bronze, clean


def snapshot_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot keys that would break the bronze primary key."""
    snaps = cleaning.drop_blocklisted(Layers.open(spark, root).snapshots)
    return cleaning.snapshot_key_violations(snaps)


def snapshot_format_issues(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows whose raw values fail the expected formats."""
    return cleaning.snapshot_format_issues(Layers.open(spark, root).bronze)


def parse_listing_fields(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields parsed from priced bronze rows."""
    return cleaning.parse_listing_fields(cleaning.priced_rows(Layers.open(spark, root).bronze))


def clean_listing_text(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned names and descriptions and normalised neighbourhood names."""
    return cleaning.clean_listing_text(cleaning.priced_rows(Layers.open(spark, root).bronze))


def impute_group_medians(spark: SparkSession, root: str) -> DataFrame:
    """Per-capacity lower medians used to fill bedrooms and bathrooms."""
    return cleaning.imputation_medians(Layers.open(spark, root).bronze)


def price_outlier_fences(spark: SparkSession, root: str) -> DataFrame:
    """Global price quartiles, median and 1.5-IQR fences."""
    return cleaning.outlier_fences(Layers.open(spark, root).bronze)


def price_fence_history(spark: SparkSession, root: str) -> DataFrame:
    """The price fences as they stood after each quarter."""
    return cleaning.fence_history(cleaning.price_sketches(Layers.open(spark, root).bronze))


def replace_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Prices outside the fences replaced by the median."""
    return cleaning.price_outlier_replacement(Layers.open(spark, root).bronze)


def categorize_amenities(spark: SparkSession, root: str) -> DataFrame:
    """Amenity items grouped under their first matching category."""
    lay = Layers.open(spark, root)
    return cleaning.amenity_categories(lay.bronze, lay.taxonomy)


def clean_listings(spark: SparkSession, root: str) -> DataFrame:
    """The 30 cleaned listing columns."""
    return Layers.open(spark, root).clean


# ------------------------------------------------------------------ silver


def conform_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Calendar counts conformed to the silver calendar."""
    return Layers.open(spark, root).silver.calendar


def build_label_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """City, property type and room type dimensions as (dimension, id, label)."""
    return star.label_dimensions_long(Layers.open(spark, root).silver.tables())


def period_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot period labels numbered in time order."""
    return Layers.open(spark, root).silver.dates


def build_host_details(spark: SparkSession, root: str) -> DataFrame:
    """One row per host from its earliest snapshot row."""
    return Layers.open(spark, root).silver.host_details


def build_host_activity(spark: SparkSession, root: str) -> DataFrame:
    """Changing host attributes per host, period and listing."""
    return Layers.open(spark, root).silver.host_activity


def load_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Boundary WKT parsed into nested coordinates."""
    return geo.load_boundaries(Layers.open(spark, root).table("area_boundaries"))


def build_neighbourhoods(spark: SparkSession, root: str) -> DataFrame:
    """The neighbourhood dimension."""
    return Layers.open(spark, root).silver.neighbourhoods


def duplicate_area_names(spark: SparkSession, root: str) -> DataFrame:
    """Boundary rows dropped for an earlier row of the same normalised name."""
    return Layers.open(spark, root).rejects("duplicate_area_names")


def build_listing_fact(spark: SparkSession, root: str) -> DataFrame:
    """The listing fact with dimension ids."""
    return Layers.open(spark, root).silver.listings


def unmatched_neighbourhood_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows the fact drops, with the reason."""
    return Layers.open(spark, root).rejects("unmatched_neighbourhood_rows")


def fact_orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Foreign-key values of the silver tables missing from their parents."""
    return quality.foreign_key_orphans(Layers.open(spark, root).silver.tables())


# -------------------------------------------------------------------- gold


def pivot_availability(spark: SparkSession, root: str) -> DataFrame:
    """Mean unavailable and available days per listing and season."""
    return marts.pivot_availability(Layers.open(spark, root).silver.calendar)


def listings_aggregated(spark: SparkSession, root: str) -> DataFrame:
    """The one-row-per-listing mart."""
    return Layers.open(spark, root).listings_aggregated


def earnings_summary(spark: SparkSession, root: str) -> DataFrame:
    """The listing-by-season earnings mart."""
    return Layers.open(spark, root).earnings_summary


def recommendations(spark: SparkSession, root: str) -> DataFrame:
    """The listing-by-season finder mart."""
    return Layers.open(spark, root).recommendations


def flatten_amenities(spark: SparkSession, root: str) -> DataFrame:
    """Finder amenities as one row per category and item."""
    return amenities.flatten_amenities(Layers.open(spark, root).recommendations)


def flatten_seasonal_prices(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal prices as one row per season."""
    return marts.flatten_seasonal_prices(Layers.open(spark, root).listings_aggregated)


def marts_to_json(spark: SparkSession, root: str) -> DataFrame:
    """Map columns of the listing mart as JSON text, written as an export and
    checked to read back into the same maps."""
    agg = Layers.open(spark, root).listings_aggregated
    return marts.export_maps_json(agg, new_run_dir(spark, "json_export"))


def mart_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Repeated or null keys in the three gold marts."""
    lay = Layers.open(spark, root)
    return quality.mart_key_violations(
        {
            "listings_aggregated": lay.listings_aggregated,
            "earnings_summary": lay.earnings_summary,
            "recommendations": lay.recommendations,
        }
    )


# -------------------------------------------------------------- statistics


def neighbourhood_price_ci(spark: SparkSession, root: str) -> DataFrame:
    """Mean nightly price per area with a 95% confidence interval."""
    return stats.mean_confidence_interval(Layers.open(spark, root).earnings_summary)


def area_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean capacity, rooms and price per area."""
    return stats.area_profile(Layers.open(spark, root).earnings_summary)


def area_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Mean listing position per area and its distance to the city centre."""
    lay = Layers.open(spark, root)
    return stats.area_centroids(lay.earnings_summary, lay.table("city_centres"))


def area_price_box(spark: SparkSession, root: str) -> DataFrame:
    """Box statistics of nightly prices per area."""
    return stats.price_box_stats(Layers.open(spark, root).earnings_summary)


def listing_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Occupancy rate of each listing-season row."""
    return stats.listing_occupancy(Layers.open(spark, root).earnings_summary)


def listing_monthly_earnings(spark: SparkSession, root: str) -> DataFrame:
    """Observed monthly and yearly earnings range of each listing."""
    return stats.listing_monthly_earnings(Layers.open(spark, root).earnings_summary)


def host_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Listings, cities, row share and active periods of each host."""
    return stats.host_portfolio(Layers.open(spark, root).silver.listings)


# ------------------------------------------------------------------ search


def search_listings(spark: SparkSession, root: str) -> DataFrame:
    """Ranked, quoted finder matches for every distinct search request."""
    lay = Layers.open(spark, root)
    ranked = search.search_listings(lay.table("search_requests"), lay.recommendations)
    return ranked.select(*search.SEARCH_LISTINGS_COLUMNS)


def search_result_page(spark: SparkSession, root: str) -> DataFrame:
    """The result each finder request is viewing."""
    lay = Layers.open(spark, root)
    return search.search_result_page(lay.table("search_requests"), lay.recommendations)


def rescue_searches(spark: SparkSession, root: str) -> DataFrame:
    """For finder searches without results, the filters worth dropping."""
    lay = Layers.open(spark, root)
    return search.rescue_searches(lay.table("search_requests"), lay.recommendations)


def city_map_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every city's listings grouped into map cells at every zoom."""
    return search.point_pyramid(Layers.open(spark, root).listings_aggregated)


def _map_matches(lay: Layers) -> DataFrame:
    return search.map_matches(lay.table("map_requests"), lay.listings_aggregated)


def search_map_listings(spark: SparkSession, root: str) -> DataFrame:
    """Price-map matches with each listing's stay total."""
    return _map_matches(Layers.open(spark, root)).select(*search.SEARCH_MAP_COLUMNS)


def sample_map_by_city(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable per-city sample of each price-map result."""
    kept = search.sample_by_city(_map_matches(Layers.open(spark, root)))
    return kept.select(*search.SEARCH_MAP_COLUMNS)


def map_center(spark: SparkSession, root: str) -> DataFrame:
    """Mean position of each price-map result."""
    return search.map_center(_map_matches(Layers.open(spark, root)))


def cluster_map_points(spark: SparkSession, root: str) -> DataFrame:
    """Price-map points grouped into grid cells at the request's zoom."""
    return search.cluster_points(_map_matches(Layers.open(spark, root)))


def search_options(spark: SparkSession, root: str) -> DataFrame:
    """Cities, room types, seasons and price bands offered to searchers."""
    lay = Layers.open(spark, root)
    s = lay.silver
    return search.search_options(s.city, s.room_types, s.listings, lay.recommendations)


def filter_domains(spark: SparkSession, root: str) -> DataFrame:
    """Distinct capacities and room types of the listing fact."""
    s = Layers.open(spark, root).silver
    return search.filter_domains(s.listings, s.room_types)


def neighbourhoods_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Neighbourhood names and ids of each city."""
    s = Layers.open(spark, root).silver
    return search.neighbourhoods_by_city(s.neighbourhoods, s.city)



# --------------------------------------------------------------- price map


def boundaries_geojson(spark: SparkSession, root: str) -> DataFrame:
    """Each neighbourhood boundary as a GeoJSON Feature, stored and read back."""
    return geo.export_geojson(Layers.open(spark, root).neighbourhoods_full, new_run_dir(spark, "geojson"))


def project_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Boundary coordinates in Web Mercator metres."""
    nbh = Layers.open(spark, root).neighbourhoods_full
    return nbh.select("neighbourhood_id", geo.project_geometry(F.col("geometry")).alias("geometry"))


def simplify_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Boundary rings simplified in projected metres (tolerance 0.01 m)."""
    nbh = Layers.open(spark, root).neighbourhoods_full
    s = nbh.select("neighbourhood_id", geo.simplify_geometry(F.col("geometry"), 0.01).alias("s"))
    return s.select(
        "neighbourhood_id",
        F.col("s.geometry").alias("geometry"),
        F.col("s.n_before").alias("n_before"),
        F.col("s.n_after").alias("n_after"),
    )


def area_shapes_by_zoom(spark: SparkSession, root: str) -> DataFrame:
    """Boundary shapes simplified for every map zoom, neighbours fitting together."""
    return shared_borders.area_shapes_by_zoom(geo.load_boundaries(Layers.open(spark, root).table("area_boundaries")))


def _kept_map_rows(lay: Layers) -> DataFrame:
    return search.sample_by_city(_map_matches(lay))


# ------------------------------------------------------------------ models


# ----------------------------------------------------------- market reports


def market_report(spark: SparkSession, root: str) -> DataFrame:
    """Listings present, new and gone, and prices, per city and quarter."""
    return market.market_report(Layers.open(spark, root).bronze)


def comparable_prices(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's price beside that of its nearest similar listings."""
    return market.comparable_prices(Layers.open(spark, root).bronze)


def locate_listings(spark: SparkSession, root: str) -> DataFrame:
    """The neighbourhood whose shape contains each listing."""
    lay = Layers.open(spark, root)
    return areas.locate_listings(lay.bronze, lay.table("area_boundaries"))


def area_amenities(spark: SparkSession, root: str) -> DataFrame:
    """Shares of listings that offer each kind of amenity, per neighbourhood."""
    lay = Layers.open(spark, root)
    return areas.area_amenities(lay.clean, lay.taxonomy, lay.table("area_boundaries"))


def amenity_earnings(spark: SparkSession, root: str) -> DataFrame:
    """What listings with and without each amenity charge and earn among their like."""
    lay = Layers.open(spark, root)
    return areas.amenity_earnings(lay.clean, lay.silver.calendar)


def profile_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """How each column of each city's quarterly delivery is filled."""
    return quality.profile_deliveries(Layers.open(spark, root).snapshots)


def best_host_areas(spark: SparkSession, root: str) -> DataFrame:
    """Neighbourhoods of each city ranked by what listings there earn."""
    lay = Layers.open(spark, root)
    return areas.best_host_areas(lay.clean, lay.silver.calendar, lay.table("area_boundaries"))


# ------------------------------------------------------------ builds, stream


def build_silver(spark: SparkSession, root: str) -> DataFrame:
    """Write the nine silver tables into a new warehouse and report them."""
    lay = Layers.open(spark, root)
    _, report = build.build_silver(
        lay.clean,
        lay.table("calendar_counts"),
        lay.table("area_boundaries"),
        new_run_dir(spark, "warehouse"),
    )
    return report


def batch_build(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole bronze-silver-gold build into a new warehouse."""
    return build.batch_build(spark, root, new_run_dir(spark, "warehouse"))


def _file_pattern(path: str) -> str:
    """A glob that matches exactly ``path``; a file stream source reads
    folders or patterns, not single files."""
    folder, name = os.path.split(path)
    return os.path.join(folder, f"[{name[0]}]{name[1:]}")
