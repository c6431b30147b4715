"""Declared schemas of the input tables, as Spark DDL.

Reading through these schemas fixes column order and types whatever the
files carry (extra columns are dropped, narrower types are widened by a
cast), so every later operator sees the same input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

LISTING_SNAPSHOTS = (
    "id bigint, listing_url string, scrape_id bigint, last_scraped string, source string, name string, "
    "description string, neighborhood_overview string, picture_url string, host_id bigint, host_url string, "
    "host_name string, host_since string, host_location string, host_about string, "
    "host_response_time string, host_response_rate string, host_acceptance_rate string, "
    "host_is_superhost string, host_thumbnail_url string, host_picture_url string, "
    "host_neighbourhood string, host_listings_count double, host_total_listings_count double, "
    "host_verifications string, host_has_profile_pic string, host_identity_verified string, "
    "neighbourhood string, neighbourhood_cleansed string, neighbourhood_group_cleansed string, "
    "latitude double, longitude double, property_type string, room_type string, accommodates bigint, "
    "bathrooms double, bathrooms_text string, bedrooms double, beds double, amenities string, price string, "
    "minimum_nights bigint, maximum_nights bigint, minimum_minimum_nights bigint, "
    "maximum_minimum_nights bigint, minimum_maximum_nights bigint, maximum_maximum_nights bigint, "
    "minimum_nights_avg_ntm double, maximum_nights_avg_ntm double, calendar_updated string, "
    "has_availability string, availability_30 bigint, availability_60 bigint, availability_90 bigint, "
    "availability_365 bigint, calendar_last_scraped string, number_of_reviews int, "
    "number_of_reviews_ltm int, number_of_reviews_l30d int, first_review string, last_review string, "
    "review_scores_rating double, review_scores_accuracy double, review_scores_cleanliness double, "
    "review_scores_checkin double, review_scores_communication double, review_scores_location double, "
    "review_scores_value double, license string, instant_bookable string, "
    "calculated_host_listings_count int, calculated_host_listings_count_entire_homes int, "
    "calculated_host_listings_count_private_rooms int, calculated_host_listings_count_shared_rooms int, "
    "reviews_per_month double, city string, quarter string, year int"
)
CALENDAR_COUNTS = "listing_id bigint, season string, available string, date bigint, city string"
AREA_BOUNDARIES = (
    "src_order bigint, neighbourhood string, neighbourhood_group string, geometry string, city string"
)
AMENITY_TAXONOMY = "priority int, category string, keyword string"
CITY_CENTRES = "city_name string, latitude double, longitude double"
SEARCH_REQUESTS = (
    "request_id bigint, requested_at timestamp, city string, neighbourhood string, season string, "
    "room_type string, price_range string, guests int, nights int, sort_by string, result_index int"
)
MAP_REQUESTS = (
    "request_id bigint, city string, room_type string, guests int, nights int, neighbourhood string, zoom int"
)
EARNINGS_REQUESTS = (
    "request_id bigint, city_name string, neighbourhood string, room_type string, accommodates int, "
    "bedrooms int, bathrooms int, host_is_superhost int, host_identity_verified int"
)

INPUT_SCHEMAS = {
    "listing_snapshots": LISTING_SNAPSHOTS,
    "calendar_counts": CALENDAR_COUNTS,
    "area_boundaries": AREA_BOUNDARIES,
    "amenity_taxonomy": AMENITY_TAXONOMY,
    "city_centres": CITY_CENTRES,
    "search_requests": SEARCH_REQUESTS,
    "map_requests": MAP_REQUESTS,
    "earnings_requests": EARNINGS_REQUESTS,
}


def schema_of(ddl: str) -> StructType:
    return _parse_datatype_string(ddl)


def conform_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select, order and type ``df``'s columns as ``schema`` declares; a
    declared column the frame lacks is added as nulls."""
    st = schema_of(schema) if isinstance(schema, str) else schema
    cols = []
    for field in st.fields:
        c = F.col(field.name) if field.name in df.columns else F.lit(None)
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)
