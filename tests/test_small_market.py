"""A market small enough to state every expected row: four made-up listings in two cities."""

import pytest
from pyspark.sql import functions as F

from rentscope.functions import degree_distance, encode_superhost, encode_tf, fill_unknown, flag_missing
from rentscope.operators import amenities, marts, quality, search, star, stats
from rentscope.operators.cleaning import CLEAN_COLUMNS
from rentscope.sources.tables import materialize_once

CLEAN = (
    "id long, name string, description string, listing_url string, picture_url string, latitude double, longitude double, "
    "property_type string, room_type string, accommodates long, bedrooms int, bathrooms int, minimum_nights long, "
    "maximum_nights long, city string, neighbourhood string, season string, review_missing int, review_scores_rating double, "
    "categorized_amenities map<string,array<string>>, host_id long, host_name string, host_about string, host_since date, "
    "host_response_time string, host_is_superhost string, host_identity_verified string, host_picture_url string, date string, "
    "price_float double"
)
SQUARE = "POLYGON ((2 41, 3 41, 3 42, 2 41))"


def listing(id, date, season, city="Madrid", area="sol", price=100.0, **other):
    row = dict.fromkeys(CLEAN_COLUMNS)
    row |= {"id": id, "date": date, "season": season, "city": city, "neighbourhood": area, "price_float": price}
    row |= {"name": f"stay {id}", "listing_url": f"u{id}", "latitude": 40.0 + id, "longitude": 2.0, "property_type": "Flat"}
    row |= {"room_type": "Private room", "accommodates": 2, "bedrooms": 1, "bathrooms": 1, "minimum_nights": 1, "maximum_nights": 9}
    row |= {"review_missing": 0, "host_id": 10, "host_name": "Ana", "host_is_superhost": "t", "host_identity_verified": "t"}
    return tuple((row | {"host_response_time": "unknown"} | other)[c] for c in CLEAN_COLUMNS)


@pytest.fixture(scope="module")
def silver(spark):
    clean = spark.createDataFrame(
        [
            listing(1, "Q4_23", "Early Winter", price=80.0, picture_url="old", host_about="then"),
            listing(1, "Q1_24", "Early Spring", price=120.0, picture_url="new", host_name="Anna", categorized_amenities={"tech": ["tv", "wifi"]}),
            listing(2, "Q1_24", "Early Spring", price=None, accommodates=4, bedrooms=3, host_is_superhost="unknown"),
            listing(3, "Q1_24", "Early Spring", city="Palma", area="centre", room_type="Shared room", host_id=11, host_name=None, host_identity_verified=None),
            listing(4, "Q1_24", "Early Spring", area="nowhere"),
        ],
        CLEAN,
    )
    counts = [(1, "Early Spring", "t", 30), (1, "Early Spring", "t", 31), (1, "Early Spring", "f", 10), (2, "Early Spring", None, 5), (2, "Early Spring", "T", 5)]
    calendar = spark.createDataFrame([(*c, "madrid") for c in counts], "listing_id long, season string, available string, date long, city string")
    areas = [(5, "Sol!", None, SQUARE, "Madrid"), (7, "Centre", "East", SQUARE, "Palma"), (9, "SOL", None, SQUARE, "Palma")]
    boundaries = spark.createDataFrame(areas, "src_order long, neighbourhood string, neighbourhood_group string, geometry string, city string")
    built, dropped = star.build_silver_tables(clean, calendar, boundaries)
    built.clean, built.boundaries, built.dropped = clean, boundaries, dropped
    return built


@pytest.fixture(scope="module")
def centres(spark):
    return spark.createDataFrame([("Madrid", 41.0, 2.0)], "city_name string, latitude double, longitude double")


def rows(frame, *columns):
    return sorted((tuple(r) for r in (frame.select(*columns) if columns else frame).collect()), key=repr)


def test_field_rules(spark):
    frame = spark.createDataFrame([("t",), ("f",), ("unknown",), ("x",), (None,)], "c string")
    found = frame.select(fill_unknown("c"), flag_missing("c"), encode_superhost("c"), encode_tf("c")).collect()
    assert [tuple(r) for r in found] == [("t", 0, 1, 1), ("f", 0, 0, 0), ("unknown", 0, 2, None), ("x", 0, None, None), ("unknown", 1, None, None)]
    assert spark.range(1).select(degree_distance(F.lit(1.0), F.lit(2.0), F.lit(4.0), F.lit(6.0))).first()[0] == 5.0


def test_calendar_and_dimensions(silver):
    assert rows(silver.calendar) == [
        (1, "Early Spring", 0, 10), (1, "Early Spring", 1, 30), (1, "Early Spring", 1, 31), (2, "Early Spring", None, 5), (2, "Early Spring", None, 5)
    ]
    assert rows(silver.city) == [(0, "Madrid"), (1, "Palma")]
    assert rows(silver.property_types) == [(0, "Flat")]
    assert rows(silver.room_types) == [(0, "Private room"), (1, "Shared room")]
    assert rows(silver.dates) == [(0, "Q4_23"), (1, "Q1_24")]


def test_areas_of_one_name(silver):
    columns = ("neighbourhood_id", "neighbourhood", "neighbourhood_group", "city_id")
    assert rows(silver.neighbourhoods, *columns) == [(0, "sol", None, 0), (1, "centre", "East", 1)]
    assert rows(silver.dropped) == [(9, "sol", "Palma", 5, "Madrid", False)]
    per_city, dropped = star.build_neighbourhoods(silver.boundaries, silver.city, names_per_city=True)
    assert rows(per_city, *columns) == [(0, "sol", None, 0), (1, "centre", "East", 1), (2, "sol", None, 1)]
    assert rows(dropped) == []


def test_hosts(silver):
    assert rows(silver.host_details, "host_id", "host_name") == [(10, "Ana"), (11, None)]
    found = rows(silver.host_activity, "host_id", "date_id", "listing_id", "host_about", "host_is_superhost")
    assert found == [(10, 0, 1, "then", "t"), (10, 1, 1, None, "t"), (10, 1, 2, None, "unknown"), (10, 1, 4, None, "t"), (11, 1, 3, None, "t")]


def test_fact_and_rejects(silver):
    found = rows(silver.listings, "id", "date_id", "city_id", "neighbourhood_id", "room_type_id", "property_id")
    assert found == [(1, 0, 0, 0, 0, 0), (1, 1, 0, 0, 0, 0), (2, 1, 0, 0, 0, 0), (3, 1, 1, 1, 1, 0)]
    dims = {n: silver.tables()[n] for n in ("city", "property_types", "room_types")}
    assert rows(star.unmatched_neighbourhood_rows(silver.clean, dims, silver.neighbourhoods)) == [(4, "Q1_24", "Madrid", "nowhere", "unknown name")]
    labels = rows(marts.with_labels(silver.listings, silver), "id", "city_name", "neighbourhood", "room_type", "property_type")
    assert labels[-1] == (3, "Palma", "centre", "Shared room", "Flat")


def test_broken_references_are_reported(silver):
    tables = silver.tables() | {"listings": silver.listings.withColumn("city_id", F.col("city_id") + 1)}
    assert rows(quality.foreign_key_orphans(tables)) == [("listings.city_id", 2, 1)]
    twice = silver.listings.unionByName(silver.listings.where("id = 3")).withColumn("id", F.when(F.col("id") != 2, F.col("id")))
    assert rows(quality.key_violations(twice, ("id", "date_id"))) == [(3, 1, 2), (None, 1, 1)]
    mart = marts.earnings_summary(silver)
    assert rows(quality.mart_key_violations({"earnings_summary": mart.unionByName(mart.where("id = 2"))})) == [("earnings_summary", 2, "Early Spring", 2)]


def test_earnings_summary_and_what_follows(silver, centres):
    earnings = marts.earnings_summary(silver)
    columns = ("id", "season", "host_is_superhost", "host_identity_verified", "unavailable_days", "available_days", "price_float")
    assert rows(earnings, *columns) == [  # listing 3 has no identity flag
        (1, "Early Spring", 1, 1, 10, 30, 120.0), (1, "Early Winter", 1, 1, 0, 0, 80.0), (2, "Early Spring", 2, 1, 0, 0, None)
    ]
    assert rows(stats.area_profile(earnings)) == [("Madrid", "sol", 3, 8 / 3, 5 / 3, 1.0, 100.0)]
    assert rows(stats.area_centroids(earnings, centres)) == [("Madrid", "sol", pytest.approx(124 / 3), 2.0, pytest.approx(1 / 3))]


def test_recommendations(silver):
    columns = ("id", "season", "host_name", "host_about", "picture_url", "categorized_amenities", "price_range")
    tech = {"tech": ["tv", "wifi"]}
    oldest = marts.recommendations(silver)
    assert rows(oldest, *columns)[:2] == [
        (1, "Early Spring", "Ana", None, "old", tech, "Moderate ($100-$200)"), (1, "Early Winter", "Ana", "then", "old", tech, "Cheap ($50-$100)")
    ]
    assert rows(marts.recommendations(silver, pick="newest").where("id = 1"), "picture_url") == [("new",), ("new",)]
    assert rows(amenities.flatten_amenities(oldest).where("season = 'Early Winter'")) == [(1, "Early Winter", "tech", 0, "tv"), (1, "Early Winter", "tech", 1, "wifi")]
    options = rows(search.search_options(silver.city, silver.room_types, silver.listings, oldest))
    assert [o[1:] for o in options if o[0] == "season"] == [(0, "Early Spring"), (1, "Early Winter")]
    assert [o[2] for o in options if o[0] == "price_range"] == ["Cheap ($50-$100)", "Moderate ($100-$200)", "Very Expensive (>$300)"]


def test_map_search(silver, spark):
    requests = spark.createDataFrame([(1, "Madrid", "All", 2, 3, "Sol", 12)], "request_id long, city string, room_type string, guests int, nights int, neighbourhood string, zoom int")
    found = search.map_matches(requests, marts.listings_aggregated(silver))
    assert rows(found, "id", "stay_total") == [(1, 300.0)]
    assert rows(search.map_center(found)) == [(1, 41.0, 2.0, 1)]


def test_options(silver):
    assert rows(search.filter_domains(silver.listings, silver.room_types)) == [([2, 4], ["Private room", "Shared room"])]
    assert rows(search.neighbourhoods_by_city(silver.neighbourhoods, silver.city)) == [("Madrid", 0, "sol"), ("Palma", 1, "centre")]


def test_an_export_is_written_once(spark, tmp_path):
    first = materialize_once(spark.range(3), str(tmp_path / "export"))
    second = materialize_once(spark.range(5), str(tmp_path / "export"))
    assert first.count() == second.count() == 3
