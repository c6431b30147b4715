"""Per-listing picks, rounding, pivots and area statistics on made-up rows."""

from random import Random

import pytest
from pyspark.sql import functions as F

from rentscope.operators import marts, search, stats


def test_oldest_non_null_and_backfill(spark):
    df = spark.createDataFrame([(1, 0, None), (1, 1, "b"), (1, 2, "c")], "id long, date_id int, v string")
    first = df.groupBy("id").agg(marts.non_null_value("v").alias("first")).first()["first"]
    assert first == "b"
    filled = df.join(df.groupBy(F.col("id").alias("k")).agg(marts.non_null_value("v").alias("f")), F.col("id") == F.col("k"))
    got = [tuple(r) for r in filled.orderBy("date_id").select("f", F.coalesce("v", "f")).collect()]
    assert got == [("b", "b"), ("b", "b"), ("b", "c")]


def test_seasonal_price_map_takes_oldest_row_of_season(spark):
    rows = [(1, 0, "Early Winter", 10.0), (1, 1, "Early Spring", None), (1, 5, "Early Spring", 30.0), (2, 0, None, 5.0)]
    df = spark.createDataFrame(rows, "id long, date_id int, season string, price_float double")
    got = {r["id"]: r["m"] for r in df.groupBy("id").agg(marts.seasonal_price_map().alias("m")).collect()}
    assert got == {1: {"Early Spring": None, "Early Winter": 10.0}, 2: None}


def test_pivot_averages_repeats(spark):
    rows = [(1, "Early Spring", 0, 30), (1, "Early Spring", 0, 41), (1, "Early Spring", None, 99), (2, "Early Summer", None, 3)]
    cal = spark.createDataFrame(rows, "id long, season string, available int, count long")
    got = [tuple(r) for r in marts.pivot_availability(cal).collect()]
    assert got == [(1, "Early Spring", 35.5, None)]


def test_confidence_interval(spark):
    rows = [("A", "x", 10.0), ("A", "x", 20.0), ("A", "x", 30.0), ("A", "y", 50.0), ("A", "z", None), ("A", "w", 7.0), ("A", "w", 7.0)]
    df = spark.createDataFrame(rows, "city_name string, neighbourhood string, price_float double")
    got = {r["neighbourhood"]: r for r in stats.mean_confidence_interval(df).collect()}
    assert set(got) == {"x", "y", "w"}
    assert round(got["x"]["ci_lower"], 2) == -4.84 and round(got["x"]["ci_upper"], 2) == 44.84
    assert (got["y"]["ci_lower"], got["y"]["ci_upper"], got["y"]["std_price"]) == (50.0, 50.0, None)
    assert (got["w"]["ci_lower"], got["w"]["ci_upper"]) == (7.0, 7.0)


def test_box_stats_brute_force(spark):
    import numpy as np

    prices = [1.0, 2.0, 2.0, 3.0, 4.0, 5.0, 6.0, 100.0]
    df = spark.createDataFrame([("A", "x", p) for p in prices] + [("A", "x", None)], "city_name string, neighbourhood string, price_float double")
    r = stats.price_box_stats(df).first()
    v = np.array(prices)
    q1, med, q3 = np.percentile(v, [25, 50, 75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3))
    assert r["lower_whisker"] == v[v >= lo].min() and r["upper_whisker"] == v[v <= hi].max()
    assert r["n_outliers"] == int(((v < lo) | (v > hi)).sum()) and r["n"] == 8


def test_monthly_earnings(spark):
    df = spark.createDataFrame([(1, 100.0, 0.5), (1, 80.0, None), (2, None, 0.3)], "id long, price double, occ double")
    got = {r["id"]: r for r in stats.earnings_range(df, "id", "price", "occ").collect()}
    assert set(got) == {1}
    r = got[1]
    assert (r["min_monthly"], r["max_monthly"], r["min_yearly"]) == (1350.0, 1350.0, 16200.0)
    assert r["avg_price"] == 90.0 and r["avg_occupancy_pct"] == 50.0


def test_search_filters_and_ranking(spark):
    recs = spark.createDataFrame(
        [
            (1, "Madrid", "Early Spring", 2, 3, 3, "Private room", "sol", 50.0, 4.0, "Cheap ($50-$100)"),
            (2, "Madrid", "Early Spring", 2, 1, 30, "Private room", "sol", 40.0, None, "Very Cheap ($20-$50)"),
            (3, "Madrid", "Early Spring", 4, 1, 30, "Private room", "sol", 30.0, 5.0, "Very Cheap ($20-$50)"),
            (4, "Madrid", "Early Spring", 2, 1, 2, "Private room", "sol", 20.0, 3.0, "Very Cheap ($20-$50)"),
            (5, "Madrid", "Early Spring", 2, 1, 30, "Entire home/apt", "centro", None, 4.5, "Very Expensive (>$300)"),
        ],
        "id long, city_name string, season string, accommodates long, minimum_nights long, maximum_nights long, "
        "room_type string, neighbourhood string, price_float double, review_scores_rating double, price_range string",
    )
    reqs = spark.createDataFrame(
        [
            (10, "Madrid", "Early Spring", 2, 3, "price", None, None, "All", 5),
            (10, "Madrid", "Early Spring", 2, 3, "price", None, None, "All", 5),  # resent copy
            (11, "Madrid", "Early Spring", 2, 3, "rating", "Private room", "Sol!", None, -1),
            (12, "Madrid", "Early Spring", 2, 3, "default", None, "Centro", None, 0),
        ],
        "request_id long, city string, season string, guests int, nights int, sort_by string, "
        "room_type string, neighbourhood string, price_range string, result_index int",
    )
    recs = recs.withColumns({"name": F.lit("n"), "listing_url": F.lit("u")})
    ranked = search.search_listings(reqs, recs)
    got = sorted((r["request_id"], r["rank"], r["id"], r["n_results"]) for r in ranked.collect())
    assert got == [(10, 1, 2, 3), (10, 2, 1, 3), (10, 3, 5, 3), (11, 1, 1, 2), (11, 2, 2, 2), (12, 1, 5, 1)]
    q = {r["request_id"]: r for r in ranked.collect() if r["id"] == 1}
    assert (q[10]["base_price"], q[10]["service_fee"], q[10]["total_price"]) == (150.0, 22.5, 172.5)
    page = {r["request_id"]: (r["position"], r["id"]) for r in search.search_result_page(reqs, recs).collect()}
    assert page == {10: (2, 5), 11: (0, 1), 12: (0, 5)}


def test_sample_is_repeatable_and_sized(spark):
    df = spark.range(20000).select(F.lit(1).alias("request_id"), F.col("id"), F.lit("Madrid").alias("r_city"))
    a = search.sample_by_city(df)
    b = search.sample_by_city(df.repartition(7))
    ids_a = {r["id"] for r in a.collect()}
    assert ids_a == {r["id"] for r in b.collect()}
    n, f = 20000, 0.6
    assert abs(len(ids_a) - f * n) <= 3 * (n * f * (1 - f)) ** 0.5 + 1
    assert search.sample_by_city(df, fractions={"Madrid": 1.0}).count() == n


def test_cluster_points(spark):
    rows = [(1, 1, 40.0, -3.0, 10.0, 10), (1, 2, 40.0000001, -3.0000001, 20.0, 10), (2, 3, 40.0, -3.0, 5.0, 18), (2, 4, 40.0, -3.0, 6.0, 18)]
    df = spark.createDataFrame(rows, "request_id long, id long, latitude double, longitude double, price_float double, r_zoom int")
    got = sorted((r["request_id"], r["n_points"], r["min_price"], r["max_price"]) for r in search.cluster_points(df).collect())
    assert got == [(1, 2, 10.0, 20.0), (2, 1, 5.0, 5.0), (2, 1, 6.0, 6.0)]


def test_every_zoom_of_the_pyramid_equals_direct_counting(spark):
    """Made-up positions all over a city, one without coordinates."""
    random = Random(8)
    rows = [(n, "Madrid" if n % 3 else "Palma", 40 + random.random() / 5, -3.6 + random.random() / 5, float(n) if n % 5 else None) for n in range(500)]
    listings = spark.createDataFrame([*rows, (999, "Palma", None, None, 1.0)], "id long, city_name string, latitude double, longitude double, price_float double")
    found = {tuple(r)[:4]: tuple(r)[4:] for r in search.point_pyramid(listings, range(10, 16)).collect()}
    cells = 0
    for zoom in range(10, 16):
        direct = search.cluster_points(listings.dropna(subset=["latitude"]).withColumns({"request_id": F.col("city_name"), "r_zoom": F.lit(zoom)}))
        for city, x, y, *values in direct.collect():
            assert found[city, zoom, x, y] == pytest.approx(tuple(values))
            cells += 1
    assert len(found) == cells


def test_json_maps_read_back(spark):
    rows = [
        (1, '{"Bathroom":["soap"]}', '{"Early Spring":10.5}'),
        (2, "null", "None"),
        (3, None, '"{\\"Early Winter\\": 3.0}"'),
    ]
    df = spark.createDataFrame(rows, "id long, amenities_json string, prices_json string")
    got = {r["id"]: (r["categorized_amenities"], r["seasonal_prices"]) for r in marts.json_to_maps(df).collect()}
    assert got == {1: ({"Bathroom": ["soap"]}, {"Early Spring": 10.5}), 2: (None, None), 3: (None, {"Early Winter": 3.0})}


def test_json_export_round_trip(spark, sf0001):
    import tempfile

    from rentscope.plans.layers import Layers

    agg = Layers.open(spark, sf0001).listings_aggregated
    stored = marts.export_maps_json(agg, tempfile.mkdtemp(prefix="json-") + "/export")
    assert stored.count() == agg.count()
    assert stored.where(F.col("amenities_json") == "null").count() == 0


def test_page_results(spark):
    df = spark.range(10).select(F.col("id"))
    page = [r.id for r in search.page_results(df, [F.col("id").desc()], 3, 2).collect()]
    assert page == [6, 5]


def test_lost_searches_are_found_once(spark):
    """Made-up searches, each a filter away from a stay; their joins use the optional filters too."""
    stays = [(1, "A", "Early Spring", 2, "Private room", "0-50", "port", 40.0), (2, "A", "Early Spring", 4, None, "0-50", "port", 30.0), (1, "A", "Early Winter", 2, "Private room", "0-50", "port", 35.0)]
    recs = spark.createDataFrame(
        stays, "id long, city_name string, season string, accommodates long, room_type string, price_range string, neighbourhood string, price_float double"
    ).withColumns({"minimum_nights": F.lit(2), "maximum_nights": F.lit(9)})
    asked = [(1, "Early Summer", 2, 3, "Private room", None, "Port"), (2, "Early Spring", 3, 3, "All", "All", None), (3, "Early Spring", 4, 3, "Private room", None, None),
             (4, "Early Spring", 2, 1, None, None, "All"), (5, "Early Spring", 2, 3, None, None, None), (6, "Early Summer", 3, 3, None, None, None)]
    requests = spark.createDataFrame(asked, "request_id long, season string, guests long, nights long, room_type string, price_range string, neighbourhood string").withColumns(
        {"city": F.lit("A"), "sort_by": F.lit("price")}
    )
    found = search.rescue_searches(requests, recs)
    assert sorted(map(tuple, found.collect())) == [
        (1, "season", 1, 35.0), (2, "guests", 2, 30.0), (3, "guests", 1, 40.0), (3, "room_type", 1, 30.0), (4, "nights", 1, 40.0)
    ]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 3 and "room_type_key" in plan
