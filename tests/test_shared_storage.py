"""Paths with a scheme, odd numbers and shapes, and ties between snapshots."""

import pytest
from pyspark.sql import functions as F

from rentscope.functions.parse import parse_price
from rentscope.operators import amenities, geo
from rentscope.operators.cleaning import ingest_snapshots
from rentscope.plans import build
from rentscope.sources.workdir import folder_state, path_exists


def test_second_bronze_load_is_refused(spark, tmp_path):
    path = f"file://{tmp_path}/bronze"
    rows = spark.createDataFrame([(1, "Q1", 24), (2, "Q1", 24)], "id long, quarter string, year int")
    build.append_bronze(rows, path)
    with pytest.raises(Exception):
        build.append_bronze(rows, path)
    assert spark.read.parquet(path).count() == 2


def test_changed_inputs_are_noticed(spark, tmp_path):
    root = f"file://{tmp_path}"
    spark.range(3).write.parquet(f"{root}/t.parquet")
    before = folder_state(spark, root)
    spark.range(4).write.mode("overwrite").parquet(f"{root}/t.parquet")
    assert before and folder_state(spark, root) != before
    assert path_exists(spark, root) and not path_exists(spark, f"{root}/none")


def test_prices_that_are_no_numbers(spark):
    texts = ["$1,250.00", "$10d", "NaN", "$.5", "7.", "", None, "Infinity", "1e3"]
    found = spark.createDataFrame([(t,) for t in texts], "p string").select(parse_price("p"))
    assert [r[0] for r in found.collect()] == [1250.0, None, None, 0.5, 7.0, None, None, None, 1000.0]


def test_shapes_survive_geojson(spark):
    shapes = ["POLYGON ((.5 1., -.25 +2, 3 4e+0, .5 1.))", "POLYGON EMPTY", "MULTIPOLYGON EMPTY", "POLYGON ((oops"]
    polygons, is_multi = geo.wkt_polygons(F.col("wkt"))
    rows = spark.createDataFrame(list(enumerate(shapes)), "neighbourhood_id int, wkt string").select(
        "neighbourhood_id",
        F.lit("n").alias("neighbourhood"),
        F.lit("g").alias("neighbourhood_group"),
        F.lit(1).alias("city_id"),
        polygons.alias("geometry"),
        is_multi.alias("is_multi"),
    )
    features = geo.boundaries_to_geojson(rows)
    assert '"type":"MultiPolygon"' in features.where("neighbourhood_id = 3").first()["feature"]
    back = {r["neighbourhood_id"]: r["geometry"] for r in geo.geojson_to_boundaries(features).collect()}
    assert back[0] == [[[[0.5, 1.0], [-0.25, 2.0], [3.0, 4.0], [0.5, 1.0]]]]
    assert back[1] == back[2] == [] and back[3] is None


def test_ties_between_snapshots_keep_one_row_in_any_order(spark):
    rows = [(1, "Q1", 24, "2024-01-01", 5, f"${n}", "Madrid") for n in range(20)]
    columns = "id long, quarter string, year int, last_scraped string, scrape_id long, price string, city string"
    kept = [ingest_snapshots(spark.createDataFrame(r, columns)).collect() for r in (rows, rows[::-1])]
    assert len(kept[0]) == 1 and kept[0] == kept[1]


def test_large_taxonomy(spark):
    rules = spark.range(6000).selectExpr("cast(id as int) as priority", "concat('c', id % 7) as category", "concat('k', id) as keyword")
    assert sum(len(k) for _, k in amenities.taxonomy_clauses(rules)) == 6000
