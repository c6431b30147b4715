"""Column rules on small hand-made rows."""

import math

from pyspark.sql import functions as F

from rentscope.functions import (
    clean_text,
    mercator_x,
    mercator_y,
    normalize_amenity,
    normalize_area_name,
    occupancy_rate,
    parse_bathrooms,
    parse_date,
    parse_price,
    period_key,
    price_band,
    price_class,
    round_half_even,
    round_to_int,
    season_of,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_clean_text(spark):
    df = one_col(spark, ["Piso ¡bonito!, 2 hab", "★ Loft", "  Casa  ", None, "Ático ½ 😀 café_1-2.'x'"])
    got = [r[0] for r in df.select(clean_text("x")).collect()]
    assert got == ["Piso bonito 2 hab", " Loft", "Casa", None, "Ático   café_1-2.'x'"]


def test_normalize_area_name(spark):
    df = one_col(spark, ["L'Almar (Nord)", "L'Eixample (Nord)", " Centro!", "CENTRO"])
    got = [r[0] for r in df.select(normalize_area_name("x")).collect()]
    assert got == ["l'almar nord", "l'eixample nord", " centro", "centro"]


def test_parse_price_and_bathrooms(spark):
    df = spark.createDataFrame(
        [("$1,250.00", "1.5 baths"), ("$0.00", "Half-bath"), ("abc", None), (None, "2 shared baths")],
        "p string, b string",
    )
    got = df.select(parse_price("p"), parse_bathrooms("b")).collect()
    assert [tuple(r) for r in got] == [(1250.0, 1.0), (0.0, None), (None, None), (None, 2.0)]


def test_season_period_and_date(spark):
    df = spark.createDataFrame(
        [("Q1", 24, "2023-02-28"), ("q1", 24, "2023-02-31"), ("Q4", None, None), (None, None, "2023-1-5")],
        "q string, y int, d string",
    )
    got = df.select(season_of("q"), period_key("q", "y"), parse_date("d").cast("string")).collect()
    assert [tuple(r) for r in got] == [
        ("Early Spring", "Q1_24", "2023-02-28"),
        (None, "q1_24", None),
        ("Early Winter", "Q4", None),
        (None, "", None),
    ]


def test_price_band_edges(spark):
    df = one_col(spark, [19.99, 20.0, 49.99, 100.0, 299.99, 300.0, None], "double")
    got = [r[0] for r in df.select(price_band("x")).collect()]
    assert got == [
        "Extremely Cheap (<$20)",
        "Very Cheap ($20-$50)",
        "Very Cheap ($20-$50)",
        "Moderate ($100-$200)",
        "Expensive ($200-$300)",
        "Very Expensive (>$300)",
        "Very Expensive (>$300)",
    ]


def test_price_class_has_no_data_class(spark):
    label, colour = price_class(F.col("x"))
    got = one_col(spark, [None, 10.0, 350.0], "double").select(label, colour).collect()
    assert [tuple(r) for r in got] == [
        ("No data", "#b8b8b8"),
        ("Extremely Cheap (<$20)", "#d9f5d1"),
        ("Very Expensive (>$300)", "#b24949"),
    ]


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(23, 17), (0, 0), (1, 1)], "u int, a int")
    got = [r[0] for r in df.select(occupancy_rate("u", "a")).collect()]
    assert got == [0.57, None, 0.5]
    r = one_col(spark, [0.5, 2.5, 3.5, None], "double").select(round_to_int("x")).collect()
    assert [x[0] for x in r] == [0, 2, 4, None]
    r = one_col(spark, [0.125, 2.675], "double").select(round_half_even("x", 2)).collect()
    # 2.675 * 100 is exactly 267.5 in double arithmetic, which rounds to even.
    assert [x[0] for x in r] == [0.12, 2.68]


def test_mercator(spark):
    df = spark.createDataFrame([(180.0, 0.0)], "lon double, lat double")
    x, y = df.select(mercator_x(F.col("lon")), mercator_y(F.col("lat"))).first()
    assert round(x, 2) == 20037508.34
    assert abs(y) < 1e-6
    assert math.isclose(x, 6378137 * math.pi)


def test_normalize_amenity(spark):
    # Made-up scraped items with stray quotes, brackets and doubled spaces.
    df = one_col(spark, ['["Hair  dryer"', ' "TV with   Netflix" ', "'Cat''s bed'\\", "[]", '"  "'])
    got = [r[0] for r in df.select(normalize_amenity("x")).collect()]
    assert got == ["hair dryer", "tv with  netflix", "cats bed", "", ""]


def test_boundary_csv_and_schema(spark, tmp_path):
    from rentscope.sources import conform_schema, read_boundaries_csv

    # A made-up boundary file: header with an unnamed index column, quoted WKT.
    text = (
        ',neighbourhood,neighbourhood_group,geometry,city\n'
        '0,Centro,,"POLYGON ((0 0, 1 0, 1 1, 0 0))",Madrid\n'
        '5,"Sol, Norte",G,"MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)))",Madrid\n'
    )
    path = tmp_path / "bounds.csv"
    path.write_text(text)
    rows = read_boundaries_csv(spark, str(path)).orderBy("src_order").collect()
    assert [(r.src_order, r.neighbourhood, r.neighbourhood_group) for r in rows] == [(0, "Centro", None), (5, "Sol, Norte", "G")]
    assert rows[1].geometry.startswith("MULTIPOLYGON")
    df = spark.createDataFrame([(1, "x", 7)], "a int, b string, extra int")
    out = conform_schema(df, "b string, a bigint, c double")
    assert out.dtypes == [("b", "string"), ("a", "bigint"), ("c", "double")]
