"""Market and area reports on made-up listings, against hand counts and brute force."""

import math
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from rentscope.operators import areas, market, quality
from rentscope.plans import build
from rentscope.sources import read_table

PLACES = "id long, quarter string, year long, city string, room_type string, accommodates long, latitude double, longitude double, price string"


def test_market_report(spark):
    rows = [
        (1, "Q4", 23, "A", "$100.00"), (1, "Q1", 24, "A", "$110.00"), (1, "Q2", 24, "A", None),
        (2, "Q4", 23, "A", "$0.00"), (2, "Q1", 24, "A", "$50.00"),
        (3, "Q4", 23, "A", "$300.00"), (3, "Q2", 24, "A", "$300.00"),
        (4, "Q1", 24, None, "$70.00"), (4, "Q2", 24, None, "$35.00"),
    ]
    bronze = spark.createDataFrame(rows, "id long, quarter string, year long, city string, price string")
    got = {(r["city"], r["quarter"]): tuple(r)[3:] for r in market.market_report(bronze).collect()}
    assert got == {
        ("A", "Q4"): (3, None, None, 100.0, None),
        ("A", "Q1"): (2, 0, 1, 80.0, pytest.approx(0.1)),
        ("A", "Q2"): (2, 1, 1, 300.0, None),
        (None, "Q4"): (0, None, None, None, None),
        (None, "Q1"): (1, 1, 0, 70.0, None),
        (None, "Q2"): (1, 0, 0, 35.0, -0.5),
    }


def test_comparable_prices_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(n, "Q1", 24, "A", "Room", 2, 40 + rng.gauss(0, 0.01), -3 + rng.gauss(0, 0.01), f"${rng.randint(0, 90)}.00") for n in range(300)]
    rows += [(n, "Q1", 24, "A", "Room", 2, 40.0, -3.0, f"${n}.00") for n in range(300, 340)]  # one address
    rows += [(400, "Q1", 24, "A", "Room", 2, 10.0, 60.0, "$5.00")]  # far from all others
    rows += [(n, "Q2", 24, "A", "Room", 2, 40.0 + n, -3.0, "$0.00") for n in range(3)]
    rows += [(500, "Q1", 24, "B", "Room", 2, 40.0, -3.0, "$9.00"), (501, "Q1", 24, None, "Room", 2, 40.0, -3.0, "$9.00"), (502, "Q1", 24, "B", "Room", 2, None, -3.0, "$9.00")]
    got = {(r["id"], r["quarter"]): r for r in market.comparable_prices(spark.createDataFrame(rows, PLACES)).collect()}
    usable = [r for r in rows if r[3] and r[6] is not None]
    assert set(got) == {(r[0], r[1]) for r in usable}
    for row in usable:
        others = [(math.dist(row[6:8], o[6:8]), o[0], float(o[8][1:])) for o in usable if o[0] != row[0] and o[1:6] == row[1:6]]
        near = sorted(others)[:10]
        found = got[row[0], row[1]]
        assert found["n_comparables"] == len(near)
        if near:
            middle = median(p for _, _, p in near)
            assert found["max_distance"] == pytest.approx(near[-1][0]) and found["comparable_price"] == middle
            assert found["price_gap"] == (pytest.approx(float(row[8][1:]) / middle - 1) if middle else None)
        else:
            assert (found["max_distance"], found["comparable_price"], found["price_gap"]) == (None, None, None)


def test_comparable_prices_of_a_dense_group(spark, monkeypatch):
    """Four times as many listings in the same streets don't meet four times as many others each."""
    widths = []
    keep = market.stored

    def watched(df, purpose):
        out = keep(df, purpose)
        if purpose == "compared_groups":
            widths.append(out.first()["cell"])
        return out

    monkeypatch.setattr(market, "stored", watched)
    rng = random.Random(4)
    for n in (400, 1600):
        rows = [(i, "Q1", 24, "A", "Room", 2, 40 + rng.random() / 1000, -3 + rng.random() / 1000, "$5.00") for i in range(n)]
        assert market.comparable_prices(spark.createDataFrame(rows, PLACES)).where("n_comparables = 10").count() == n
    assert widths[1] == pytest.approx(widths[0] / 2, rel=0.2) and widths[0] < 0.001


def test_locate_listings(spark):
    shapes = [
        (5, "Ring!", "A", "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0), (0.4 0.4, 0.6 0.4, 0.6 0.6, 0.4 0.6, 0.4 0.4))"),
        (7, "Later", "A", "MULTIPOLYGON (((0 0, 0.3 0, 0.3 0.3, 0 0.3, 0 0)), ((5 5, 6 5, 5 6, 5 5)))"),
        (8, "None", "B", "MULTIPOLYGON EMPTY"),
    ]
    boundaries = spark.createDataFrame(shapes, "src_order long, neighbourhood string, city string, geometry string").withColumn("neighbourhood_group", F.lit(None).cast("string"))
    points = [(1, 0.1, 0.1, "A", "ring"), (2, 0.5, 0.5, "A", "ring"), (3, 5.2, 5.2, None, "Later"), (4, 5.9, 5.9, "A", "Later"), (5, None, 0.1, "A", "ring"), (6, 5.2, 5.2, "A", "LATER")]
    bronze = spark.createDataFrame([(i, "Q1", 24, x, y, c, n) for i, x, y, c, n in points], "id long, quarter string, year long, longitude double, latitude double, city string, neighbourhood_cleansed string")
    got = {r["id"]: (r["located_order"], r["located_neighbourhood"], r["agrees"]) for r in areas.locate_listings(bronze, boundaries).collect()}
    nowhere = (None, None, None)
    assert got == {1: (5, "ring", True), 2: nowhere, 3: (7, "later", False), 4: nowhere, 5: nowhere, 6: (7, "later", True)}


@pytest.fixture
def boundaries(spark):
    return spark.createDataFrame([("A", "Old Town"), ("A", "OLD TOWN!"), ("A", "Port"), ("B", "Old Town")], "city string, neighbourhood string")


def test_area_amenities(spark, boundaries):
    rows = [
        (1, "Q4_23", "A", "port", {"Kitchen": ["oven"]}), (1, "Q1_24", "A", "old town", None),
        (2, "Q4_23", "A", "old town", {"Bath": ["tub"]}), (3, "Q4_23", "A", "port", {"Bath": ["tub"]}),
        (4, "Q4_23", "B", "port", {"Bath": ["tub"]}), (5, "Q4_23", "B", "old town", None),
    ]
    clean = spark.createDataFrame(rows, "id long, date string, city string, neighbourhood string, categorized_amenities map<string,array<string>>")
    taxonomy = spark.createDataFrame([("Kitchen",), ("Bath",), ("Bath",)], "category string")
    found = areas.area_amenities(clean, taxonomy, boundaries)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()}
    third = pytest.approx(1 / 3)
    assert got == {
        ("A", "old town", "Kitchen"): (2, 1, 0.5, third), ("A", "old town", "Bath"): (2, 1, 0.5, pytest.approx(2 / 3)),
        ("A", "port", "Kitchen"): (1, 0, 0.0, third), ("A", "port", "Bath"): (1, 1, 1.0, pytest.approx(2 / 3)),
        ("B", "old town", "Kitchen"): (1, 0, 0.0, 0.0), ("B", "old town", "Bath"): (1, 0, 0.0, 0.0),
    }
    # Listings are joined with areas and never with periods, of which each has many rows.
    assert "date_id" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_best_host_areas(spark, boundaries):
    winter, spring = "Early Winter", "Early Spring"
    rows = [(1, winter, "A", "port", 100.0), (1, spring, "A", "port", 100.0), (2, spring, "A", "old town", 50.0), (3, spring, "A", "port", 70.0), (4, spring, "B", "port", 9.0), (5, winter, "B", "old town", 10.0)]
    clean = spark.createDataFrame(rows, "id long, season string, city string, neighbourhood string, price_float double")
    days = [(1, winter, 0, 45), (1, winter, 1, 45), (1, spring, 0, 45), (1, spring, 1, 45), (2, spring, 0, 90), (5, winter, 1, 90)]
    calendar = spark.createDataFrame(days, "id long, season string, available int, count long")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in areas.best_host_areas(clean, calendar, boundaries).collect()}
    assert got == {
        ("A", "port"): (1, 100.0, 50.0, 1350.0, spring, 1),
        ("A", "old town"): (1, 50.0, 100.0, 1350.0, spring, 1),
        ("B", "old town"): (1, 10.0, 0.0, 0.0, winter, 1),
    }


def test_amenity_earnings(spark):
    """Made-up stays, let half of the time; only the groups of A's two- and four-bed stays have both sides."""
    spring, pool, both = "Early Spring", {"out": ["pool", "pool"]}, {"out": ["pool"], "tech": ["tv"]}
    stays = [(1, "A", 2, 100.0, pool), (2, "A", 2, 60.0, None), (3, "A", 2, 80.0, {"tech": ["tv"]}), (4, "A", 4, 300.0, both), (5, "A", 4, 200.0, {}),
             (6, "B", 2, 50.0, pool), (7, None, 2, 9.0, None), (8, "A", 2, None, pool)]
    rows = [(i, spring, "Q1_24", city, "Private room", beds, price, has) for i, city, beds, price, has in stays]
    clean = spark.createDataFrame(rows, "id long, season string, date string, city string, room_type string, accommodates long, price_float double, categorized_amenities map<string,array<string>>")
    calendar = spark.createDataFrame([(i, spring, a, 45) for i in range(1, 9) for a in (0, 1)], "id long, season string, available int, count long")
    got = {r["amenity"]: tuple(r)[2:] for r in areas.amenity_earnings(clean, calendar).collect()}
    assert got.keys() == {"pool", "tv"}
    assert (got["pool"][0], got["tv"][0]) == ("out", "tech")
    assert got["pool"][1:] == pytest.approx((2, 200.0, 135.0, 2700.0, 1822.5, 200 / 135))
    assert got["tv"][1:] == pytest.approx((2, 190.0, 140.0, 2565.0, 1890.0, 190 / 140))


def test_delivery_profile(spark):
    """A made-up city whose second delivery recodes a column and whose third skips a quarter."""
    rows = [("A", 23, "Q4", "t"), ("A", 23, "Q4", "t"), ("A", 23, "Q4", None), ("A", 24, "Q1", "yes"), ("A", 24, "Q1", "t"), ("A", 24, "Q1", "yes"),
            ("A", 24, "Q3", "t"), ("B", 24, "Q2", ""), (None, 24, "Q2", None)]
    found = quality.profile_deliveries(spark.createDataFrame(rows, "city string, year int, quarter string, flag string"))
    assert found.count() == 5 * 4
    assert {tuple(r)[:3]: tuple(r)[4:] for r in found.where("column_name = 'flag'").collect()} == {
        ("A", 23, "Q4"): (3, 2, 1, None), ("A", 24, "Q1"): (3, 3, 2, 2), ("A", 24, "Q3"): (1, 1, 1, None), ("B", 24, "Q2"): (1, 1, 1, None), (None, 24, "Q2"): (1, 0, 0, None)
    }


def test_added_quarter_equals_one_build(spark, sf0001, tmp_path):
    snapshots = read_table(spark, sf0001, "listing_snapshots")
    others = [read_table(spark, sf0001, name) for name in ("amenity_taxonomy", "calendar_counts", "area_boundaries")]
    new = (F.col("year") == 24) & (F.col("quarter") == "Q3")
    grown, whole = f"file://{tmp_path}/grown", f"file://{tmp_path}/whole"
    before = {tuple(r)[:2]: r["n_rows"] for r in build.build_warehouse(snapshots.where(~new), *others, grown).collect()}
    report = {tuple(r)[:2]: tuple(r)[2:] for r in build.add_quarter(snapshots.where(new), *others, grown).collect()}
    after = {tuple(r)[:2]: r["n_rows"] for r in build.build_warehouse(snapshots, *others, whole).collect()}
    assert report == {table: (before[table], after[table]) for table in after}

    def content(warehouse):
        tables = {t: spark.read.parquet(f"{warehouse}/{'/'.join(t)}") for t in after}
        return {t: sorted(map(repr, df.select(*sorted(df.columns)).collect())) for t, df in tables.items()}

    expected = content(whole)
    assert content(grown) == expected
    with pytest.raises(Exception, match="already stored"):
        build.add_quarter(snapshots.where(new), *others, grown)
    assert content(grown) == expected
