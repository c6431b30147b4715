"""Bronze ingest, cleaning statistics and amenity categories on made-up rows."""

from pyspark.sql import functions as F

from rentscope.operators import amenities, cleaning

TAXONOMY = [
    (1, "Bathroom", "Hair dryer"),
    (1, "Bathroom", "shampoo"),
    (2, "Bedroom and laundry", "dish"),
    (2, "Bedroom and laundry", "Washer"),
    (4, "Entertainment", "tv"),
    (4, "Entertainment", "roku"),
    (4, "Entertainment", "ethernet"),
    (8, "Internet and office", "wifi"),
    (8, "Internet and office", "ethernet connection"),
    (11, "Pet Care", "cat's"),
    (11, "Pet Care", "cat's"),
]


def taxonomy(spark):
    return spark.createDataFrame(TAXONOMY, "priority int, category string, keyword string")


def categorize(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, amenities string")
    out = amenities.with_categorized_amenities(df, taxonomy(spark)).orderBy("i")
    return [r["categorized_amenities"] for r in out.collect()]


def test_categories_first_match_and_sorting(spark):
    got = categorize(
        spark,
        [
            '["Wifi", "Dishwasher", "Hair dryer", "Sauna"]',
            '["TV with Netflix, Roku"]',
            "[]",
            None,
            '["Ethernet connection", "Cat\'s toys", "Shampoo", "shampoo", "Washer"]',
            '["Wifi \\u2013 fast", "Wifi\\/cable"]',
        ],
    )
    assert got[0] == {
        "Bathroom": ["hair dryer"],
        "Bedroom and laundry": ["dishwasher"],
        "Internet and office": ["wifi"],
    }
    # The quoted comma splits the item; both halves land in one category.
    assert got[1] == {"Entertainment": ["roku", "tv with netflix"]}
    assert got[2] is None
    assert got[3] is None
    # 'ethernet' (priority 4) shadows 'ethernet connection' (8); a keyword
    # with an apostrophe never matches; repeats are kept.
    assert got[4] == {
        "Entertainment": ["ethernet connection"],
        "Bathroom": ["shampoo", "shampoo"],
        "Bedroom and laundry": ["washer"],
    }
    assert got[5] == {"Internet and office": ["wifi fast", "wificable"]}


def test_group_medians_lower_median(spark):
    df = spark.createDataFrame(
        [(2, 1.0, 1.0), (2, 2.0, None), (2, 3.0, None), (2, 4.0, 2.0), (2, None, None), (3, None, None)],
        "accommodates long, bedrooms double, bathrooms_raw double",
    )
    got = {r[0]: (r[1], r[2]) for r in cleaning.group_medians(df).collect()}
    assert got == {2: (2.0, 1.0), 3: (None, None)}


def test_fences_and_replacement(spark):
    prices = [10.0, 20.0, 30.0, 40.0, 50.0, 60.0, 70.0, 1000.0, None]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(prices)], "i int, price_float double")
    f = cleaning.price_fences(df).first()
    assert (f["q1"], f["median"], f["q3"], f["lower_fence"], f["upper_fence"]) == (20.0, 40.0, 60.0, -40.0, 120.0)
    out = cleaning.replace_outliers(df, cleaning.price_fences(df)).orderBy("i").collect()
    assert [r["price_float_out"] for r in out] == [10.0, 20.0, 30.0, 40.0, 50.0, 60.0, 70.0, 40.0, None]


SNAP_SCHEMA = "id long, quarter string, year int, city string, last_scraped string, scrape_id long, price string"


def test_ingest_keeps_one_row_per_key(spark):
    rows = [
        (1, "Q1", 24, "Madrid", "2024-03-01", 10, "$10.00"),
        (1, "Q1", 24, "Madrid", "2024-03-01", 10, "$10.00"),  # exact copy
        (2, "Q1", 24, "Sevilla", "2024-03-05", 11, "$25.00"),  # re-scrape, later
        (2, "Q1", 24, "Sevilla", "2024-03-01", 10, "$20.00"),
        (1176931079717865040, "Q1", 24, "Madrid", "2024-03-01", 10, "$5.00"),  # blocklisted
        (1176931079717865040, "Q2", 24, None, "2024-06-01", 12, "$5.00"),  # null city stays
        (3, None, 24, "Girona", "2024-03-01", 10, "$5.00"),  # null key part
    ]
    df = spark.createDataFrame(rows, SNAP_SCHEMA)
    got = sorted((r["id"], r["quarter"], r["price"]) for r in cleaning.ingest_snapshots(df).collect())
    assert got == [(1, "Q1", "$10.00"), (2, "Q1", "$20.00"), (1176931079717865040, "Q2", "$5.00")]
    v = {(r["id"], r["quarter"]): (r["n_rows"], r["n_distinct"]) for r in cleaning.snapshot_key_violations(
        cleaning.drop_blocklisted(df)).collect()}
    assert v == {(1, "Q1"): (2, 1), (2, "Q1"): (2, 2), (3, None): (1, 1)}


def test_format_issues(spark):
    schema = "id long, quarter string, year int, price string, bathrooms_text string, host_since string, city string"
    rows = [
        (1, "Q1", 24, "$10.00", "1 bath", "2020-01-01", "Madrid"),
        (2, "q1", 124, None, "Half-bath", "2020-02-31", None),
        (3, "Q2", 24, "$abc", None, None, "Madrid"),
    ]
    out = {r["id"]: r["issues"] for r in cleaning.snapshot_format_issues(spark.createDataFrame(rows, schema)).collect()}
    assert out == {
        2: [
            "bathrooms_no_number",
            "city_missing",
            "host_since_invalid",
            "price_missing",
            "quarter_unknown",
            "year_not_two_digits",
        ],
        3: ["price_unparsable"],
    }


def test_clean_listings_on_odd_tables(spark, data_dir):
    """Nulls, repeated rows and repeated keys: one row per bronze priced key,
    filled rooms are medians of the capacity, outliers are replaced."""
    from rentscope.sources import read_table

    root = f"{data_dir}/odd"
    bronze = cleaning.ingest_snapshots(read_table(spark, root, "listing_snapshots"))
    clean = cleaning.clean_listings(bronze, read_table(spark, root, "amenity_taxonomy")).cache()
    priced = bronze.where(F.col("price").isNotNull()).count()
    assert clean.count() == priced
    assert clean.groupBy("id", "date").count().where("count > 1").count() == 0
    assert list(clean.columns) == list(cleaning.CLEAN_COLUMNS)
    fences = cleaning.outlier_fences(bronze).first()
    out_of_range = clean.where(
        (F.col("price_float") < fences["lower_fence"]) | (F.col("price_float") > fences["upper_fence"])
    ).count()
    assert out_of_range == 0


def test_fences_after_each_quarter(spark):
    """Made-up prices: each quarter's fences come from all prices so far."""
    prices = {(23, "Q4"): [10, 20, 30, 40], (24, "Q1"): [50, 60, 70, 80], (24, "Q2"): [1000]}
    rows = [(y, q, f"${p}.00") for (y, q), own in prices.items() for p in own] + [(24, "Q1", None)]
    bronze = spark.createDataFrame(rows, "year int, quarter string, price string")
    found = {(r["year"], r["quarter"]): r for r in cleaning.fence_history(cleaning.price_sketches(bronze)).collect()}
    assert found.keys() == prices.keys()
    assert tuple(found[23, "Q4"])[2:] == (4, 10.0, 20.0, 30.0, -20.0, 60.0)
    assert tuple(found[24, "Q1"])[2:] == (8, 20.0, 40.0, 60.0, -40.0, 120.0)
    assert found[24, "Q2"]["n_prices"] == 9
