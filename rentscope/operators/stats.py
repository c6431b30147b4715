"""Neighbourhood statistics and listing earnings over the earnings mart.

All statistics are grouped aggregates with map-side partial aggregation;
where a second pass needs per-group values (box whiskers) the per-group table
is counted and broadcast back to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions import degree_distance, occupancy_rate, round_half_even

AREA_KEY = ("city_name", "neighbourhood")

# Two-sided 95% critical values: the normal 0.975 quantile, and the 0.975
# quantiles of Student's t with 1 to 29 degrees of freedom.
NORMAL_975 = 1.959964
STUDENT_T_975 = (
    12.706205, 4.302653, 3.182446, 2.776445, 2.570582, 2.446912, 2.364624,
    2.306004, 2.262157, 2.228139, 2.200985, 2.178813, 2.160369, 2.144787,
    2.131450, 2.119905, 2.109816, 2.100922, 2.093024, 2.085963, 2.079614,
    2.073873, 2.068658, 2.063899, 2.059539, 2.055529, 2.051831, 2.048407,
    2.045230,
)

# Monthly earnings: 30 nights a month, 90% kept after the platform's cut.
DAYS_PER_MONTH = 30
HOST_SHARE = 0.90


def critical_value(n: Column) -> Column:
    """1.959964 for n > 30, else Student's t with n - 1 degrees of freedom."""
    table = F.array(*[F.lit(v) for v in STUDENT_T_975])
    return F.when(n > 30, F.lit(NORMAL_975)).otherwise(F.try_element_at(table, (n - 1).cast("int")))


def mean_confidence_interval(df: DataFrame, value: str = "price_float", by=AREA_KEY) -> DataFrame:
    """Mean of ``value`` per group with its 95% interval mean ± c·s/√n.

    ``s`` is the sample deviation and ``n`` the non-null count; with n = 1 or
    zero deviation both bounds equal the mean.  Groups without a value are
    left out.
    """
    g = df.groupBy(*by).agg(
        F.count(value).alias("n"),
        F.avg(value).alias("mean_price"),
        F.stddev_samp(value).alias("std_price"),
    ).where(F.col("n") > 0)
    half = critical_value(F.col("n")) * F.col("std_price") / F.sqrt(F.col("n").cast("double"))
    degenerate = (F.col("n") <= 1) | F.col("std_price").isNull() | (F.col("std_price") == 0)
    half = F.when(degenerate, F.lit(0.0)).otherwise(half)
    return g.select(
        *by,
        F.col("n").cast("long").alias("n"),
        "mean_price",
        F.when(F.col("n") > 1, F.col("std_price")).alias("std_price"),
        (F.col("mean_price") - half).alias("ci_lower"),
        (F.col("mean_price") + half).alias("ci_upper"),
    )


def area_profile(earnings: DataFrame) -> DataFrame:
    """Row count and means of capacity, bedrooms, bathrooms and price per area."""
    return earnings.groupBy(*AREA_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("accommodates").alias("avg_accommodates"),
        F.avg("bedrooms").alias("avg_bedrooms"),
        F.avg("bathrooms").alias("avg_bathrooms"),
        F.avg("price_float").alias("avg_price"),
    )


def area_centroids(earnings: DataFrame, centres: DataFrame) -> DataFrame:
    """Mean listing position per area and its degree distance to the city
    centre (null when the city has no centre).  Centres are a fixed-size
    lookup table."""
    g = (
        earnings.groupBy(*AREA_KEY)
        .agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
        .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    )
    c = F.broadcast(
        centres.select(
            F.col("city_name").alias("c_city"),
            F.col("latitude").alias("c_lat"),
            F.col("longitude").alias("c_lon"),
        )
    )
    j = g.join(c, g["city_name"] == c["c_city"], "left")
    return j.select(
        *AREA_KEY,
        "latitude",
        "longitude",
        degree_distance("latitude", "longitude", "c_lat", "c_lon").alias("distance_to_center"),
    )


def price_box_stats(df: DataFrame, value: str = "price_float", by=AREA_KEY) -> DataFrame:
    """Box statistics per group: count, extremes, linear quartiles, whiskers
    (the most extreme values within 1.5 IQR of the quartiles) and the number
    of values outside them.  Repeats count each time."""
    priced = df.where(F.col(value).isNotNull()).select(*by, F.col(value).alias("v"))
    q = priced.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("v").alias("min_price"),
        F.max("v").alias("max_price"),
        F.percentile("v", [0.25, 0.5, 0.75]).alias("qs"),
    )
    q = q.select(
        *by, "n", "min_price", "max_price",
        F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"), F.col("qs")[2].alias("q3"),
    )
    fences = (
        q.select(
            *[F.col(k).alias(f"_{k}") for k in by],
            (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lo"),
            (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("hi"),
        )
    )
    cond = None
    for k in by:
        c = priced[k].eqNullSafe(fences[f"_{k}"])
        cond = c if cond is None else cond & c
    w = priced.join(fences, cond, "inner").groupBy(*by).agg(
        F.min(F.when(F.col("v") >= F.col("lo"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("hi"), F.col("v"))).alias("upper_whisker"),
        F.count(F.when((F.col("v") < F.col("lo")) | (F.col("v") > F.col("hi")), 1)).alias("n_outliers"),
    )
    wk = w.select(*[F.col(k).alias(f"_w_{k}") for k in by], "lower_whisker", "upper_whisker", "n_outliers")
    cond2 = None
    for k in by:
        c = q[k].eqNullSafe(wk[f"_w_{k}"])
        cond2 = c if cond2 is None else cond2 & c
    out = q.join(wk, cond2, "left")
    return out.select(
        *by,
        F.col("n").cast("long").alias("n"),
        "min_price",
        "q1",
        "median",
        "q3",
        "max_price",
        "lower_whisker",
        "upper_whisker",
        F.col("n_outliers").cast("long").alias("n_outliers"),
    )


def listing_occupancy(earnings: DataFrame) -> DataFrame:
    """Occupancy rate of each listing-season row to two places."""
    return earnings.select(
        "id",
        "season",
        "unavailable_days",
        "available_days",
        occupancy_rate("unavailable_days", "available_days").alias("occupancy_rate"),
    )


def monthly_earnings(price: Column, occupancy: Column) -> Column:
    """price × (occupancy × 30) × 0.90, rounded half to even to 2 places."""
    return round_half_even(price * (occupancy * F.lit(DAYS_PER_MONTH)) * F.lit(HOST_SHARE), 2)


def earnings_range(df: DataFrame, by: str, price: str, occupancy: str) -> DataFrame:
    """Per ``by``: mean price, mean occupancy in percent, and the monthly and
    yearly (× 12) earnings range over rows with a monthly figure."""
    m = monthly_earnings(F.col(price), F.col(occupancy))
    g = df.select(by, price, occupancy, m.alias("monthly")).groupBy(by).agg(
        F.avg(price).alias("avg_price"),
        F.avg(F.col(occupancy) * 100).alias("avg_occupancy_pct"),
        F.min("monthly").alias("min_monthly"),
        F.max("monthly").alias("max_monthly"),
        F.count("monthly").alias("_n_monthly"),
    )
    return g.where(F.col("_n_monthly") > 0).select(
        by,
        "avg_price",
        "avg_occupancy_pct",
        "min_monthly",
        "max_monthly",
        (F.col("min_monthly") * 12).alias("min_yearly"),
        (F.col("max_monthly") * 12).alias("max_yearly"),
    )


def listing_monthly_earnings(earnings: DataFrame) -> DataFrame:
    """Observed earnings range of each listing across its seasons."""
    occ = earnings.select(
        "id",
        "price_float",
        occupancy_rate("unavailable_days", "available_days").alias("occupancy_rate"),
    )
    return earnings_range(occ, "id", "price_float", "occupancy_rate")



def host_portfolio(fact: DataFrame) -> DataFrame:
    """Per host: distinct listings and cities, fact rows, their share of all
    fact rows, and the first and last period seen.

    Hosts are skewed (one company can own a large share of all rows), so
    everything is a grouped aggregate with map-side partial aggregation;
    distinct counts are planned by Spark as two aggregations, and the total is
    a one-row aggregate broadcast back.
    """
    total = fact.agg(F.count(F.lit(1)).alias("_total"))
    per_host = fact.groupBy("host_id").agg(
        F.count_distinct("id").alias("n_listings"),
        F.count_distinct("city_id").alias("n_cities"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("date_id").alias("first_date_id"),
        F.max("date_id").alias("last_date_id"),
    )
    return per_host.crossJoin(F.broadcast(total)).select(
        "host_id",
        F.col("n_listings").cast("long").alias("n_listings"),
        F.col("n_cities").cast("long").alias("n_cities"),
        F.col("n_rows").cast("long").alias("n_rows"),
        (F.col("n_rows") / F.col("_total")).alias("row_share"),
        "first_date_id",
        "last_date_id",
    )

def _stats_sql(select: str) -> str:
    from rentscope.operators.marts import _gold_sql

    return _gold_sql(select)


# DuckDB statements of the area statistics, used by the tests.
_T_TABLE = "[" + ", ".join(repr(v) for v in STUDENT_T_975) + "]"

NEIGHBOURHOOD_PRICE_CI_SQL = _stats_sql(
    f"""SELECT city_name, neighbourhood, n, mean_price,
  CASE WHEN n > 1 THEN std_price END AS std_price,
  mean_price - half AS ci_lower, mean_price + half AS ci_upper
FROM (
  SELECT *, CASE WHEN n <= 1 OR std_price IS NULL OR std_price = 0 THEN 0.0
    ELSE (CASE WHEN n > 30 THEN {NORMAL_975} ELSE {_T_TABLE}[n - 1] END) * std_price / sqrt(n) END AS half
  FROM (SELECT city_name, neighbourhood, count(price_float) AS n, avg(price_float) AS mean_price,
          stddev_samp(price_float) AS std_price
        FROM earnings_summary GROUP BY ALL HAVING count(price_float) > 0))"""
)

AREA_PROFILE_SQL = _stats_sql(
    """SELECT city_name, neighbourhood, count(*) AS n_rows, avg(accommodates) AS avg_accommodates,
  avg(bedrooms) AS avg_bedrooms, avg(bathrooms) AS avg_bathrooms, avg(price_float) AS avg_price
FROM earnings_summary GROUP BY ALL"""
)

AREA_CENTROIDS_SQL = _stats_sql(
    """SELECT g.city_name, g.neighbourhood, g.latitude, g.longitude,
  sqrt(pow(g.latitude - c.latitude, 2) + pow(g.longitude - c.longitude, 2)) AS distance_to_center
FROM (SELECT city_name, neighbourhood, avg(latitude) AS latitude, avg(longitude) AS longitude
      FROM earnings_summary GROUP BY ALL) g
LEFT JOIN city_centres c ON g.city_name = c.city_name
WHERE g.latitude IS NOT NULL AND g.longitude IS NOT NULL"""
)

AREA_PRICE_BOX_SQL = _stats_sql(
    """SELECT b.city_name, b.neighbourhood, b.n, b.min_price, b.q1, b.median, b.q3, b.max_price,
  min(e.price_float) FILTER (WHERE e.price_float >= b.q1 - 1.5 * (b.q3 - b.q1)) AS lower_whisker,
  max(e.price_float) FILTER (WHERE e.price_float <= b.q3 + 1.5 * (b.q3 - b.q1)) AS upper_whisker,
  count(*) FILTER (WHERE e.price_float < b.q1 - 1.5 * (b.q3 - b.q1)
    OR e.price_float > b.q3 + 1.5 * (b.q3 - b.q1)) AS n_outliers
FROM (SELECT city_name, neighbourhood, count(*) AS n, min(price_float) AS min_price,
        quantile_cont(price_float, 0.25) AS q1, quantile_cont(price_float, 0.5) AS median,
        quantile_cont(price_float, 0.75) AS q3, max(price_float) AS max_price
      FROM earnings_summary WHERE price_float IS NOT NULL GROUP BY ALL) b
JOIN earnings_summary e ON b.city_name IS NOT DISTINCT FROM e.city_name
  AND b.neighbourhood IS NOT DISTINCT FROM e.neighbourhood AND e.price_float IS NOT NULL
GROUP BY ALL"""
)

LISTING_OCCUPANCY_SQL = _stats_sql(
    """SELECT id, season, unavailable_days, available_days,
  round_even(CAST(unavailable_days AS DOUBLE) / NULLIF(unavailable_days + available_days, 0) * 100, 0) / 100
    AS occupancy_rate
FROM earnings_summary"""
)

LISTING_MONTHLY_EARNINGS_SQL = _stats_sql(
    """SELECT id, avg(price_float) AS avg_price, avg(occ * 100) AS avg_occupancy_pct,
  min(monthly) AS min_monthly, max(monthly) AS max_monthly,
  min(monthly) * 12 AS min_yearly, max(monthly) * 12 AS max_yearly
FROM (SELECT id, price_float, occ, round_even(price_float * (occ * 30) * 0.9 * 100, 0) / 100 AS monthly
      FROM (SELECT id, price_float,
              round_even(CAST(unavailable_days AS DOUBLE) / NULLIF(unavailable_days + available_days, 0) * 100, 0)
                / 100 AS occ
            FROM earnings_summary))
GROUP BY id HAVING count(monthly) > 0"""
)

HOST_PORTFOLIO_SQL = _stats_sql(
    """SELECT host_id, count(DISTINCT id) AS n_listings, count(DISTINCT city_id) AS n_cities, count(*) AS n_rows,
  count(*) / (SELECT count(*) FROM listings) AS row_share, min(date_id) AS first_date_id,
  max(date_id) AS last_date_id
FROM listings GROUP BY host_id"""
)
