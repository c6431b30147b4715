"""Bronze ingest and the cleaning of listing snapshots (bronze -> clean).

Statistics (per-capacity medians, the global price fences) are aggregates
with map-side partial aggregation; they come back as tiny tables that are
counted before being broadcast to the rows, so no fact-sized data moves to
one task or to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.functions import (
    clean_text,
    fill_unknown,
    flag_missing,
    normalize_area_name,
    parse_bathrooms,
    parse_date,
    parse_price,
    period_key,
    season_of,
)
from rentscope.operators.amenities import with_categorized_amenities

SNAPSHOT_KEY = ("id", "quarter", "year")

# (id, city) pairs excluded from the bronze load.
DEFAULT_BLOCKLIST: tuple[tuple[int, str], ...] = ((1176931079717865040, "Madrid"),)

# Columns the cleaning reads from bronze.
CLEANING_COLUMNS = (
    "id",
    "name",
    "description",
    "listing_url",
    "picture_url",
    "latitude",
    "longitude",
    "property_type",
    "room_type",
    "accommodates",
    "bedrooms",
    "bathrooms_text",
    "minimum_nights",
    "maximum_nights",
    "city",
    "neighbourhood_cleansed",
    "quarter",
    "year",
    "review_scores_rating",
    "amenities",
    "host_id",
    "host_name",
    "host_about",
    "host_since",
    "host_response_time",
    "host_is_superhost",
    "host_identity_verified",
    "host_picture_url",
    "price",
)

# The cleaned listing columns, in order.
CLEAN_COLUMNS = (
    "id",
    "name",
    "description",
    "listing_url",
    "picture_url",
    "latitude",
    "longitude",
    "property_type",
    "room_type",
    "accommodates",
    "bedrooms",
    "bathrooms",
    "minimum_nights",
    "maximum_nights",
    "city",
    "neighbourhood",
    "season",
    "review_missing",
    "review_scores_rating",
    "categorized_amenities",
    "host_id",
    "host_name",
    "host_about",
    "host_since",
    "host_response_time",
    "host_is_superhost",
    "host_identity_verified",
    "host_picture_url",
    "date",
    "price_float",
)


# ---------------------------------------------------------------- bronze


def drop_blocklisted(
    df: DataFrame, blocklist: Sequence[tuple[int, str]] = DEFAULT_BLOCKLIST
) -> DataFrame:
    """Drop the listed (id, city) pairs; a row with a null city stays."""
    out = df
    for listing_id, city in blocklist:
        hit = (F.col("id") == F.lit(listing_id)) & (F.col("city") == F.lit(city))
        out = out.where(~F.coalesce(hit, F.lit(False)))
    return out


def ingest_snapshots(
    snapshots: DataFrame, blocklist: Sequence[tuple[int, str]] = DEFAULT_BLOCKLIST
) -> DataFrame:
    """Snapshot rows as the bronze table holds them: one row per key.

    Blocklisted pairs are dropped.  The bronze key (id, quarter, year) admits
    one row, so exact re-deliveries collapse and, for a key scraped twice,
    the first scrape (earliest ``last_scraped``, then ``scrape_id``) is the
    one kept, as a primary key rejects later arrivals; of rows that tie on both,
    the one with the smallest hash is kept, whatever the order of the input.  Rows with a null key part cannot enter
    a primary key and are left out.

    The aggregate is partial on the map side, so a hot key is no bottleneck.
    """
    df = drop_blocklisted(snapshots, blocklist)
    keyed = df.where(
        F.col("id").isNotNull() & F.col("quarter").isNotNull() & F.col("year").isNotNull()
    )
    order = F.struct("last_scraped", "scrape_id", F.xxhash64(*df.columns))
    others = [c for c in df.columns if c not in SNAPSHOT_KEY]
    picked = keyed.groupBy(*SNAPSHOT_KEY).agg(F.min_by(F.struct(*others), order).alias("row"))
    return picked.select(*SNAPSHOT_KEY, "row.*").select(*df.columns)


def snapshot_key_violations(snapshots: DataFrame) -> DataFrame:
    """Keys that would break the bronze primary key.

    One row per (id, quarter, year) carried by several rows or with a null
    part: ``n_rows`` rows carry it, ``n_distinct`` distinct whole rows among
    them (1 means exact copies only).  Only key columns are shuffled to find
    the offending keys; the whole rows of those keys are then compared.
    """
    cols = snapshots.columns
    key_counts = snapshots.groupBy(*SNAPSHOT_KEY).agg(F.count(F.lit(1)).alias("n_rows"))
    bad = key_counts.where(
        (F.col("n_rows") > 1)
        | F.col("id").isNull()
        | F.col("quarter").isNull()
        | F.col("year").isNull()
    )
    bad_keys = bad
    rows = snapshots.join(
        bad_keys.select(*SNAPSHOT_KEY),
        [snapshots[k].eqNullSafe(bad_keys[k]) for k in SNAPSHOT_KEY],
        "left_semi",
    )
    distinct = rows.groupBy(*SNAPSHOT_KEY).agg(
        F.count_distinct(F.struct(*[F.col(c) for c in cols])).alias("n_distinct")
    )
    return bad_keys.join(
        distinct,
        [bad_keys[k].eqNullSafe(distinct[k]) for k in SNAPSHOT_KEY],
        "left",
    ).select(
        bad_keys["id"],
        bad_keys["quarter"],
        bad_keys["year"],
        bad_keys["n_rows"],
        F.coalesce(distinct["n_distinct"], F.lit(0)).cast("long").alias("n_distinct"),
    )


def snapshot_format_issues(bronze: DataFrame) -> DataFrame:
    """Rows whose raw values fail the formats the cleaning expects.

    ``issues`` lists, sorted, each of price_missing, price_unparsable,
    bathrooms_no_number, host_since_invalid, quarter_unknown,
    year_not_two_digits and city_missing that applies.
    """
    price = F.col("price")
    checks = [
        ("price_missing", price.isNull()),
        ("price_unparsable", price.isNotNull() & parse_price(price).isNull()),
        (
            "bathrooms_no_number",
            F.col("bathrooms_text").isNotNull() & ~F.col("bathrooms_text").rlike("[0-9]"),
        ),
        (
            "host_since_invalid",
            F.col("host_since").isNotNull() & parse_date("host_since").isNull(),
        ),
        (
            "quarter_unknown",
            ~F.coalesce(F.col("quarter").isin("Q1", "Q2", "Q3", "Q4"), F.lit(False)),
        ),
        (
            "year_not_two_digits",
            ~F.coalesce(F.col("year").between(0, 99), F.lit(False)),
        ),
        ("city_missing", F.col("city").isNull()),
    ]
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    issues = F.array_sort(F.filter(flags, lambda x: x.isNotNull()))
    return (
        bronze.select(*SNAPSHOT_KEY, issues.alias("issues"))
        .where(F.size("issues") > 0)
        .select("id", "quarter", F.col("year").cast("int"), "issues")
    )


# ------------------------------------------------------------- cleaning


def priced_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows with a price text: the only rows the cleaning keeps.

    The filter comes before any statistic and reaches the Parquet scan."""
    return bronze.where(F.col("price").isNotNull())


def parse_listing_fields(priced: DataFrame) -> DataFrame:
    """Typed fields of priced rows: price, bathrooms, season, period label,
    host start date, 'unknown' host fields and the missing-review flag."""
    return priced.select(
        "id",
        "quarter",
        F.col("year").cast("int").alias("year"),
        parse_price("price").alias("price_float"),
        parse_bathrooms("bathrooms_text").alias("bathrooms_raw"),
        season_of("quarter").alias("season"),
        period_key("quarter", "year").alias("date"),
        parse_date("host_since").alias("host_since"),
        fill_unknown("host_response_time").alias("host_response_time"),
        fill_unknown("host_is_superhost").alias("host_is_superhost"),
        flag_missing("review_scores_rating").alias("review_missing"),
    )


def clean_listing_text(priced: DataFrame) -> DataFrame:
    """Cleaned name and description, and the normalised neighbourhood."""
    return priced.select(
        "id",
        "quarter",
        F.col("year").cast("int").alias("year"),
        clean_text("name").alias("name"),
        clean_text("description").alias("description"),
        normalize_area_name("neighbourhood_cleansed").alias("neighbourhood"),
    )


def group_medians(parsed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Lower medians of bedrooms and bathrooms per capacity.

    ``percentile_approx`` returns an actual value whose rank is within
    n/accuracy of the exact lower median; it aggregates partially on the map
    side, so a capacity holding most rows is no bottleneck.
    """
    return (
        parsed.where(F.col("accommodates").isNotNull())
        .groupBy("accommodates")
        .agg(
            F.percentile_approx("bedrooms", 0.5, accuracy).cast("double").alias("median_bedrooms"),
            F.percentile_approx("bathrooms_raw", 0.5, accuracy).cast("double").alias(
                "median_bathrooms"
            ),
        )
    )


def price_fences(
    parsed: DataFrame, k: float = 1.5, accuracy: int = 10000, col: str = "price_float"
) -> DataFrame:
    """One row: quartiles, median and the k-IQR fences of ``col``."""
    qs = parsed.agg(F.percentile_approx(col, [0.25, 0.5, 0.75], accuracy).alias("q"))
    q1, med, q3 = F.col("q")[0], F.col("q")[1], F.col("q")[2]
    return qs.select(
        q1.alias("q1"),
        med.alias("median"),
        q3.alias("q3"),
        (q1 - F.lit(k) * (q3 - q1)).alias("lower_fence"),
        (q3 + F.lit(k) * (q3 - q1)).alias("upper_fence"),
    )


def price_sketches(bronze: DataFrame, size: int = 4096) -> DataFrame:
    """``(year, quarter, sketch)``: a mergeable quantile sketch of each quarter's prices.

    Up to ``size`` prices are kept as they are; of more, ranks are off by a
    tenth of a percent or so.
    """
    priced = priced_rows(bronze).select("year", "quarter", parse_price("price").alias("price_float"))
    return priced.groupBy("year", "quarter").agg(F.kll_sketch_agg_double("price_float", F.lit(size)).alias("sketch"))


def fence_history(sketches: DataFrame, k: float = 1.5) -> DataFrame:
    """The price fences as they stood after each quarter, from the quarters' sketches alone.

    A new quarter moves the fences for all rows; this shows by how much,
    without reading earlier prices again.
    """
    later = sketches.select(F.col("year").cast("int").alias("year"), "quarter")
    earlier = sketches.select(F.struct(F.col("year").cast("int").alias("year"), "quarter").alias("at"), "sketch")
    merged = (
        later.join(earlier, F.col("at") <= F.struct("year", "quarter"))  # one row per quarter on either side
        .groupBy("year", "quarter")
        .agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    )
    q1, median, q3 = (F.kll_sketch_get_quantile_double("sketch", F.lit(share)) for share in (0.25, 0.5, 0.75))
    quartiles = merged.select("year", "quarter", F.kll_sketch_get_n_double("sketch").alias("n_prices"), q1.alias("q1"), median.alias("median"), q3.alias("q3"))
    width = F.lit(k) * (F.col("q3") - F.col("q1"))
    return quartiles.withColumns({"lower_fence": F.col("q1") - width, "upper_fence": F.col("q3") + width})


def replace_outliers(
    df: DataFrame, fences: DataFrame, col: str = "price_float", out: str = "price_float_out"
) -> DataFrame:
    """Replace values strictly outside the fences by the median; nulls and
    values on a fence stay.  The one-row fence table is broadcast."""
    f = fences.select("lower_fence", "upper_fence", "median")
    x = F.col(col)
    outside = (x < F.col("lower_fence")) | (x > F.col("upper_fence"))
    return df.crossJoin(F.broadcast(f)).withColumn(
        out, F.when(outside, F.col("median")).otherwise(x)
    )


def _parsed_for_cleaning(priced: DataFrame) -> DataFrame:
    return priced.select(
        "id",
        clean_text("name").alias("name"),
        clean_text("description").alias("description"),
        "listing_url",
        "picture_url",
        "latitude",
        "longitude",
        "property_type",
        "room_type",
        "accommodates",
        F.col("bedrooms").cast("double").alias("bedrooms"),
        parse_bathrooms("bathrooms_text").alias("bathrooms_raw"),
        "minimum_nights",
        "maximum_nights",
        "city",
        normalize_area_name("neighbourhood_cleansed").alias("neighbourhood"),
        season_of("quarter").alias("season"),
        flag_missing("review_scores_rating").alias("review_missing"),
        "review_scores_rating",
        "amenities",
        "host_id",
        "host_name",
        "host_about",
        parse_date("host_since").alias("host_since"),
        fill_unknown("host_response_time").alias("host_response_time"),
        fill_unknown("host_is_superhost").alias("host_is_superhost"),
        "host_identity_verified",
        "host_picture_url",
        period_key("quarter", "year").alias("date"),
        parse_price("price").alias("price_float"),
    )


def clean_listings(bronze: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Bronze snapshots -> the 30 cleaned listing columns.

    Priced rows only; cleaned text; parsed values; bedrooms and bathrooms
    filled with the per-capacity lower median and truncated to int; prices
    outside the 1.5-IQR fences replaced by the median; amenities grouped by
    category.  Key (id, date).
    """
    parsed = _parsed_for_cleaning(priced_rows(bronze.select(*CLEANING_COLUMNS)))
    medians = group_medians(parsed)
    fences = price_fences(parsed)
    filled = parsed.join(medians, "accommodates", "left")
    replaced = replace_outliers(filled, fences, "price_float", "price_float_out")
    out = replaced.select(
        *[c for c in parsed.columns if c not in ("bedrooms", "bathrooms_raw", "price_float")],
        F.coalesce("bedrooms", "median_bedrooms").try_cast("int").alias("bedrooms"),
        F.coalesce("bathrooms_raw", "median_bathrooms").try_cast("int").alias("bathrooms"),
        F.col("price_float_out").alias("price_float"),
    )
    out = with_categorized_amenities(out, taxonomy)
    return out.select(*CLEAN_COLUMNS)


def imputation_medians(bronze: DataFrame) -> DataFrame:
    """Per-capacity lower medians over priced bronze rows."""
    parsed = priced_rows(bronze).select(
        "accommodates",
        F.col("bedrooms").cast("double").alias("bedrooms"),
        parse_bathrooms("bathrooms_text").alias("bathrooms_raw"),
    )
    return group_medians(parsed).select(
        F.col("accommodates").cast("long").alias("accommodates"),
        "median_bedrooms",
        "median_bathrooms",
    )


def outlier_fences(bronze: DataFrame) -> DataFrame:
    """Global price quartiles, median and fences over priced bronze rows."""
    parsed = priced_rows(bronze).select(parse_price("price").alias("price_float"))
    return price_fences(parsed)


def price_outlier_replacement(bronze: DataFrame) -> DataFrame:
    """Each priced row's price and the value it is replaced by."""
    parsed = priced_rows(bronze).select(
        "id", "quarter", F.col("year").cast("int").alias("year"),
        parse_price("price").alias("price_float"),
    )
    fences = price_fences(parsed)
    return replace_outliers(parsed, fences).select(
        "id", "quarter", "year", "price_float", "lower_fence", "upper_fence", "median",
        "price_float_out",
    )


def amenity_categories(bronze: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Categorised amenities of each priced bronze row, keyed by (id, date)."""
    rows = priced_rows(bronze).select(
        "id", period_key("quarter", "year").alias("date"), "amenities"
    )
    return with_categorized_amenities(rows, taxonomy).select(
        "id", "date", "categorized_amenities"
    )



# ------------------------------------------------------ SQL statements
# The same results written as DuckDB SQL over the input tables, used by the
# tests to check the DataFrame operators.

BRONZE_SQL = """
bronze AS (
  SELECT * FROM listing_snapshots
  WHERE NOT coalesce(id = 1176931079717865040 AND city = 'Madrid', false)
    AND id IS NOT NULL AND quarter IS NOT NULL AND year IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY id, quarter, year ORDER BY last_scraped, scrape_id) = 1
)"""

PARSE_LISTING_FIELDS_SQL = (
    "WITH"
    + BRONZE_SQL
    + """
SELECT id, quarter, CAST(year AS INTEGER) AS year,
  TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) AS price_float,
  TRY_CAST(NULLIF(regexp_extract(bathrooms_text, '[0-9]+', 0), '') AS DOUBLE) AS bathrooms_raw,
  CASE quarter WHEN 'Q1' THEN 'Early Spring' WHEN 'Q2' THEN 'Early Summer'
    WHEN 'Q3' THEN 'Early Autumn' WHEN 'Q4' THEN 'Early Winter' END AS season,
  concat_ws('_', quarter, CAST(year AS VARCHAR)) AS date,
  CAST(try_strptime(host_since, '%Y-%m-%d') AS DATE) AS host_since,
  coalesce(host_response_time, 'unknown') AS host_response_time,
  coalesce(host_is_superhost, 'unknown') AS host_is_superhost,
  CASE WHEN review_scores_rating IS NULL THEN 1 ELSE 0 END AS review_missing
FROM bronze WHERE price IS NOT NULL
"""
)

SNAPSHOT_FORMAT_ISSUES_SQL = (
    "WITH"
    + BRONZE_SQL
    + """,
flags AS (
  SELECT id, quarter, CAST(year AS INTEGER) AS year, list_sort(list_filter([
    CASE WHEN price IS NULL THEN 'price_missing' END,
    CASE WHEN price IS NOT NULL AND TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) IS NULL
      THEN 'price_unparsable' END,
    CASE WHEN bathrooms_text IS NOT NULL AND NOT regexp_matches(bathrooms_text, '[0-9]')
      THEN 'bathrooms_no_number' END,
    CASE WHEN host_since IS NOT NULL AND try_strptime(host_since, '%Y-%m-%d') IS NULL
      THEN 'host_since_invalid' END,
    CASE WHEN NOT coalesce(quarter IN ('Q1', 'Q2', 'Q3', 'Q4'), false) THEN 'quarter_unknown' END,
    CASE WHEN NOT coalesce(year BETWEEN 0 AND 99, false) THEN 'year_not_two_digits' END,
    CASE WHEN city IS NULL THEN 'city_missing' END], lambda x: x IS NOT NULL)) AS issues
  FROM bronze
)
SELECT * FROM flags WHERE len(issues) > 0
"""
)

SNAPSHOT_KEY_VIOLATIONS_SQL = """
WITH s AS (
  SELECT * FROM listing_snapshots
  WHERE NOT coalesce(id = 1176931079717865040 AND city = 'Madrid', false)
), k AS (
  SELECT id, quarter, year, count(*) AS n_rows FROM s GROUP BY ALL
  HAVING count(*) > 1 OR id IS NULL OR quarter IS NULL OR year IS NULL
), d AS (
  SELECT id, quarter, year, count(*) AS n_distinct
  FROM (SELECT DISTINCT * FROM s) GROUP BY ALL
)
SELECT k.id, k.quarter, CAST(k.year AS INTEGER) AS year, k.n_rows, d.n_distinct
FROM k JOIN d ON k.id IS NOT DISTINCT FROM d.id AND k.quarter IS NOT DISTINCT FROM d.quarter
  AND k.year IS NOT DISTINCT FROM d.year
"""

PRICE_OUTLIER_FENCES_SQL = (
    "WITH"
    + BRONZE_SQL
    + """,
p AS (
  SELECT list_sort(list(v)) AS vs, count(v) AS n FROM (
    SELECT TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) AS v
    FROM bronze WHERE price IS NOT NULL) WHERE v IS NOT NULL
), q AS (
  SELECT vs[CAST(ceil(0.25 * n) AS BIGINT)] AS q1, vs[CAST(ceil(0.5 * n) AS BIGINT)] AS median,
    vs[CAST(ceil(0.75 * n) AS BIGINT)] AS q3 FROM p
)
SELECT q1, median, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q
"""
)

# Characters deleted from listing text, as an RE2 class for DuckDB.
_SQL_TEXT_CLASS = "[^A-Za-z0-9_\\t\\n\\x0B\\f\\r ''.\\-\\p{L}]+"

CLEAN_LISTING_TEXT_SQL = (
    "WITH"
    + BRONZE_SQL
    + f"""
SELECT id, quarter, CAST(year AS INTEGER) AS year,
  regexp_replace(trim(name, ' '), '{_SQL_TEXT_CLASS}', '', 'g') AS name,
  regexp_replace(trim(description, ' '), '{_SQL_TEXT_CLASS}', '', 'g') AS description,
  lower(regexp_replace(neighbourhood_cleansed, '{_SQL_TEXT_CLASS}', '', 'g')) AS neighbourhood
FROM bronze WHERE price IS NOT NULL
"""
)

IMPUTE_GROUP_MEDIANS_SQL = (
    "WITH"
    + BRONZE_SQL
    + """,
p AS (
  SELECT accommodates, bedrooms,
    TRY_CAST(NULLIF(regexp_extract(bathrooms_text, '[0-9]+', 0), '') AS DOUBLE) AS bathrooms_raw
  FROM bronze WHERE price IS NOT NULL AND accommodates IS NOT NULL
), g AS (
  SELECT accommodates,
    list_sort(list(bedrooms) FILTER (WHERE bedrooms IS NOT NULL)) AS b,
    list_sort(list(bathrooms_raw) FILTER (WHERE bathrooms_raw IS NOT NULL)) AS r
  FROM p GROUP BY accommodates
)
SELECT CAST(accommodates AS BIGINT) AS accommodates,
  CAST(b[CAST(ceil(len(b) / 2) AS BIGINT)] AS DOUBLE) AS median_bedrooms,
  CAST(r[CAST(ceil(len(r) / 2) AS BIGINT)] AS DOUBLE) AS median_bathrooms
FROM g
"""
)

REPLACE_PRICE_OUTLIERS_SQL = (
    "WITH"
    + BRONZE_SQL
    + """,
p AS (
  SELECT id, quarter, CAST(year AS INTEGER) AS year,
    TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) AS price_float
  FROM bronze WHERE price IS NOT NULL
), s AS (
  SELECT list_sort(list(price_float) FILTER (WHERE price_float IS NOT NULL)) AS vs FROM p
), q AS (
  SELECT vs[CAST(ceil(0.25 * len(vs)) AS BIGINT)] AS q1, vs[CAST(ceil(0.5 * len(vs)) AS BIGINT)] AS median,
    vs[CAST(ceil(0.75 * len(vs)) AS BIGINT)] AS q3 FROM s
), f AS (
  SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence, median FROM q
)
SELECT id, quarter, year, price_float, lower_fence, upper_fence, median,
  CASE WHEN price_float < lower_fence OR price_float > upper_fence THEN median ELSE price_float END
    AS price_float_out
FROM p CROSS JOIN f
"""
)

CATEGORIZE_AMENITIES_SQL = (
    "WITH"
    + BRONZE_SQL
    + """,
rows AS (
  SELECT id, concat_ws('_', quarter, CAST(year AS VARCHAR)) AS date, amenities
  FROM bronze WHERE price IS NOT NULL
), items AS (
  SELECT id, date, generate_subscripts(parts, 1) AS pos, unnest(parts) AS raw
  FROM (SELECT id, date, string_split(regexp_replace(amenities, '\\\\u[0-9a-fA-F]{4}|\\\\/', '', 'g'), ',') AS parts
        FROM rows WHERE amenities IS NOT NULL)
), norm AS (
  SELECT id, date, pos, lower(regexp_replace(replace(replace(replace(replace(replace(replace(
      raw, '''', ''), '"', ''), '  ', ' '), '[', ''), ']', ''), '\\', ''),
      '^[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x{85}\\x{A0}]+|[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x{85}\\x{A0}]+$', '', 'g')) AS item
  FROM items
), rules AS (
  SELECT DISTINCT priority, category, lower(keyword) AS kw FROM amenity_taxonomy
), tagged AS (
  SELECT n.id, n.date, n.pos, n.item, arg_min(r.category, struct_pack(p := r.priority, c := r.category)) AS category
  FROM norm n JOIN rules r ON contains(n.item, r.kw)
  WHERE n.item <> ''
  GROUP BY n.id, n.date, n.pos, n.item
), grouped AS (
  SELECT id, date, category, list_sort(list(item)) AS items FROM tagged GROUP BY id, date, category
), maps AS (
  SELECT id, date, map_from_entries(list(struct_pack(k := category, v := items))) AS categorized_amenities
  FROM grouped GROUP BY id, date
)
SELECT r.id, r.date, m.categorized_amenities
FROM rows r LEFT JOIN maps m ON r.id = m.id AND r.date = m.date
"""
)

# The cleaned listings as a chain of DuckDB common table expressions
# (``bronze`` ... ``clean``), reused by the statements of later layers.
CLEAN_CTE = (
    BRONZE_SQL
    + f""",
parsed AS (
  SELECT id,
    regexp_replace(trim(name, ' '), '{_SQL_TEXT_CLASS}', '', 'g') AS name,
    regexp_replace(trim(description, ' '), '{_SQL_TEXT_CLASS}', '', 'g') AS description,
    listing_url, picture_url, latitude, longitude, property_type, room_type, accommodates,
    CAST(bedrooms AS DOUBLE) AS bedrooms_raw,
    TRY_CAST(NULLIF(regexp_extract(bathrooms_text, '[0-9]+', 0), '') AS DOUBLE) AS bathrooms_raw,
    minimum_nights, maximum_nights, city,
    lower(regexp_replace(neighbourhood_cleansed, '{_SQL_TEXT_CLASS}', '', 'g')) AS neighbourhood,
    CASE quarter WHEN 'Q1' THEN 'Early Spring' WHEN 'Q2' THEN 'Early Summer'
      WHEN 'Q3' THEN 'Early Autumn' WHEN 'Q4' THEN 'Early Winter' END AS season,
    CAST(CASE WHEN review_scores_rating IS NULL THEN 1 ELSE 0 END AS INTEGER) AS review_missing,
    review_scores_rating, amenities, host_id, host_name, host_about,
    CAST(try_strptime(host_since, '%Y-%m-%d') AS DATE) AS host_since,
    coalesce(host_response_time, 'unknown') AS host_response_time,
    coalesce(host_is_superhost, 'unknown') AS host_is_superhost,
    host_identity_verified, host_picture_url,
    concat_ws('_', quarter, CAST(year AS VARCHAR)) AS date,
    TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) AS price_raw
  FROM bronze WHERE price IS NOT NULL
), med AS (
  SELECT accommodates,
    list_sort(list(bedrooms_raw) FILTER (WHERE bedrooms_raw IS NOT NULL)) AS b,
    list_sort(list(bathrooms_raw) FILTER (WHERE bathrooms_raw IS NOT NULL)) AS r
  FROM parsed WHERE accommodates IS NOT NULL GROUP BY accommodates
), medv AS (
  SELECT accommodates, b[CAST(ceil(len(b) / 2) AS BIGINT)] AS mb, r[CAST(ceil(len(r) / 2) AS BIGINT)] AS mr FROM med
), fs AS (
  SELECT list_sort(list(price_raw) FILTER (WHERE price_raw IS NOT NULL)) AS vs FROM parsed
), fq AS (
  SELECT vs[CAST(ceil(0.25 * len(vs)) AS BIGINT)] AS q1, vs[CAST(ceil(0.5 * len(vs)) AS BIGINT)] AS fmed,
    vs[CAST(ceil(0.75 * len(vs)) AS BIGINT)] AS q3 FROM fs
), fences AS (
  SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi, fmed FROM fq
), a_items AS (
  SELECT id, date, generate_subscripts(parts, 1) AS pos, unnest(parts) AS raw
  FROM (SELECT id, date, string_split(regexp_replace(amenities, '\\\\u[0-9a-fA-F]{{4}}|\\\\/', '', 'g'), ',') AS parts
        FROM parsed WHERE amenities IS NOT NULL)
), a_norm AS (
  SELECT id, date, pos, lower(regexp_replace(replace(replace(replace(replace(replace(replace(
      raw, '''', ''), '"', ''), '  ', ' '), '[', ''), ']', ''), '\\', ''),
      '^[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x{{85}}\\x{{A0}}]+|[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x{{85}}\\x{{A0}}]+$', '', 'g')) AS item
  FROM a_items
), a_rules AS (
  SELECT DISTINCT priority, category, lower(keyword) AS kw FROM amenity_taxonomy
), a_tagged AS (
  SELECT n.id, n.date, n.pos, n.item,
    arg_min(r.category, struct_pack(p := r.priority, c := r.category)) AS category
  FROM a_norm n JOIN a_rules r ON contains(n.item, r.kw)
  WHERE n.item <> ''
  GROUP BY n.id, n.date, n.pos, n.item
), a_grouped AS (
  SELECT id, date, category, list_sort(list(item)) AS items FROM a_tagged GROUP BY id, date, category
), a_maps AS (
  SELECT id, date, map_from_entries(list(struct_pack(k := category, v := items))) AS categorized_amenities
  FROM a_grouped GROUP BY id, date
), clean AS (
  SELECT p.id, p.name, p.description, p.listing_url, p.picture_url, p.latitude, p.longitude,
    p.property_type, p.room_type, p.accommodates,
    CAST(trunc(coalesce(p.bedrooms_raw, m.mb)) AS INTEGER) AS bedrooms,
    CAST(trunc(coalesce(p.bathrooms_raw, m.mr)) AS INTEGER) AS bathrooms,
    p.minimum_nights, p.maximum_nights, p.city, p.neighbourhood, p.season, p.review_missing,
    p.review_scores_rating, a.categorized_amenities, p.host_id, p.host_name, p.host_about,
    p.host_since, p.host_response_time, p.host_is_superhost, p.host_identity_verified,
    p.host_picture_url, p.date,
    CASE WHEN p.price_raw < f.lo OR p.price_raw > f.hi THEN f.fmed ELSE p.price_raw END AS price_float
  FROM parsed p
  LEFT JOIN medv m ON p.accommodates = m.accommodates
  CROSS JOIN fences f
  LEFT JOIN a_maps a ON p.id = a.id AND p.date = a.date
)"""
)

CLEAN_LISTINGS_SQL = "WITH" + CLEAN_CTE + "\nSELECT * FROM clean\n"
