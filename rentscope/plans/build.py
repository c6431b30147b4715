"""The batch build: snapshot files -> bronze -> silver -> gold.

Each layer is written as Parquet under a warehouse folder and the next layer
reads only the stored output, so a lost executor never sends the build back
to the raw files, and every layer can be inspected on its own.  Writes
refuse to replace an existing table (a rerun fails instead of silently
appending); only the two host tables are replaced on every run.  Key and
reference checks run on the stored tables and stop the build on a
violation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators import cleaning, marts, quality, star
from rentscope.operators.star import Silver
from rentscope.sources import read_table
from rentscope.sources.workdir import new_run_dir, path_exists, stored
from rentscope.sources.tables import layer_path, materialize_once, write_bucketed, write_table

#: Rows in a bucket of a silver table, periods together.
BUCKET_ROWS = 50_000

REPLACED_TABLES = ("host_details", "host_activity")
SILVER_TABLES = (
    "calendar",
    "city",
    "property_types",
    "room_types",
    "dates",
    "neighbourhoods",
    "host_details",
    "host_activity",
    "listings",
)
GOLD_TABLES = ("listings_aggregated", "earnings_summary", "recommendations")
CLEAN_TABLE = ("silver_staging", "clean_listings")
REJECT_TABLES = (("silver_rejects", "unmatched_neighbourhood_rows"), ("silver_rejects", "duplicate_area_names"))


# ------------------------------------------------------------------ bronze


def append_bronze(batch: DataFrame, path: str) -> None:
    """Append snapshot rows to the bronze table at ``path``.

    The batch itself must have unique, non-null keys, and none of its keys
    may already be stored; either case stops the load before anything is
    written.  Only key columns are compared.
    """
    quality.assert_no_rows(quality.key_violations(batch, cleaning.SNAPSHOT_KEY), "bronze key check")
    spark = batch.sparkSession
    if path_exists(spark, path):
        known = spark.read.parquet(path).select(*cleaning.SNAPSHOT_KEY)
        clash = batch.select(*cleaning.SNAPSHOT_KEY).join(known, list(cleaning.SNAPSHOT_KEY), "left_semi")
        quality.assert_no_rows(clash, "bronze keys already stored")
    batch.write.mode("append").parquet(path)


def ingest(snapshots: DataFrame, warehouse: str) -> str:
    """Load snapshot rows into bronze ``listings_raw``; fails if the table
    already exists."""
    path = layer_path(warehouse, "bronze", "listings_raw")
    if path_exists(snapshots.sparkSession, path):
        raise FileExistsError(f"bronze table exists: {path}")
    append_bronze(cleaning.ingest_snapshots(snapshots), path)
    return path


def export_bronze_once(spark: SparkSession, bronze_path: str, warehouse: str) -> DataFrame:
    """A Parquet export of bronze, written only when missing and never
    refreshed."""
    return materialize_once(
        spark.read.parquet(bronze_path), layer_path(warehouse, "export", "bronze_listings_raw")
    )


# ------------------------------------------------------------------ silver


def write_silver_table(name: str, df: DataFrame, warehouse: str, buckets: int, replace: bool = False) -> DataFrame:
    """Write one silver table and return the stored one; with ``replace`` over a stored one.

    The fact is written one folder per period and sorted by host and listing
    inside each file, host activity by host, period and listing.  Both are
    bucketed by host and listing: so they join without a shuffle, and even a
    host with many listings is spread over all buckets.
    """
    path = layer_path(warehouse, "silver", name)
    mode = "overwrite" if replace or name in REPLACED_TABLES else "errorifexists"
    if name == "listings":
        return write_bucketed(df, path, ["host_id", "id"], ["host_id", "id"], buckets, mode, partition_by=["date_id"])
    if name == "host_activity":
        return write_bucketed(df, path, ["host_id", "listing_id"], ["host_id", "date_id", "listing_id"], buckets, mode)
    write_table(df, path, mode)
    return df.sparkSession.read.parquet(path)


def bucket_count(rows: DataFrame) -> int:
    """Buckets for tables with about as many rows as ``rows``."""
    return 1 + rows.count() // BUCKET_ROWS


def write_silver(silver: Silver, warehouse: str, replace: bool = False) -> Silver:
    """Write the nine silver tables and return the stored ones."""
    buckets = bucket_count(silver.listings)
    return Silver(**{name: write_silver_table(name, df, warehouse, buckets, replace) for name, df in silver.tables().items()})


def read_silver(spark: SparkSession, paths: dict[str, str]) -> Silver:
    tables = {name: spark.read.parquet(path) for name, path in paths.items()}
    listings = tables["listings"].select(*star.FACT_COLUMNS)
    tables["listings"] = listings
    return Silver(**tables)


def silver_report(silver: Silver) -> DataFrame:
    """Per silver table: stored rows, rows with a null or repeated declared
    key, and rows whose foreign keys miss their parent."""
    tables = silver.tables()
    orphans = quality.foreign_key_orphans(tables)
    parts = []
    for name in SILVER_TABLES:
        df = tables[name]
        n = df.agg(F.count(F.lit(1)).alias("n_rows"))
        keys = quality.SILVER_PRIMARY_KEYS.get(name)
        if keys:
            kv = quality.key_violations(df, keys).agg(
                F.coalesce(F.sum("n_rows"), F.lit(0)).alias("key_violations")
            )
        else:
            kv = n.select(F.lit(0).cast("long").alias("key_violations"))
        orph = orphans.where(F.col("fk").startswith(name + ".")).agg(
            F.coalesce(F.sum("n_rows"), F.lit(0)).alias("orphan_rows")
        )
        parts.append(
            n.crossJoin(kv).crossJoin(orph).select(
                F.lit(name).alias("table_name"),
                F.col("n_rows").cast("long"),
                F.col("key_violations").cast("long"),
                F.col("orphan_rows").cast("long"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_silver(clean: DataFrame, calendar_counts: DataFrame, boundaries: DataFrame, warehouse: str) -> Silver:
    """Write the silver tables from stored cleaned listings and return the stored tables.

    Rows the fact rejects and boundary rows dropped for a repeated name are
    kept beside them for inspection.
    """
    buckets = bucket_count(clean)
    silver, dropped_areas = star.build_silver_tables(
        clean, calendar_counts, boundaries, lambda name, df: write_silver_table(name, df, warehouse, buckets)
    )
    rejects = star.unmatched_neighbourhood_rows(
        clean, {n: silver.tables()[n] for n in ("city", "property_types", "room_types")}, silver.neighbourhoods
    )
    write_table(rejects, layer_path(warehouse, *REJECT_TABLES[0]))
    write_table(dropped_areas, layer_path(warehouse, *REJECT_TABLES[1]))
    return silver


def build_silver(
    clean: DataFrame, calendar_counts: DataFrame, boundaries: DataFrame, warehouse: str
) -> tuple[Silver, DataFrame]:
    """The stored silver tables and their report."""
    silver = store_silver(clean, calendar_counts, boundaries, warehouse)
    return silver, silver_report(silver)


# -------------------------------------------------------------------- gold


MART_BUILDERS = {
    "listings_aggregated": marts.listings_aggregated,
    "earnings_summary": marts.earnings_summary,
    "recommendations": marts.recommendations,
}


def store_mart(name: str, silver: Silver, warehouse: str) -> DataFrame:
    """Write one mart from stored silver tables and return the stored one.

    Fails if the mart exists, or if a key of the written rows repeats or is null.
    """
    path = layer_path(warehouse, "gold", name)
    write_table(MART_BUILDERS[name](silver), path, "errorifexists")
    written = silver.listings.sparkSession.read.parquet(path)
    quality.assert_no_rows(quality.mart_key_violations({name: written}), f"{name} key check")
    return written


# ------------------------------------------------------------------- build


def build_layers(
    bronze: DataFrame, taxonomy: DataFrame, calendar_counts: DataFrame, boundaries: DataFrame, warehouse: str
) -> None:
    """Write cleaned listings, silver and gold of ``bronze`` into ``warehouse``,
    stopping on a key or reference violation."""
    spark = bronze.sparkSession
    clean_path = layer_path(warehouse, *CLEAN_TABLE)
    write_table(cleaning.clean_listings(bronze, taxonomy), clean_path)
    silver, report = build_silver(spark.read.parquet(clean_path), calendar_counts, boundaries, warehouse)
    quality.assert_no_rows(
        report.where((F.col("key_violations") > 0) | (F.col("orphan_rows") > 0)), "silver checks"
    )
    for name in GOLD_TABLES:
        store_mart(name, silver, warehouse)


def table_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """``(layer, table_name, n_rows)`` of the stored bronze, silver and gold tables."""
    parts = [
        spark.read.parquet(layer_path(warehouse, layer, name)).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.col("n_rows").cast("long")
        )
        for layer, names in (("bronze", ("listings_raw",)), ("silver", SILVER_TABLES), ("gold", GOLD_TABLES))
        for name in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_warehouse(
    snapshots: DataFrame, taxonomy: DataFrame, calendar_counts: DataFrame, boundaries: DataFrame, warehouse: str
) -> DataFrame:
    """Run bronze, clean, silver and gold into ``warehouse`` and report each
    written table: layer, table_name, n_rows."""
    spark = snapshots.sparkSession
    bronze = export_bronze_once(spark, ingest(snapshots, warehouse), warehouse)
    build_layers(bronze, taxonomy, calendar_counts, boundaries, warehouse)
    return table_counts(spark, warehouse)


def batch_build(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """The whole build from the input tables of ``root`` into ``warehouse``."""
    names = ("listing_snapshots", "amenity_taxonomy", "calendar_counts", "area_boundaries")
    return build_warehouse(*(read_table(spark, root, name) for name in names), warehouse)


def add_quarter(
    snapshots: DataFrame, taxonomy: DataFrame, calendar_counts: DataFrame, boundaries: DataFrame, warehouse: str
) -> DataFrame:
    """Take newly scraped ``snapshots`` into a warehouse that is already built.

    Fails, changing no table, if one of their quarters is already stored or a
    key or reference check finds a violation.  Reports every table with its
    rows before and after.

    Medians, price fences and the ids of dimensions depend on all rows, so
    silver and gold are rebuilt from all of bronze.  That happens in a new
    folder; the stored tables are replaced once all checks have passed.  The
    new rows enter bronze last, so a load that was interrupted can be repeated.
    """
    spark = snapshots.sparkSession
    bronze_path = layer_path(warehouse, "bronze", "listings_raw")
    before = stored(table_counts(spark, warehouse).withColumnRenamed("n_rows", "n_rows_before"), "rows_before")
    old = spark.read.parquet(bronze_path)
    new = stored(cleaning.ingest_snapshots(snapshots), "new_quarter")
    quarters = new.select("year", "quarter").distinct()
    quality.assert_no_rows(quarters.join(old, ["year", "quarter"], "left_semi"), "quarters already stored")

    built = new_run_dir(spark, "next_warehouse")
    build_layers(old.unionByName(new), taxonomy, calendar_counts, boundaries, built)
    write_silver(read_silver(spark, {name: layer_path(built, "silver", name) for name in SILVER_TABLES}), warehouse, replace=True)
    for layer, name in (CLEAN_TABLE, *REJECT_TABLES, *(("gold", name) for name in GOLD_TABLES)):
        write_table(spark.read.parquet(layer_path(built, layer, name)), layer_path(warehouse, layer, name), "overwrite")
    append_bronze(new, bronze_path)

    after = table_counts(spark, warehouse).withColumnRenamed("n_rows", "n_rows_after")
    return before.join(after, ["layer", "table_name"])


# DuckDB statements of the build reports, used by the tests.
def _report_sql() -> tuple[str, str]:
    from rentscope.operators.cleaning import CLEAN_CTE
    from rentscope.operators.marts import MARTS_CTE
    from rentscope.operators.star import SILVER_CTE

    head = "WITH" + CLEAN_CTE + SILVER_CTE + MARTS_CTE + "\n"
    silver = "\nUNION ALL\n".join(
        f"SELECT 'silver' AS layer, '{name}' AS table_name, count(*) AS n_rows FROM {name}"
        for name in SILVER_TABLES
    )
    gold = "\nUNION ALL\n".join(
        f"SELECT 'gold', '{name}', count(*) FROM {name}" for name in GOLD_TABLES
    )
    batch = (
        head
        + "SELECT 'bronze' AS layer, 'listings_raw' AS table_name, count(*) AS n_rows FROM bronze\nUNION ALL\n"
        + silver
        + "\nUNION ALL\n"
        + gold
    )
    silver_only = (
        head
        + "SELECT table_name, n_rows, CAST(0 AS BIGINT) AS key_violations, CAST(0 AS BIGINT) AS orphan_rows FROM ("
        + silver
        + ")"
    )
    return batch, silver_only


BATCH_BUILD_SQL, BUILD_SILVER_SQL = _report_sql()
