"""Key and reference checks, reported as tables.

Parquet tables carry no constraints, so primary and foreign keys are checked
with aggregates and anti-joins.  A correct build gives empty reports; the
build stops when one is not empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.sources.workdir import stored


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values carried by more than one row or having a null part.

    Nulls group as one value.  ``n_rows`` counts the rows carrying the key.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    any_null = None
    for k in keys:
        c = F.col(k).isNull()
        any_null = c if any_null is None else any_null | c
    return counts.where((F.col("n_rows") > 1) | any_null)


def orphan_values(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Non-null child values missing from the parent, with their row counts.

    The child is aggregated to distinct values first, so only one row per
    value meets the parent.
    """
    values = (
        child.where(F.col(child_col).isNotNull())
        .groupBy(F.col(child_col).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    keys = parent.select(F.col(parent_col).alias("parent_value")).distinct()
    return values.join(keys, values["value"] == keys["parent_value"], "left_anti")


def profile_deliveries(snapshots: DataFrame) -> DataFrame:
    """How each column of each city's quarterly delivery is filled, beside the quarter before.

    One row per city, quarter and column: rows, rows with a value, distinct
    values, and rows whose value that column didn't have in the city's previous
    delivery (null without one).  Lost columns show as fewer filled rows,
    recoded values as unseen ones.

    Every value becomes a 128-bit hash and is counted before it is shuffled,
    so neither long texts nor a value that all rows share weigh on a task.
    """
    delivery = ["city", "year", "quarter"]
    quarters = snapshots.select("year", "quarter").distinct()
    numbered = F.broadcast(quarters.withColumn("n_quarter", F.row_number().over(Window.orderBy("year", "quarter"))))  # one row per quarter

    def value(name: str) -> Column:
        column = F.col(f"`{name}`")
        return F.when(column.isNotNull(), F.struct(F.xxhash64(column), F.xxhash64(F.lit(1), column)))

    each = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), value(c).alias("value")) for c in snapshots.columns)))
    counted = snapshots.select(*delivery, each.alias("c")).groupBy(*delivery, "c.column_name", "c.value").agg(F.count(F.lit(1)).alias("n"))
    placed = stored(counted.join(numbered, ["year", "quarter"]), "value_counts")

    before = F.lag("n_quarter").over(Window.partitionBy("city", "column_name", "value").orderBy("n_quarter"))
    unseen = F.when(F.col("value").isNotNull() & ~F.coalesce(before == F.col("n_quarter") - 1, F.lit(False)), F.col("n")).otherwise(0)
    profile = placed.withColumn("unseen", unseen).groupBy(*delivery, "n_quarter", "column_name").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("n_filled"),
        F.count("value").alias("n_distinct"),
        F.sum("unseen").alias("unseen"),
    )
    last = F.lag("n_quarter").over(Window.partitionBy("city", "column_name").orderBy("n_quarter"))
    return profile.withColumn("n_unseen", F.when(last == F.col("n_quarter") - 1, F.col("unseen"))).select(
        "city", F.col("year").cast("int").alias("year"), "quarter", "column_name", "n_rows", "n_filled", "n_distinct", "n_unseen"
    )


# Foreign keys of the silver tables: (check name, child table, child column,
# parent table, parent column).
SILVER_FOREIGN_KEYS = (
    ("listings.city_id", "listings", "city_id", "city", "city_id"),
    ("listings.property_id", "listings", "property_id", "property_types", "property_id"),
    ("listings.room_type_id", "listings", "room_type_id", "room_types", "room_type_id"),
    ("listings.neighbourhood_id", "listings", "neighbourhood_id", "neighbourhoods", "neighbourhood_id"),
    ("listings.date_id", "listings", "date_id", "dates", "date_id"),
    ("host_activity.host_id", "host_activity", "host_id", "host_details", "host_id"),
    ("host_activity.date_id", "host_activity", "date_id", "dates", "date_id"),
    ("neighbourhoods.city_id", "neighbourhoods", "city_id", "city", "city_id"),
)

# Declared primary keys of the silver tables (calendar and host_activity
# declare none).
SILVER_PRIMARY_KEYS = {
    "city": ("city_id",),
    "property_types": ("property_id",),
    "room_types": ("room_type_id",),
    "dates": ("date_id",),
    "neighbourhoods": ("neighbourhood_id",),
    "host_details": ("host_id",),
    "listings": ("id", "date_id"),
}

GOLD_PRIMARY_KEYS = {
    "listings_aggregated": ("id",),
    "earnings_summary": ("id", "season"),
    "recommendations": ("id", "season"),
}


def foreign_key_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per checked foreign key and missing value: fk, value, n_rows."""
    parts = []
    for fk, child, ccol, parent, pcol in SILVER_FOREIGN_KEYS:
        parent_df = tables[parent].select(pcol)
        orphans = orphan_values(tables[child], ccol, parent_df, pcol)
        parts.append(
            orphans.select(
                F.lit(fk).alias("fk"),
                F.col("value").cast("long").alias("value"),
                F.col("n_rows").cast("long").alias("n_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mart_key_violations(marts: dict[str, DataFrame]) -> DataFrame:
    """Repeated or null keys of the given gold marts: table_name, id, season
    (null for the one-row-per-listing mart) and n_rows."""
    parts = []
    for name in marts:
        keys = GOLD_PRIMARY_KEYS[name]
        v = key_violations(marts[name], keys)
        season = F.col("season") if "season" in keys else F.lit(None).cast("string")
        parts.append(
            v.select(
                F.lit(name).alias("table_name"),
                F.col("id").cast("long").alias("id"),
                season.alias("season"),
                F.col("n_rows").cast("long").alias("n_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assert_no_rows(report: DataFrame, what: str) -> None:
    """Stop the build when a check report has rows."""
    bad = report.limit(5).collect()
    if bad:
        raise ValueError(f"{what} failed: {bad}")


def _silver_sql(select: str) -> str:
    from rentscope.operators.cleaning import CLEAN_CTE
    from rentscope.operators.star import SILVER_CTE

    return "WITH" + CLEAN_CTE + SILVER_CTE + "\n" + select


# DuckDB statement of the foreign-key report, used by the tests.
FACT_ORPHAN_KEYS_SQL = _silver_sql(
    "\nUNION ALL\n".join(
        f"""SELECT '{fk}' AS fk, CAST(c.{ccol} AS BIGINT) AS value, count(*) AS n_rows
FROM {child} c WHERE c.{ccol} IS NOT NULL AND c.{ccol} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)
GROUP BY c.{ccol}"""
        for fk, child, ccol, parent, pcol in SILVER_FOREIGN_KEYS
    )
)
