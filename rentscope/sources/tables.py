"""Reading input tables and writing layered tables as Parquet.

Input tables live as ``<root>/<name>.parquet``.  Written layers live as
``<warehouse>/<layer>/<name>`` folders.  Writes refuse to replace an existing
table unless asked, which is how a rerun of a build fails instead of silently
appending.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "listing_snapshots",
    "calendar_counts",
    "area_boundaries",
    "amenity_taxonomy",
    "city_centres",
    "search_requests",
    "map_requests",
    "earnings_requests",
)


def table_path(root: str, name: str) -> str:
    """Path of input table ``name`` under ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(
    spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read input table ``name`` conformed to its declared schema; selecting
    ``columns`` prunes the scan."""
    from rentscope.sources.schemas import INPUT_SCHEMAS, conform_schema

    df = spark.read.parquet(table_path(root, name))
    if name in INPUT_SCHEMAS:
        df = conform_schema(df, INPUT_SCHEMAS[name])
    return df.select(*columns) if columns else df


def read_boundaries_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read neighbourhood boundaries delivered as CSV: a header, an unnamed
    first column holding the file's row index (kept as ``src_order``), and
    quoted WKT geometry."""
    from rentscope.sources.schemas import AREA_BOUNDARIES, conform_schema

    raw = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .schema("src_order bigint, neighbourhood string, neighbourhood_group string, geometry string, city string")
        .csv(path)
    )
    return conform_schema(raw, AREA_BOUNDARIES)


def layer_path(warehouse: str, layer: str, name: str) -> str:
    return os.path.join(warehouse, layer, name)


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] | None = None,
    cluster_by: Sequence[str] | None = None,
    sort_by: Sequence[str] | None = None,
) -> None:
    """Write ``df`` as Parquet at ``path``.

    ``mode`` is ``errorifexists`` (a second build fails), ``overwrite`` (for
    tables replaced on every run) or ``append``.  ``cluster_by`` hash
    partitions the rows so each file holds whole keys, ``sort_by`` orders
    rows inside each file, and ``partition_by`` writes one folder per value,
    which lets later reads prune whole periods.
    """
    out = df
    if cluster_by:
        out = out.repartition(*cluster_by)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], sort_by: Sequence[str], buckets: int, mode: str = "errorifexists", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` at ``path`` in ``buckets`` by the hash of ``keys`` and return the stored table.

    Two tables with as many buckets join on the same keys without a shuffle.
    The session knows the buckets from its catalog; a plain read of ``path``
    finds the same rows.
    """
    spark = df.sparkSession
    name = f"bucketed_{uuid.uuid4().hex}"
    out = df.repartition(buckets, *keys).write.format("parquet").bucketBy(buckets, *keys).sortBy(*sort_by)
    if partition_by:
        out = out.partitionBy(*partition_by)
    out.mode(mode).option("path", path).saveAsTable(name)
    return spark.table(name).select(*df.columns)


def read_written(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def materialize_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` only when nothing is stored there, then read it.

    Later calls reuse the stored copy and never refresh it.
    """
    df.write.mode("ignore").parquet(path)
    return df.sparkSession.read.parquet(path)
