"""The layers over one folder of input tables, each stored once.

``Layers(spark, root)`` reads the input tables under ``root`` and exposes
bronze, cleaned listings, the silver tables and the gold marts as
DataFrames.  A layer is written when it is first asked for, with the batch
build's own writers and checks, into a new warehouse in the session's shared
checkpoint folder.  Queries read the stored tables, so they scan only the
columns and periods that they need, and a lost executor never sends them
back to the raw snapshots.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rentscope.operators import cleaning, star
from rentscope.plans import build
from rentscope.sources import new_run_dir, read_table
from rentscope.sources.tables import layer_path, write_table
from rentscope.sources.workdir import folder_state, full_path, stable_dir


_OPEN: dict[tuple, "Layers"] = {}


class Layers:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Layers":
        """The layers of ``root`` for this session, reused across queries.

        They are stored once per session and input state, so queries run one
        after another share them.
        """
        key = (spark.sparkContext.applicationId, full_path(spark, root), folder_state(spark, root))
        lay = _OPEN.get(key)
        if lay is None:
            lay = cls(spark, root)
            _OPEN[key] = lay
        return lay

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def warehouse(self) -> str:
        return new_run_dir(self.spark, "warehouse")

    # bronze and clean -------------------------------------------------
    @cached_property
    def snapshots(self) -> DataFrame:
        return self.table("listing_snapshots")

    @cached_property
    def bronze(self) -> DataFrame:
        return self.spark.read.parquet(build.ingest(self.snapshots, self.warehouse))

    @cached_property
    def taxonomy(self) -> DataFrame:
        return self.table("amenity_taxonomy")

    @cached_property
    def clean(self) -> DataFrame:
        path = layer_path(self.warehouse, *build.CLEAN_TABLE)
        write_table(cleaning.clean_listings(self.bronze, self.taxonomy), path)
        return self.spark.read.parquet(path)

    # silver ----------------------------------------------------------
    @cached_property
    def silver(self) -> star.Silver:
        return build.store_silver(
            self.clean, self.table("calendar_counts"), self.table("area_boundaries"), self.warehouse
        )

    def rejects(self, name: str) -> DataFrame:
        """Rows that the silver build set aside: ``unmatched_neighbourhood_rows`` or ``duplicate_area_names``."""
        self.silver
        return self.spark.read.parquet(layer_path(self.warehouse, "silver_rejects", name))

    @cached_property
    def neighbourhoods_full(self) -> DataFrame:
        """Neighbourhoods with ``is_multi`` and ``src_order`` kept."""
        dims = self.silver.city
        nbh, _ = star.build_neighbourhoods(self.table("area_boundaries"), dims)
        return nbh

    # gold ------------------------------------------------------------
    @cached_property
    def listings_aggregated(self) -> DataFrame:
        return build.store_mart("listings_aggregated", self.silver, self.warehouse)

    @cached_property
    def earnings_summary(self) -> DataFrame:
        return build.store_mart("earnings_summary", self.silver, self.warehouse)

    @cached_property
    def recommendations(self) -> DataFrame:
        return build.store_mart("recommendations", self.silver, self.warehouse)

    # models ----------------------------------------------------------
    def model_dir(self, name: str) -> str:
        """Folder of a saved model for these inputs, under the work root."""
        return stable_dir(
            self.spark, "models", full_path(self.spark, self.root), repr(folder_state(self.spark, self.root)), name
        )
