"""Joins and rankings where one key holds most rows: same rows as the plain way, spread over tasks."""

from random import Random

import pytest
from pyspark.sql import functions as F

from rentscope.operators.heavy_keys import heavy_key_join, heavy_keys

KEYS = [("city", "in_city"), ("guests", "sleeps")]


@pytest.fixture
def requests(spark):
    rows = [(n, "Madrid" if n % 4 else "Palma", 2, n % 5) for n in range(80)] + [(90, None, 2, 1), (91, "Nowhere", 2, 1)]
    return spark.createDataFrame(rows, "request long, city string, guests int, nights int").repartition(3)


@pytest.fixture
def stays(spark):
    """Nine of ten stays are in one city."""
    rows = [(n, "Madrid" if n % 10 else "Palma", 2 if n % 7 else 3, n % 4) for n in range(1000)] + [(2000, None, 2, 0)]
    return spark.createDataFrame(rows, "id long, in_city string, sleeps long, least int").repartition(3)


def plain(requests, stays, how):
    same = (F.col("city") == F.col("in_city")) & (F.col("guests") == F.col("sleeps")) & (F.col("nights") >= F.col("least"))
    return sorted(map(tuple, requests.join(stays, same, how).collect()), key=repr)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("rows_per_task", [20, 10**6])
def test_join_gives_the_same_pairs(requests, stays, how, rows_per_task):
    found = heavy_key_join(requests, stays, KEYS, ("request", "id"), F.col("nights") >= F.col("least"), how, rows_per_task)
    assert sorted(map(tuple, found.collect()), key=repr) == plain(requests, stays, how)


def test_no_task_gets_a_heavy_key_whole(spark, requests, stays):
    found = heavy_keys(requests, stays, KEYS, rows_per_task=50)
    assert {(r["_key0"], r["_left_parts"], r["_right_parts"]) for r in found.collect()} == {("Madrid", 2, 16), ("Palma", 1, 2)}
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        pairs = heavy_key_join(requests, stays, KEYS, ("request", "id"), rows_per_task=50).where("city = 'Madrid'")
        per_task = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(per_task) > 8 and max(per_task) < sum(per_task) / 4
