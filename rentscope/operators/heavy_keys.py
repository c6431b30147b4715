"""Joins on keys of which a few hold most of the rows.

A shuffle join sends all rows of a key to one task.  Here the rows of both
sides are counted per key first.  Keys with more rows than one task should
get are cut into a grid: each row of one side goes to one row of the grid's
cells, each row of the other to one column, so every pair still meets exactly
once, in one of many tasks.  Rows of other keys are joined as ever.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.sources.workdir import stored

#: Rows of a key that one task may get from either side.
ROWS_PER_TASK = 250_000


def _counts(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    return df.groupBy(*(F.col(k).alias(f"_key{n}") for n, k in enumerate(keys))).agg(F.count(F.lit(1)).alias(name))


def heavy_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[tuple[str, str]], rows_per_task: int, split_right: bool = True
) -> DataFrame:
    """Keys that are too large for one task, and into how many parts each side is cut.

    There are at most as many as ``rows_per_task`` fits into all rows.
    """
    names = [f"_key{n}" for n in range(len(keys))]
    counts = _counts(left, [k for k, _ in keys], "_n_left").join(_counts(right, [k for _, k in keys], "_n_right"), names)
    parts = [F.ceil(F.col(n) / rows_per_task).alias(p) for n, p in (("_n_left", "_left_parts"), ("_n_right", "_right_parts"))]
    if not split_right:
        parts[1] = F.lit(1).cast("long").alias("_right_parts")
    return counts.select(*names, *parts).where("_left_parts > 1 or _right_parts > 1")


def heavy_key_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[tuple[str, str]],
    spread: tuple[str, str],
    condition: Column | None = None,
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join ``left`` and ``right`` where each pair of ``keys`` is equal and ``condition`` holds.

    ``spread`` names a column of each side whose values tell the rows of a key
    apart.  ``how`` is ``inner`` or ``left``; a left join never cuts the right
    side, of which a key should have few rows then.  Column names of the two
    sides must differ.  Null keys match nothing.  ``counted`` may be a cheaper
    table with the keys of ``left``, to find the heavy ones in.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unknown kind of join: {how}")
    columns = [*left.columns, *right.columns]
    heavy = stored(heavy_keys(left if counted is None else counted, right, keys, rows_per_task, split_right=how == "inner"), "heavy_keys")
    same = [F.col(a) == F.col(b) for a, b in keys]
    if not heavy.isEmpty():

        def cut(side: DataFrame, names: list[str], by: str, own: str, other: str) -> DataFrame:
            on = [F.col(name) == F.col(f"_key{n}") for n, name in enumerate(names)]
            known = side.join(F.broadcast(heavy), on, "left")  # bounded, see heavy_keys
            cell = F.pmod(F.xxhash64(by), F.coalesce(f"_{own}_parts", F.lit(1)))
            copies = F.sequence(F.lit(0).cast("long"), F.coalesce(f"_{other}_parts", F.lit(1)) - 1)
            return known.select(*side.columns, cell.alias(f"_{own}_of_{own}"), F.explode(copies).alias(f"_{other}_of_{own}"))

        left = cut(left, [k for k, _ in keys], spread[0], "left", "right")
        right = cut(right, [k for _, k in keys], spread[1], "right", "left")
        same += [F.col("_left_of_left") == F.col("_left_of_right"), F.col("_right_of_left") == F.col("_right_of_right")]
    if condition is not None:
        same.append(condition)
    return left.join(right, same, how).select(*columns)
