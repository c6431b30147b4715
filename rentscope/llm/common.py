"""Steps that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.sources.workdir import new_run_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return a reader of it.

    Later steps then start from the files instead of repeating the work, and
    a lost executor costs no more than its own tasks.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def texts_of(docs: DataFrame, *more: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text`` (null: empty) and further columns, nothing else."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *more
    )


def id_remainder(id_col: str, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: a fixed split into folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % divisor


def raw(column: pa.Array) -> list[bytes]:
    """A string column as UTF-8 bytes, without decoding."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def text_hash(text_col: str = "text") -> Column:
    """With the id, this tells rows apart whose ids repeat."""
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def matching_rows(docs: DataFrame, keys: DataFrame, how: str = "left_semi", once: bool = False) -> DataFrame:
    """Rows of ``docs`` whose id and text are among ``keys(doc_id, text_hash)``.

    With ``how="left_anti"`` all others.  Null ids match each other.  With
    ``once``, of rows with the same id and text one stays.
    """
    no_id = F.lit(-(2**63))
    marked = docs.withColumns({"_row_id": F.coalesce(F.col("doc_id").cast("long"), no_id), "_row_text": text_hash()})
    wanted = keys.select(F.coalesce("doc_id", no_id).alias("_row_id"), F.col("text_hash").alias("_row_text"))
    found = marked.join(wanted, ["_row_id", "_row_text"], how)
    if once:
        found = found.dropDuplicates(["_row_id", "_row_text"])
    return found.select(*docs.columns)


def chunks(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most_bytes`` at most (one row at least)."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * most_bytes / max(batch.nbytes, 1)))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
