"""From raw documents to packed training sequences.

Each stage takes all rows that the one before it kept.  Stages return the
columns of ``documents``, the last one the pieces of the sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rentscope.llm import decontamination, packing, secret_scan, simhash, site_quality
from rentscope.llm.common import matching_rows, stored, table


def reject_faulty(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier finds junk or toxic."""
    judged = site_quality.judge(docs, table(spark, sf_dir, "labels"))
    return matching_rows(docs, judged.where("rejected"), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    found = simhash.near_duplicates(docs, shingle_words=3, radius=2)
    return matching_rows(docs, simhash.representatives(found), once=True)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold items of the benchmark."""
    found = decontamination.find(docs, table(spark, sf_dir, "benchmark"))
    return matching_rows(docs, found, "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return secret_scan.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.pieces(docs, tokenizer))


STAGES = [
    ("quality classifier", reject_faulty),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder, each on the stored rows of the last."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
