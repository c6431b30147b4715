"""The corpus operators applied to the tables of an input folder.

Each function takes the session and the folder and returns a DataFrame over
all rows of the tables it names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm import (
    decontamination,
    filter_audit,
    language_id,
    packing,
    secret_scan,
    simhash,
    site_quality,
    suffix_tree,
    url_filter,
    vector_dedup,
    vector_search,
    whitening,
)
from rentscope.llm.common import id_remainder, table

#: Editors' decisions on parts of the web; the longest fitting rule holds.
URL_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probabilities of each document under models of four fifths of them."""
    docs = table(spark, sf_dir, "documents").withColumn("held_out", id_remainder("doc_id", 5) == 1)
    return suffix_tree.score(docs, "held_out")


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens: where each piece of each document goes."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.pieces(table(spark, sf_dir, "documents"), tokenizer))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(table(spark, sf_dir, "documents"), shingle_words=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def judge_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL, by rule or else by the classifier."""
    return url_filter.judge(table(spark, sf_dir, "pages"), URL_RULES)


def find_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind, all spans with their novelty, and a digest of the pattern spans."""
    found = secret_scan.scan(table(spark, sf_dir, "documents"))
    patterns = secret_scan.KINDS[:3]
    return found.select(
        "doc_id",
        *(secret_scan.count("spans", k).alias(f"n_{k}") for k in patterns),
        F.sha2(secret_scan.digest("spans", patterns), 256).alias("base_sha256"),
        secret_scan.digest("spans").alias("spans"),
        F.col("spans.novelty").alias("novelty"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that documents contain, whole or reworded."""
    found = decontamination.find(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    return found.drop("text_hash")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every fiftieth vector, the five others with the highest inner products."""
    vectors = table(spark, sf_dir, "embeddings")
    return vector_search.top_matches(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Posterior odds that each document is junk or toxic, and whether to reject it."""
    return site_quality.judge(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")).drop("text_hash")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents."""
    docs = table(spark, sf_dir, "documents")
    held_out = F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs, model, held_out.alias("held_out"))


def whiten_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The eight leading components of every embedding, each with variance one.

    A ``deviation`` too large for a long is null.
    """
    white = whitening.whiten(table(spark, sf_dir, "embeddings"), components=8)
    return white.withColumn("deviation", F.expr("try_cast(deviation as bigint)"))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each embedding's number of near-duplicates, and the smallest id that they lead to."""
    return vector_dedup.near_duplicates(table(spark, sf_dir, "embeddings"), cosine=0.95)


def audit_filters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five document filters remove per language, in every order of applying them."""
    return filter_audit.audit(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
