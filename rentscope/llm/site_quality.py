"""A quality classifier that weighs a document's words against its site's record."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.common import raw, stored, text_hash, texts_of

#: What each kind of rejection is learned from: the column of ``labels`` and its value.
FAULTS = {"junk": ("quality", 0), "toxic": ("toxic", 1)}
_NOT_MARKS = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum())
_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Documents whose posterior log-odds of a fault exceed this are rejected.
EVEN_ODDS = 0.0


def _share(n: int, total: int) -> int:
    """A share as a power of two: 0 for a half or more, 1 for a quarter, and so on."""
    return int(math.log2(total / n)) if n else -1


def features(text: bytes) -> set[bytes]:
    """The distinct words of a text, its length, and how often marks, capitals,
    repeated lines and words said twice in a row occur in it.

    Features of the second kind begin with a space, which no word can hold.
    """
    words = text.split()
    if not words:
        return {b" empty"}
    found = set(text.lower().translate(_WORDS).split())
    marks = Counter(text.translate(None, _NOT_MARKS).split())
    found.update(b" marks %s %d" % (mark, _share(n, len(words))) for mark, n in marks.items())
    found.add(b" capitals %d" % _share(sum(map(bytes.isupper, words)), len(words)))
    found.add(b" echoes %d" % _share(sum(map(eq, words, words[1:])), len(words)))
    found.add(b" words %d" % len(words).bit_length())
    lines = text.split(b"\n")
    found.add(b" repeats %d" % _share(len(lines) - len(set(lines)), len(lines)))
    return found


@dataclass(frozen=True)
class Classifier:
    """For each kind of fault, the weight of each feature and of every text (``b""``).

    The sum of a text's weights is its log-likelihood ratio: how much more
    its content speaks for the fault than against it.
    """

    weights: dict[str, dict[bytes, float]]

    def weigh(self, found: set[bytes]) -> list[float]:
        return [math.fsum(table[k] for k in table.keys() & found) + table.get(b"", 0.0) for table in self.weights.values()]


def train(
    docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, penalty: float = 1e-4, least_z: float = 6.0
) -> Classifier:
    """Logistic regressions on the features of labelled documents.

    They are fitted on at most ``most_rows`` labelled documents, the first by
    a hash of their id; everything else in this module covers all documents.
    A feature must occur in five of them or more, and its shares among faulty
    and other ones must differ by ``least_z`` standard errors.  The absolute
    penalty leaves few of these a weight, and copies of a text count once, so
    that a much-copied faulty text doesn't taint its other words.  Of
    several labels for one id the worst holds; rows with a null label or id
    are left out.  Without both kinds of a label, its fault has no weights.
    """
    known = (
        labels.where("doc_id is not null and quality is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_rows)
    )
    marks = [F.expr(f"cast({column} = {value} as double)").alias(fault) for fault, (column, value) in FAULTS.items()]
    chosen = texts_of(docs).join(F.broadcast(known), "doc_id").select("text", *marks).dropDuplicates(["text"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[str(f, "utf-8", "replace") for f in features(t)] for t in raw(batch.column(0))]
            yield batch.set_column(0, "features", pa.array(found, pa.list_(pa.string())))

    schema = "features array<string>, " + ", ".join(f"{fault} double" for fault in FAULTS)
    rows = chosen.mapInArrow(cut, schema).persist(StorageLevel.MEMORY_AND_DISK)
    counts = rows.agg(F.count("*").alias("n"), *(F.sum(f).alias(f) for f in FAULTS)).first()
    weights: dict[str, dict[bytes, float]] = {fault: {} for fault in FAULTS}
    usable = [f for f in FAULTS if 0 < (counts[f] or 0) < counts["n"]]
    seen = rows.select(F.explode("features").alias("feature"), *FAULTS).groupBy("feature")
    seen = seen.agg(F.count("*").alias("n"), *(F.sum(f).alias(f) for f in FAULTS)).where("n >= 5")
    for fault in usable:
        bad, good = counts[fault], counts["n"] - counts[fault]
        share, whole = F.col(fault) / bad - (F.col("n") - F.col(fault)) / good, F.col("n") / (bad + good)
        apart = share * share >= least_z**2 * whole * (1 - whole) * (1 / bad + 1 / good)
        telling = sorted(r["feature"] for r in seen.where(apart).select("feature").toLocalIterator())
        if not telling:
            continue
        chosen = CountVectorizerModel.from_vocabulary(telling, inputCol="features", outputCol="vector")
        # A few partitions: the rows are bounded, and each step of the fit is one short job.
        vectors = chosen.setBinary(True).transform(rows).select("vector", fault).coalesce(4).persist(StorageLevel.MEMORY_AND_DISK)
        fitted = LogisticRegression(
            featuresCol="vector", labelCol=fault, regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=60
        ).fit(vectors)
        vectors.unpersist()
        values = fitted.coefficients.toArray()
        weights[fault] = {telling[i].encode(): float(values[i]) for i in values.nonzero()[0]}
        # Without the odds of the labelled rows, what remains is the evidence.
        weights[fault][b""] = fitted.intercept - math.log(bad / good)
    rows.unpersist()
    return Classifier(weights)


def evidence(docs: DataFrame, classifier: Classifier, host_col: str, path_col: str) -> DataFrame:
    """``(doc_id, text_hash, host, path)`` and a log-likelihood ratio for each fault."""
    shared = docs.sparkSession.sparkContext.broadcast(classifier)  # bounded by the rows that train() may read
    frame = texts_of(docs, F.col(host_col).cast("string").alias("host"), F.col(path_col).cast("string").alias("path"))
    frame = frame.select("doc_id", "text", text_hash().alias("text_hash"), "host", "path")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.weigh(features(t)) for t in raw(batch.column(1))]
            kept = [batch.column(i) for i in (0, 2, 3, 4)]
            new = [pa.array([f[i] for f in found], pa.float64()) for i in range(len(FAULTS))]
            yield pa.RecordBatch.from_arrays(kept + new, ["doc_id", "text_hash", "host", "path", *FAULTS])

    faults = ", ".join(f"{fault} double" for fault in FAULTS)
    return frame.mapInArrow(work, f"doc_id long, text_hash long, host string, path string, {faults}")


def prior_strength(faulty: Column, n: Column, parent_faulty: Column, parent_n: Column) -> Column:
    """An aggregate over groups: how many documents the share of a parent weighs as a prior for its groups.

    The moments of a beta-binomial: the more the shares of groups differ
    beyond what chance gives groups of their sizes, the less their parent's
    share says about them.  Groups that differ by chance alone give a
    strength so high that they keep the parent's share.
    """
    mean = parent_faulty / parent_n
    chance = mean * (1 - mean)
    part = n / parent_n
    spread = F.sum(n * F.pow(faulty / n - mean, 2)) - F.sum(chance * (1 - part))
    most = F.sum(chance * (n - 1) * (1 - part))
    alike = F.greatest(F.least(F.try_divide(spread, most), F.lit(0.5)), F.lit(1e-6))
    return 1 / F.coalesce(alike, F.lit(1e-6)) - 1


def judge(
    docs: DataFrame, labels: DataFrame, host_col: str = "source", path_col: str = "lang", most_rows: int = 20_000
) -> DataFrame:
    """``(doc_id, text_hash, host, path, site_rate, junk, toxic, rejected)``, one row per document row.

    ``junk`` and ``toxic`` are posterior log-odds.  Three levels of beta
    priors carry a site's record: the share of faulty documents of a path of
    a host is shrunk towards its host's, which is shrunk towards the share of
    the whole corpus.  ``prior_strength`` tells how far: a site with few
    documents keeps the global prior, and so does every site if sites hardly
    differ.  The shares are sums of the classifier's probabilities over all
    other documents, unlabelled ones too; a document's own words count once,
    as evidence.  Null hosts and paths form sites of their own.  An empty
    text is judged like any other.  Without usable labels nothing is rejected.
    """
    classifier = train(docs, labels, most_rows)
    found = stored(evidence(docs, classifier, host_col, path_col), "evidence")
    faults = list(FAULTS)
    # A fault is rare: without evidence, odds of 1 to 10.
    chance = {f: 1 / (1 + F.exp(F.lit(math.log(10.0)) - F.greatest(F.least(F.col(f), F.lit(50.0)), F.lit(-50.0)))) for f in faults}
    paths = found.groupBy("host", "path").agg(F.count("*").alias("n"), *(F.sum(chance[f]).alias(f"path_{f}") for f in faults))
    paths = stored(paths, "sites")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), *(F.sum(f"path_{f}").alias(f"host_{f}") for f in faults))
    whole = hosts.agg(F.sum("host_n").alias("n"), *(F.sum(f"host_{f}").alias(f) for f in faults)).first()
    total, faulty = whole["n"] or 0, {f: whole[f] or 0.0 for f in faults}
    sites = paths.withColumnRenamed("host", "h").join(hosts, F.col("h").eqNullSafe(F.col("host"))).drop("host")
    from_whole = hosts.agg(
        *(prior_strength(F.col(f"host_{f}"), F.col("host_n"), F.lit(faulty[f]), F.lit(max(1, total))).alias(f) for f in faults)
    ).first()
    from_host = sites.agg(
        *(prior_strength(F.col(f"path_{f}"), F.col("n"), F.col(f"host_{f}"), F.col("host_n")).alias(f) for f in faults)
    ).first()
    joined = found.join(
        sites.withColumnRenamed("path", "p"), F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("p")), "left"
    )
    for f in faults:
        overall = (faulty[f] + 1) / (total + 10)
        host_rate = (F.greatest(F.col(f"host_{f}") - chance[f], F.lit(0.0)) + from_whole[f] * overall) / (F.col("host_n") - 1 + from_whole[f])
        path_rate = (F.greatest(F.col(f"path_{f}") - chance[f], F.lit(0.0)) + from_host[f] * host_rate) / (F.col("n") - 1 + from_host[f])
        joined = joined.withColumn(f"{f}_rate", path_rate)
    posterior = {f: F.col(f) + F.log(F.col(f"{f}_rate") / (1 - F.col(f"{f}_rate"))) for f in faults}
    rejected = F.lit(False)
    for f in faults:
        rejected = rejected | ((F.col(f) > 0) & (posterior[f] > EVEN_ODDS))
    return joined.select(
        "doc_id",
        "text_hash",
        "host",
        "path",
        F.greatest(*(f"{f}_rate" for f in faults)).alias("site_rate"),
        *(posterior[f].alias(f) for f in faults),
        rejected.alias("rejected"),
    )
