"""URL filters: editors' rules first, then a classifier of the URL's characters.

Everything here is made of DataFrame operations; no Python runs on executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: (rule, verdict): a host with its subdomains, then the beginning of a path.
Rules = Sequence[tuple[str, str]]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER), F.regexp_extract(url, pattern, 2)


def matching_rule(host: Column, path: Column, rules: Rules) -> Column:
    """The longest rule that fits, null if none does; of equally long ones, the first."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def grams(host: Column, path: Column, size: int = 4) -> Column:
    """Character n-grams of host and path, marked as one or the other."""

    def cut(part: Column, mark: str) -> Column:
        framed = F.concat(F.lit("^"), part, F.lit("$"))
        places = F.sequence(F.lit(1), F.greatest(F.length(framed) - (size - 1), F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.lit(mark), F.substring(framed, i, size)))

    return F.concat(cut(host, "h"), cut(path, "p"))


def train(urls: DataFrame, buckets: int = 1 << 14, penalty: float = 0.01) -> PipelineModel | None:
    """Fit the classifier on ``urls(host, path, blocked)``, a small labelled table.

    Rows with a null label are left out.  Null is returned unless both kinds
    of label occur.
    """
    known = urls.where("blocked is not null").select(
        grams(F.col("host"), F.col("path")).alias("grams"), F.col("blocked").cast("double").alias("label")
    ).cache()
    if known.select("label").distinct().count() < 2:
        known.unpersist()
        return None
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=buckets, binary=True)
    regression = LogisticRegression(regParam=penalty, maxIter=50, standardization=False)
    model = Pipeline(stages=[hashed, regression]).fit(known)
    known.unpersist()
    return model


def judge(pages: DataFrame, rules: Rules, most_labelled: int = 20_000, url_col: str = "url") -> DataFrame:
    """``(page_id, host, path, rule, verdict, blocked_chance)``, one row per page row.

    A rule fits its host and all subdomains if the path begins with the
    rule's; the longest fitting rule decides.  URLs without a rule get the
    classifier's verdict.  Its labelled table holds URLs that rules decide,
    ``most_labelled`` at most, the first by a hash of the URL.  If the rules
    decide one way only, URLs without a rule are allowed.
    """
    host, path = host_and_path(F.col(url_col))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    split = split.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.lit(None).cast("string")
    for rule, says in rules:
        verdict = F.when(F.col("rule") == rule, F.lit(says)).otherwise(verdict)
    ruled = split.withColumn("said", verdict)
    labelled = (
        ruled.where("said is not null")
        .select("host", "path", (F.col("said") == "block").alias("blocked"))
        .distinct()
        .orderBy(F.xxhash64("host", "path"), "host", "path")
        .limit(most_labelled)
    )
    model = train(labelled)
    if model is None:
        judged = ruled.withColumn("blocked_chance", F.lit(0.0))
    else:
        scored = model.transform(ruled.withColumn("grams", grams(F.col("host"), F.col("path"))))
        judged = scored.withColumn("blocked_chance", vector_to_array("probability")[1])
    learned = F.when(F.col("blocked_chance") > 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("said", learned).alias("verdict"), "blocked_chance")
