"""How document filters overlap, and what each removes in every order of applying them."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters between words: space, and tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]+"

#: What a document fails, by the filter's letter.  E, a repeated text, needs the other documents.
FILTERS = "ABCDE"

#: Numbers of documents summed up for every step of every order.
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failures(text: Column) -> Column:
    """Bits of the filters A to D that ``text`` fails.

    A (1): under 100 words.  B (2): under 80% of the words are distinct.
    C (4): over 10% of the characters are capitals A-Z.  D (8): any of ``#$%&*|``.
    """
    words = F.filter(F.split(text, BLANKS), lambda w: w != "")
    return F.transform(
        F.array(words),  # so that the words are split once
        lambda w: (F.size(w) < 100).cast("int")
        + (100 * F.size(F.array_distinct(w)) < 80 * F.size(w)).cast("int") * 2
        + (100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long") > 10 * F.length(text)).cast("int") * 4
        + text.rlike(r"[#$%&*|]").cast("int") * 8,
    )[0]


def mask_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, cells)``: per language, documents counted by the set of filters that they fail.

    ``cells`` holds at most one ``(mask, n, good, toxic)`` for each of the 32 sets.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("lang", F.lit("")).alias("part"),
        failures(text).alias("mask"),
        F.struct(F.xxhash64(text), F.xxhash64(F.lit(1), text), F.length(text)).alias("same_text"),
    )
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    marked = rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])

    # A text's first document passes filter E.  Rows of one text are counted together before
    # they meet, so a text with very many copies is no larger than any other.
    kind = ("same_text", "part", "mask", "good", "toxic")
    by_id = marked.groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id")
    by_kind = by_id.groupBy(*kind).agg(F.min(F.struct(place.alias("place"), "n")).alias("first"), F.sum("n").alias("n"))
    first = F.min("first.place").over(Window.partitionBy("same_text"))
    passing = F.when(F.col("first.place") == first, F.col("first.n")).otherwise(0)
    split = by_kind.withColumn("passing", passing).select(
        "part",
        "good",
        "toxic",
        F.explode(
            F.array(
                F.struct("mask", F.col("passing").alias("n")),
                F.struct((F.col("mask") + 16).alias("mask"), (F.col("n") - F.col("passing")).alias("n")),
            )
        ).alias("c"),
    )
    cells = split.groupBy("part", "c.mask").agg(
        F.sum("c.n").alias("n"), F.sum(F.col("c.n") * F.col("good")).alias("good"), F.sum(F.col("c.n") * F.col("toxic")).alias("toxic")
    )
    return cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))


def _steps(cell: Column, orders: Column) -> Column:
    """One weighted struct per step of every order: what happens there to the documents of ``cell``."""
    none = F.lit(0).cast("long")

    def step(done: Column, bit: Column) -> Column:
        fails = cell["mask"].bitwiseAND(bit) > 0
        here = fails & done["alive"]
        weights = F.struct(
            F.when(done["alive"] & ~fails, cell["n"]).otherwise(none).alias("kept"),
            F.when(here, cell["n"]).otherwise(none).alias("removed"),
            F.when(fails & ~done["alive"], cell["n"]).otherwise(none).alias("redundant"),
            F.when(cell["mask"] == bit, cell["n"]).otherwise(none).alias("unique_fails"),
            F.when(here, cell["good"]).otherwise(none).alias("good_lost"),
            F.when(here, cell["toxic"]).otherwise(none).alias("toxic_lost"),
        )
        return F.struct((done["alive"] & ~fails).alias("alive"), F.concat(done["steps"], F.array(weights)).alias("steps"))

    weights = "array<struct<" + ",".join(f"{m}:bigint" for m in MEASURES) + ">>"
    start = F.struct(F.lit(True).alias("alive"), F.array().cast(weights).alias("steps"))
    return F.flatten(F.transform(orders, lambda order: F.aggregate(order, start, step, lambda done: done["steps"])))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, filter_order, step, *MEASURES, shapley)``: every order of the five filters, step by step.

    ``docs`` has ``doc_id, text, lang``, ``labels`` has ``doc_id, quality,
    toxic``; other columns are not read.  A part is a language.  At each step
    the counts say how many of its documents are kept after it, are removed
    by it, fail its filter but were removed before, and fail no other filter;
    and how many good and toxic ones it removes.  ``shapley`` is the number
    that its filter removes in all orders together.

    A null text is an empty one, a null language the part ``""``.  Filter E
    fails a text that a smaller id has, too; rows with one id and text are no
    copies of each other, and a null id is larger than all others.  A
    document is good or toxic if any of its labels says so.  An empty table
    has no parts.

    Only counts for each language and set of failed filters are folded over
    the orders, so this part of the work doesn't grow with the documents.
    """
    names = ["".join(p) for p in permutations(FILTERS)]
    orders = F.lit([[2 ** FILTERS.index(f) for f in name] for name in names])
    zero = F.array_repeat(F.struct(*(F.lit(0).cast("long").alias(m) for m in MEASURES)), len(names) * len(FILTERS))

    def add(total: Column, cell: Column) -> Column:
        return F.zip_with(total, _steps(cell, orders), lambda a, b: F.struct(*((a[m] + b[m]).alias(m) for m in MEASURES)))

    summed = mask_cells(docs, labels).select("part", F.aggregate("cells", zero, add).alias("steps"))
    order = F.element_at(F.lit(names), (F.floor(F.col("at") / len(FILTERS)) + 1).cast("int"))
    step = (F.col("at") % len(FILTERS) + 1).cast("int")
    rows = summed.select("part", F.posexplode("steps").alias("at", "s")).select(
        "part", order.alias("filter_order"), step.alias("step"), "s.*"
    )
    same_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return rows.withColumn("shapley", F.sum("removed").over(same_filter))
