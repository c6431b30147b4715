"""Amenity lists: splitting, normalising, categorising and flattening.

Categorising runs inside each row with higher-order functions and one
compiled regular expression per category, so it needs no explode, no shuffle
and no join back: the work grows linearly with the rows and stays in the
JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions.text import STRIP_CHARS

# Literal "\uXXXX" escapes and escaped slashes left in the scraped text.
AMENITY_ESCAPES = r"\\u[0-9a-fA-F]{4}|\\/"


def taxonomy_clauses(taxonomy: DataFrame) -> list[tuple[str, list[str]]]:
    """The taxonomy as ordered (category, keywords) clauses.

    Rules are sorted by priority (then category); consecutive rules of the
    same category form one clause, so the first clause whose keyword
    matches is the first matching rule.  Keywords are lower-cased and
    repeated rows collapse.  The taxonomy is a lookup table that editors
    write; it doesn't grow with the listings.
    """
    rules = (
        taxonomy.select(
            F.col("priority").cast("int").alias("priority"),
            F.col("category"),
            F.lower("keyword").alias("kw"),
        )
        .where(F.col("kw").isNotNull() & F.col("category").isNotNull() & (F.col("kw") != ""))
        .distinct()
    )
    ordered = rules.orderBy(F.col("priority").asc_nulls_last(), "category", "kw").collect()
    clauses: list[tuple[str, list[str]]] = []
    for row in ordered:
        if clauses and clauses[-1][0] == row["category"]:
            clauses[-1][1].append(row["kw"])
        else:
            clauses.append((row["category"], [row["kw"]]))
    return clauses


def _quote(keyword: str) -> str:
    return "\\Q" + keyword.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def category_expr(token: Column, clauses: list[tuple[str, list[str]]]) -> Column:
    """First clause category whose keywords hit ``token`` as a substring;
    one compiled regular expression per clause."""
    out = None
    for category, keywords in clauses:
        pattern = "|".join(_quote(k) for k in keywords)
        hit = token.rlike(pattern)
        out = F.when(hit, F.lit(category)) if out is None else out.when(hit, F.lit(category))
    return out if out is not None else F.lit(None).cast("string")


def amenity_tokens(amenities: Column) -> Column:
    """Normalised, non-empty items of an amenity list text.

    Escapes are deleted and the text is split at every comma (also inside
    quotes); each item is normalised and empty items are dropped.  Deleting
    quotes, brackets and backslashes, collapsing space pairs and lower-casing
    never touch a comma, so they run once on the whole text (compiled
    code); only the strip runs per item.
    """
    text = F.regexp_replace(amenities, AMENITY_ESCAPES, "")
    text = F.lower(F.translate(F.replace(F.translate(text, "\"'", ""), F.lit("  "), F.lit(" ")), "[]\\", ""))
    items = F.transform(F.split(text, ","), lambda t: F.trim(t, F.lit(STRIP_CHARS)))
    return F.filter(items, lambda t: t != "")


def tag_categories(tokens: Column, clauses: list[tuple[str, list[str]]]) -> Column:
    """Matched items as (category, item) structs sorted by category then
    item.  An item belongs to the first rule, by priority, whose keyword is
    a substring of it; unmatched items are dropped."""
    tagged = F.transform(
        tokens, lambda t: F.struct(category_expr(t, clauses).alias("c"), t.alias("t"))
    )
    return F.sort_array(F.filter(tagged, lambda x: x["c"].isNotNull()))


def group_tagged(tagged: Column) -> Column:
    """(category, ascending item list) entries of the categories met, in
    category order; repeats are kept.  ``tagged`` should be a column
    reference: it is read once per category present."""
    keys = F.array_distinct(F.transform(tagged, lambda x: x["c"]))
    return F.transform(
        keys,
        lambda k: F.struct(
            k.alias("key"),
            F.transform(F.filter(tagged, lambda x: x["c"] == k), lambda x: x["t"]).alias("value"),
        ),
    )


def with_categorized_amenities(
    df: DataFrame,
    taxonomy: DataFrame,
    amenities_col: str = "amenities",
    out_col: str = "categorized_amenities",
) -> DataFrame:
    """Add ``out_col`` from the amenity text of each row (no shuffle).

    The tagged items and the grouped entries are computed once into helper
    columns, so later expressions read them instead of re-deriving them.
    """
    clauses = taxonomy_clauses(taxonomy)
    tagged = df.withColumn("_tagged", tag_categories(amenity_tokens(F.col(amenities_col)), clauses))
    entries = tagged.withColumn("_entries", group_tagged(F.col("_tagged")))
    return entries.withColumn(
        out_col, F.when(F.size("_entries") > 0, F.map_from_entries("_entries"))
    ).drop("_tagged", "_entries")


def flatten_amenities(df: DataFrame, keys: tuple[str, ...] = ("id", "season")) -> DataFrame:
    """One row per category and item of ``categorized_amenities``, with the
    item's 0-based position in its list.  Null maps give nothing."""
    cats = df.select(*keys, F.explode("categorized_amenities").alias("category", "items"))
    return cats.select(
        *keys,
        "category",
        F.posexplode("items").alias("position", "item"),
    ).select(*keys, "category", F.col("position").cast("int").alias("position"), "item")
