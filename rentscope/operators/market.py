"""Market reports over bronze snapshots: quarterly changes and comparable prices."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions import degree_distance, parse_price
from rentscope.operators.ranking import rank_within
from rentscope.sources.workdir import stored

#: Listings are compared with others that agree in these columns.
COMPARED_WITHIN = ("quarter", "year", "city", "room_type", "accommodates")
#: Width of a cell, in degrees, that reaches from any place to any other.
_EVERYWHERE = 4e6


def exact_medians(values: DataFrame, by: str, value: str) -> DataFrame:
    """``(by, median)``: the middle value, or the mean of the two middle ones.

    A sort finds them, so a group with most rows is spread over many tasks.
    Null values are left out.
    """
    ranked = rank_within(values.where(F.col(value).isNotNull()).select(by, value), by, [F.col(value).asc()])
    middle = F.floor((F.col("n_results") + 1) / 2), F.floor(F.col("n_results") / 2) + 1
    return ranked.where(F.col("rank").isin(*middle)).groupBy(by).agg(F.avg(value).alias("median"))


def market_report(bronze: DataFrame) -> DataFrame:
    """Listings present, new and gone, and prices, for every city and quarter.

    New and gone compare with the previous quarter of the table.
    ``price_change`` is the median change of the price over listings priced in
    both quarters.  A null city counts as a city of its own.
    """
    periods = bronze.agg(F.sort_array(F.collect_set(F.struct("year", "quarter"))).alias("periods"))
    rows = bronze.select("id", "city", "year", "quarter", parse_price("price").alias("price")).crossJoin(F.broadcast(periods))
    number = F.array_position("periods", F.struct("year", "quarter"))
    # Each row speaks for its own quarter and, as the past, for the next one.
    seen = rows.select(
        "id", "city", F.explode(F.array(F.struct(number.alias("n"), "price", F.lit(True).alias("now")),
                                        F.struct((number + 1).alias("n"), "price", F.lit(False).alias("now")))).alias("at"),
    ).select("id", "city", "at.*")
    listings = stored(
        seen.groupBy("city", "n", "id").agg(
            F.max("now").alias("here"),
            F.max(~F.col("now")).alias("before"),
            F.max(F.when(F.col("now"), F.col("price"))).alias("price"),
            F.max(F.when(~F.col("now") & (F.col("price") > 0), F.col("price"))).alias("earlier"),
        ).withColumn("part", F.to_json(F.struct("city", "n"))),
        "market_report",
    )
    counts = listings.groupBy("part").agg(
        F.count_if("here").alias("n_listings"),
        F.count_if(F.col("here") & ~F.col("before")).alias("n_new"),
        F.count_if(F.col("before") & ~F.col("here")).alias("n_gone"),
    )
    change = F.try_divide("price", "earlier") - 1
    measures = listings.select(
        F.explode(F.array(F.struct(F.concat(F.lit("p"), "part").alias("of"), F.col("price").alias("value")),
                          F.struct(F.concat(F.lit("c"), "part").alias("of"), change.alias("value")))).alias("m")
    ).select("m.*")
    medians = stored(exact_medians(measures, "of", "value"), "market_medians")

    def median(mark: str, name: str) -> DataFrame:
        return medians.where(F.col("of").startswith(mark)).select(F.substr("of", F.lit(2)).alias("part"), F.col("median").alias(name))

    every = (
        bronze.select("city").distinct().crossJoin(F.broadcast(periods))
        .select("city", F.posexplode("periods").alias("at", "period"))
        .select("city", "period.*", (F.col("at") + 1).cast("long").alias("n"))
        .withColumn("part", F.to_json(F.struct("city", "n")))
    )
    found = every.join(counts, "part", "left").join(median("p", "median_price"), "part", "left").join(median("c", "price_change"), "part", "left")
    later = F.col("n") > 1
    return found.select(
        "city",
        F.col("year").cast("int").alias("year"),
        "quarter",
        F.coalesce("n_listings", F.lit(0)).alias("n_listings"),
        F.when(later, F.coalesce("n_new", F.lit(0))).alias("n_new"),
        F.when(later, F.coalesce("n_gone", F.lit(0))).alias("n_gone"),
        "median_price",
        "price_change",
    )


def comparable_prices(bronze: DataFrame, k: int = 10) -> DataFrame:
    """Each listing's price beside the median of its ``k`` nearest comparables.

    Comparables are other listings of the same quarter, city, room type and
    capacity; distances are in degrees, ties go to the smaller id.

    Listings look for neighbours in the square of their own and the eight
    cells around it.  What lies outside is farther than one cell, so
    ``k`` neighbours within that distance are final.  The others look again
    in wider cells, until all have an answer.  The first cells of a group are
    the narrower, the closer its listings lie, so that each meets about as many
    others however large the table is.  Of listings at the very same place only
    the ``k + 1`` smallest ids can be among anybody's nearest, so a crowded
    address is no burden.
    """
    usable = F.col("city").isNotNull() & (F.abs("latitude") <= 1e6) & (F.abs("longitude") <= 1e6)
    priced = stored(
        bronze.where(usable)
        .select("id", *COMPARED_WITHIN, F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon"),
                parse_price("price").alias("price_float"))
        .where("price_float is not null"),
        "priced_places",
    )

    def middle_half(c: str) -> Column:
        low, high = (F.percentile_approx(c, share, 1000) for share in (0.25, 0.75))
        return F.greatest(high - low, F.lit(1e-4))

    # The middle halves of both coordinates span a box with about a quarter of the group.
    n = F.count(F.lit(1))
    cell = F.sqrt(middle_half("lat") * middle_half("lon") * 8 * k / (math.pi * n))
    groups = stored(
        priced.groupBy(*COMPARED_WITHIN)
        .agg((n - 1).alias("n_others"), F.when(n - 1 <= k, _EVERYWHERE).otherwise(cell).alias("cell"))
        .withColumn("part", F.monotonically_increasing_id()),
        "compared_groups",
    )
    rows = priced.join(groups, list(COMPARED_WITHIN), "left").select(
        "id", "quarter", "year", "lat", "lon", "price_float", F.coalesce("n_others", F.lit(0)).alias("n_others"), "part", F.coalesce("cell", F.lit(_EVERYWHERE)).alias("cell")
    )
    open_rows = rows = stored(rows, "grouped_places")
    place = Window.partitionBy("part", "lat", "lon").orderBy("id")
    others = stored(
        rows.withColumn("_nth", F.row_number().over(place)).where(F.col("_nth") <= k + 1)
        .select(*(F.col(c).alias(f"o_{c}") for c in ("part", "cell", "id", "lat", "lon", "price_float"))),
        "comparables",
    )
    columns, answers, wider, growth = rows.columns, [], 1.0, 2
    while True:
        around = F.array(*(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x in (-1, 0, 1) for y in (-1, 0, 1)))
        width = F.col("cell") * wider
        asking = open_rows.withColumn("_near", F.explode(around)).select(
            "id", "part", "lat", "lon", width.alias("width"),
            (F.floor(F.col("lon") / width) + F.col("_near.x")).alias("_x"), (F.floor(F.col("lat") / width) + F.col("_near.y")).alias("_y"),
        )
        o_width = F.col("o_cell") * wider
        placed = others.withColumns({"o_x": F.floor(F.col("o_lon") / o_width), "o_y": F.floor(F.col("o_lat") / o_width)})
        distance = degree_distance("lat", "lon", "o_lat", "o_lon")
        same = (F.col("part") == F.col("o_part")) & (F.col("_x") == F.col("o_x")) & (F.col("_y") == F.col("o_y"))
        # A group and an id tell a row; more columns would only weigh on the many pairs.
        pairs = asking.join(placed, same & (F.col("id") != F.col("o_id")) & (distance < F.col("width"))).select(
            "id", "part", "o_id", "o_price_float", distance.alias("distance")
        )
        nearest = Window.partitionBy("id", "part").orderBy("distance", "o_id")
        near = (
            pairs.withColumn("_nth", F.row_number().over(nearest)).where(F.col("_nth") <= k)
            .groupBy("id", "part")
            .agg(F.count("o_id").cast("int").alias("n_comparables"), F.max("distance").alias("max_distance"),
                 F.sort_array(F.collect_list("o_price_float")).alias("prices"))
        )
        found = open_rows.join(near, ["id", "part"], "left").select(
            *columns, F.coalesce("n_comparables", F.lit(0)).alias("n_comparables"), "max_distance", F.coalesce("prices", F.array().cast("array<double>")).alias("prices")
        )
        near_enough = (F.col("n_comparables") == k) & (F.col("max_distance") < width * (1 - 1e-6))
        final = F.coalesce(near_enough, F.lit(False)) | (F.col("n_comparables") >= F.col("n_others")) | (width >= _EVERYWHERE)
        found = stored(found.withColumn("final", final), "nearest_comparables")
        answers.append(found.where("final"))
        open_rows = found.where("not final").select(*columns)
        if open_rows.isEmpty():
            break
        # Few are left after some rounds, mostly far from all others.
        growth = growth if len(answers) < 4 else growth * 2
        wider *= growth
    answered = answers[0]
    for more in answers[1:]:
        answered = answered.unionByName(more)
    n = F.size("prices")
    middle = (F.get("prices", F.floor((n - 1) / 2).cast("int")) + F.get("prices", F.floor(n / 2).cast("int"))) / 2
    return answered.withColumn("comparable_price", F.when(n > 0, middle)).select(
        "id", "quarter", F.col("year").cast("int").alias("year"), "price_float", "n_comparables", "max_distance", "comparable_price",
        (F.try_divide("price_float", "comparable_price") - 1).alias("price_gap"),
    )
