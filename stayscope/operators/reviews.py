"""Review-level reports: trends, rating profiles, helpful reviews and reviewer activity.

All of them read raw review rows (``review_sheet`` headers) and aggregate with
partial (map-side) aggregation, so a hotel holding a large share of the rows
is reduced on every task before the shuffle.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayscope.functions import created_date, language_code, origin_label
from stayscope.functions.labels import POSITIVE_THRESHOLD
from stayscope.session import ship_package


def review_trend(scored: DataFrame, threshold: float = POSITIVE_THRESHOLD,
                 grain: str = "month") -> DataFrame:
    """Per period of creation (``month``, ``quarter``, ``year`` or ``week``): reviews, rated,
    mean rating, mean score and positive share. The period column is named ``month``
    for the monthly default and ``period`` otherwise."""
    month = F.trunc(created_date("createdDate"), grain) if grain != "week" else \
        F.date_trunc("week", created_date("createdDate")).cast("date")
    n = F.count(F.lit(1))
    return (scored.select(month.alias("month"), "rating", "score")
            .where(F.col("month").isNotNull())
            .groupBy("month").agg(
                n.alias("reviews"),
                F.count("rating").alias("rated"),
                F.avg("rating").alias("average_rating"),
                F.avg("score").alias("average_sentiment"),
                (F.count_if(F.col("score") > threshold) / n).alias("positive_ratio"))
            .withColumnRenamed("month", "month" if grain == "month" else "period"))


def origin_trend(reviews: DataFrame) -> DataFrame:
    """Reviews per (month of creation, traveller origin)."""
    return (reviews.select(F.trunc(created_date("createdDate"), "month").alias("month"),
                           origin_label(language_code("language")).alias("country_label"))
            .where(F.col("month").isNotNull() & F.col("country_label").isNotNull())
            .groupBy("month", "country_label").agg(F.count(F.lit(1)).alias("reviews")))


def trip_type_mix(reviews: DataFrame) -> DataFrame:
    """Per hotel and trip type (exact text, NULL its own group): reviews and share of the hotel."""
    counts = (reviews.where(F.col("locationId").isNotNull())
              .groupBy(F.col("locationId").alias("hotel_id"), F.col("tripType").alias("trip_type"))
              .agg(F.count(F.lit(1)).alias("reviews")))
    return counts.withColumn(
        "share", F.col("reviews") / F.sum("reviews").over(Window.partitionBy("hotel_id")))


def most_helpful_reviews(reviews: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` distinct review rows per hotel with most helpful votes.

    Exact repeats must count once. Instead of a full ``distinct()`` (which
    would shuffle every text), rows are ranked with ``dense_rank`` over an
    order that ends with every column: equal rows tie, distinct rows do not.
    ``dense_rank() <= k`` plans a WindowGroupLimit that trims each task's rows
    to the top k per hotel before the shuffle; only the few survivors are
    de-duplicated.
    """
    cols = reviews.columns
    leading = [F.col("helpfulVotes").desc_nulls_last(), F.col("id").asc_nulls_last(),
               F.col("rating").desc_nulls_last(), F.col("text").asc_nulls_last(),
               F.col("title").asc_nulls_last()]
    rest = [F.col(c).asc_nulls_last() for c in cols
            if c not in ("helpfulVotes", "id", "rating", "text", "title", "locationId")]
    order = Window.partitionBy("locationId").orderBy(*leading, *rest)
    top = (reviews.where(F.col("locationId").isNotNull())
           .withColumn("rank", F.dense_rank().over(order))
           .where(F.col("rank") <= k)
           .dropDuplicates(["locationId", "rank"]))
    return top.select(F.col("locationId").alias("hotel_id"), F.col("rank").cast("int"),
                      F.col("id").alias("review_id"), F.col("helpfulVotes").alias("helpful_votes"),
                      "rating", "title", "text")


def rating_histogram(reviews: DataFrame) -> DataFrame:
    """Per hotel: reviews at each star, unrated, other values and the total."""
    r = F.col("rating")
    stars = [F.count_if(r == s).alias(f"stars_{s}") for s in range(1, 6)]
    return (reviews.where(F.col("locationId").isNotNull())
            .groupBy(F.col("locationId").alias("hotel_id"))
            .agg(*stars, F.count_if(r.isNull()).alias("unrated"),
                 F.count_if(~r.between(1, 5)).alias("other"),
                 F.count(F.lit(1)).alias("reviews")))


def score_rating_agreement(scored: DataFrame, threshold: float = POSITIVE_THRESHOLD) -> DataFrame:
    """Per rating (NULL its own group): mean stored score and shares labelled positive/negative."""
    scored_n = F.count("score")
    return scored.groupBy("rating").agg(
        F.count(F.lit(1)).alias("reviews"),
        scored_n.alias("scored"),
        F.avg("score").alias("average_score"),
        F.try_divide(F.count_if(F.col("score") > threshold), scored_n).cast("double")
         .alias("positive_share"),
        F.try_divide(F.count_if(F.col("score") < -threshold), scored_n).cast("double")
         .alias("negative_share"))


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per user id: reviews, distinct hotels and usernames, first and last creation date."""
    d = created_date("createdDate")
    return (reviews.where(F.col("userId").isNotNull())
            .groupBy(F.col("userId").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_distinct("locationId").alias("hotels"),
                 F.count_distinct("username").alias("usernames"),
                 F.min(d).alias("first_review"),
                 F.max(d).alias("last_review")))


def rating_momentum(reviews: DataFrame, months: int = 12) -> DataFrame:
    """Per hotel and month, the mean rating of the last ``months`` against as many before.

    Reviews are reduced to monthly totals first; the sliding sums then run over those, on an axis
    that has every month from a hotel's first to its last.
    """
    day = created_date("createdDate")
    number = (F.year(day) * 12 + F.month(day) - 1).alias("number")
    totals = reviews.where(F.col("locationId").isNotNull() & F.col("rating").isNotNull()).select(
        F.col("locationId").alias("hotel_id"), number, "rating").where("number is not null").groupBy(
        "hotel_id", "number").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    later = F.lead("number").over(Window.partitionBy("hotel_id").orderBy("number"))
    # Each month with reviews brings along the empty ones up to the next.
    axis = totals.withColumn("until", F.coalesce(later - 1, "number")).select(
        "hotel_id", F.posexplode(F.sequence("number", "until")).alias("gap", "at"), "n", "total").select(
        "hotel_id", "at", *[F.when(F.col("gap") == 0, F.col(c)).otherwise(0).alias(c) for c in ("n", "total")])
    by_month = Window.partitionBy("hotel_id").orderBy("at")
    last, before = by_month.rangeBetween(1 - months, 0), by_month.rangeBetween(1 - 2 * months, -months)
    means = axis.select(
        "hotel_id", F.make_date(F.floor(F.col("at") / 12).cast("int"), (F.col("at") % 12 + 1).cast("int"), F.lit(1)).alias("month"),
        F.sum("n").over(last).alias("ratings"),
        F.try_divide(F.sum("total").over(last), F.sum("n").over(last)).alias("average_rating"),
        F.try_divide(F.sum("total").over(before), F.sum("n").over(before)).alias("previous_rating"))
    return means.withColumn("change", F.round(F.col("average_rating") - F.col("previous_rating"), 6))


def _json_ratings(text: str | None) -> list[dict] | None:
    """The (aspect, rating) pairs of a JSON array; anything else in it is passed over."""
    def no_number(name: str) -> None:
        raise ValueError(f"{name} is no JSON")

    try:
        items = json.loads(text or "", parse_constant=no_number)
    except (ValueError, RecursionError):
        return None
    return [{"aspect": item["type"].encode("utf-8", "replace").decode(), "rating": float(item["rating"])}
            for item in (items if isinstance(items, list) else [])
            if isinstance(item, dict) and isinstance(item.get("type"), str)
            and type(item.get("rating")) in (int, float) and abs(item["rating"]) < 1e300]


def aspect_ratings(reviews: DataFrame) -> DataFrame:
    """Per hotel and aspect, such as rooms or service: number and mean of guests' ratings.

    The additional ratings are JSON arrays of {"type", "rating"}. They are read item by item, so an
    odd item costs only itself.
    """
    ship_package(reviews.sparkSession)
    pair = pa.list_(pa.struct([("aspect", pa.string()), ("rating", pa.float64())]))

    @F.arrow_udf("array<struct<aspect:string,rating:double>>")
    def read(texts: pa.Array) -> pa.Array:
        return pa.array([_json_ratings(t) for t in texts.to_pylist()], pair)

    rated = reviews.where(F.col("locationId").isNotNull() & F.col("additionalRatings").contains("["))
    items = rated.select(F.col("locationId").alias("hotel_id"), F.explode(read("additionalRatings")).alias("item"))
    return items.groupBy("hotel_id", F.col("item.aspect").alias("aspect")).agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("item.rating").alias("average_rating"))


def review_cube(scored: DataFrame, hotel_sheet: DataFrame) -> DataFrame:
    """Review figures for every combination of city, traveller origin and month, with all subtotals.

    ``by_city``, ``by_origin`` and ``by_month`` tell a subtotal from a NULL value. Reviews are
    reduced to one row per hotel, origin, month and author before cities are joined and subtotals
    are formed.
    """
    figures = {"n": F.count(F.lit(1)), "rated": F.count("rating"), "rating": F.sum("rating"),
               "scored": F.count("score"), "score": F.sum("score")}
    reduced = scored.select(
        F.col("locationId").alias("hotel_id"), origin_label(language_code("language")).alias("country_label"),
        F.trunc(created_date("createdDate"), "month").alias("month"), F.col("userId").alias("author"), "rating", "score").groupBy(
        "hotel_id", "country_label", "month", "author").agg(*[value.alias(name) for name, value in figures.items()])
    cities = hotel_sheet.where(F.col("locationId").isNotNull()).groupBy(F.col("locationId").alias("hotel_id")).agg(
        F.min("parentGeo").alias("city"))
    in_cities = reduced.join(cities, "hotel_id", "left").groupBy("city", "country_label", "month", "author").agg(
        *[F.sum(c).alias(c) for c in figures])
    return in_cities.cube("city", "country_label", "month").agg(
        *[(F.grouping(c) == 0).alias(flag) for flag, c in (
            ("by_city", "city"), ("by_origin", "country_label"), ("by_month", "month"))],
        F.sum("n").alias("reviews"), F.count_distinct("author").alias("reviewers"),
        F.try_divide(F.sum("rating"), F.sum("rated")).alias("average_rating"),
        F.try_divide(F.sum("score"), F.sum("scored")).alias("average_sentiment")).select(
        "by_city", "by_origin", "by_month", "city", "country_label", "month", "reviews", "reviewers", "average_rating",
        "average_sentiment")
