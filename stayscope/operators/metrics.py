"""Per-hotel and per-city review metrics.

Three per-hotel definitions exist side by side because three steps of the
pipeline write them: the ingest summary (rating_summary), the SQL metrics over
rated reviews (rated_review_metrics) and the sentiment refresh over all
reviews (review_metrics). They differ in how they treat unrated reviews, NULL
ids and rounding; each is kept as its step defines it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.functions.labels import POSITIVE_THRESHOLD


def attach_scores(reviews: DataFrame, scores: DataFrame, id_col: str = "review_id",
                  score_col: str = "sentiment_score") -> DataFrame:
    """Add ``score`` = the stored score whose review id equals the row's id, else NULL.

    Stored scores hold one row per review id, so this left join never
    duplicates review rows. It shuffles both sides on the review id.
    """
    s = scores.select(F.col("review_id").alias("__score_id"), F.col(score_col).alias("score"))
    return reviews.join(s, reviews[id_col] == s["__score_id"], "left").drop("__score_id")


def rating_summary(reviews: DataFrame, hotel_col: str = "hotel_id", id_col: str = "review_id",
                   rating_col: str = "rating") -> DataFrame:
    """Per non-NULL hotel: reviews with an id, and the mean rating to 2 places (half even)."""
    return (reviews.where(F.col(hotel_col).isNotNull())
            .groupBy(F.col(hotel_col).alias("hotel_id"))
            .agg(F.count(id_col).alias("review_count"),
                 (F.rint(F.avg(rating_col) * 100) / 100).alias("average_rating")))


def _four_metrics(grouped, rating_col: str, threshold: float):
    n = F.count(F.lit(1))
    return grouped.agg(
        n.alias("review_count"),
        F.avg(rating_col).alias("average_rating"),
        F.avg("score").alias("average_sentiment"),
        F.try_divide(F.count_if(F.col("score") > threshold), n).cast("double").alias("positive_ratio"),
    )


def review_metrics(scored: DataFrame, hotel_col: str = "hotel_id", rating_col: str = "rating",
                   threshold: float = POSITIVE_THRESHOLD) -> DataFrame:
    """Per hotel (NULL its own group) over all rows: count, mean rating, mean score, positive share."""
    return _four_metrics(scored.groupBy(F.col(hotel_col).alias("hotel_id")), rating_col, threshold)


def rated_review_metrics(scored: DataFrame, hotel_col: str = "hotel_id", rating_col: str = "rating",
                         threshold: float = POSITIVE_THRESHOLD) -> DataFrame:
    """The same four metrics over rated rows only; hotels with no rated row have no row."""
    rated = scored.where(F.col(rating_col).isNotNull())
    return _four_metrics(rated.groupBy(F.col(hotel_col).alias("hotel_id")), rating_col, threshold)


def one_per_hotel(metrics: DataFrame) -> DataFrame:
    """Stored metrics with one row per hotel: of repeated ones that with most reviews.

    An earlier load can have left several rows for a hotel, which would repeat it in a join.
    """
    values = ["review_count", "average_rating", "average_sentiment", "positive_ratio"]
    return metrics.groupBy("hotel_id").agg(F.max(F.struct(*values)).alias("m")).select("hotel_id", "m.*")


def attach_metrics(hotels: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every hotel row with its metrics (NULL when it has none); NULL ids match nothing.

    The metrics frame holds one row per hotel id (an aggregate), so the join
    keeps one output row per hotel row.
    """
    m = metrics.select(F.col("hotel_id").alias("__m_id"), "review_count", "average_rating",
                       "average_sentiment", "positive_ratio")
    h = hotels.drop(*[c for c in ("review_count", "average_rating", "average_sentiment",
                                  "positive_ratio") if c in hotels.columns])
    return h.join(m, h["hotel_id"] == m["__m_id"], "left").drop("__m_id")


def city_baseline(hotel_metrics: DataFrame, city_col: str = "parent_geo") -> DataFrame:
    """Per city (NULL its own group): unweighted means of the hotel rows' three metrics."""
    return (hotel_metrics.groupBy(F.col(city_col).alias("city"))
            .agg(F.avg("average_rating").alias("city_avg_rating"),
                 F.avg("average_sentiment").alias("city_avg_sentiment"),
                 F.avg("positive_ratio").alias("city_avg_positive_ratio"),
                 F.count(F.lit(1)).alias("hotel_rows")))


def impute_from_city(hotel_metrics: DataFrame, baseline: DataFrame,
                     city_col: str = "parent_geo") -> DataFrame:
    """Fill each metric from its city's mean, independently; a NULL city never fills.

    The baseline has one row per city, far fewer than hotels; Spark broadcasts
    it when its measured size is under the broadcast threshold.
    """
    b = baseline.select(F.col("city").alias("__b_city"), "city_avg_rating", "city_avg_sentiment",
                        "city_avg_positive_ratio")
    joined = hotel_metrics.join(b, hotel_metrics[city_col] == b["__b_city"], "left")
    return (joined
            .withColumn("average_rating_filled", F.coalesce("average_rating", "city_avg_rating"))
            .withColumn("average_sentiment_filled",
                        F.coalesce("average_sentiment", "city_avg_sentiment"))
            .withColumn("positive_ratio_filled",
                        F.coalesce("positive_ratio", "city_avg_positive_ratio"))
            .drop("__b_city", "city_avg_rating", "city_avg_sentiment", "city_avg_positive_ratio"))
