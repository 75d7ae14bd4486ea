"""The hotel dashboard, kept current from the review change feed.

Each micro-batch does work in proportion to its changes. It merges them into the buckets of the
review table that they fall into, scores the changed texts, adds the differences to the sums of
the hotels concerned, and renews the dashboard rows of those hotels' cities, because a city's mean
fills the gaps of its other hotels. All relations change at once.

A stored review remembers which event it was last changed by. Events that are not newer change
nothing, so late, repeated and replayed events need no state besides the tables themselves.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.functions.labels import POSITIVE_THRESHOLD
from stayscope.operators import feed, mart, metrics
from stayscope.operators.ingest import conform_hotels, conform_reviews
from stayscope.session import stored
from stayscope.sources.warehouse import Warehouse
from stayscope.streaming.feed_jobs import read_feed, run_query

REVIEWS = "live_reviews"
HOTELS = "live_hotels"
SUMS = "live_hotel_sums"
PHOTOS = "live_best_photos"
DASHBOARD = "live_hotel_dashboard"
#: Reviews in a bucket of the review table, about; a hotel has many reviews.
BUCKET_REVIEWS = 200_000
LEAST_BUCKETS = 8
#: Scores are summed as whole numbers of this unit, so that what was added can be taken off exactly.
SCORE_UNIT = 1e-6

SUM_COLUMNS = ("reviews", "rated", "rating_sum", "scored", "score_sum", "positive")
ScoreReviews = Callable[[DataFrame], DataFrame]


def hotel_sums(reviews: DataFrame, sign: int = 1) -> DataFrame:
    """What the live reviews of each hotel add to its sums, or with ``sign`` -1 take off."""
    score = F.col("sentiment_score")
    return reviews.where("hotel_id is not null and not deleted").groupBy("hotel_id").agg(*[
        (sign * F.coalesce(value, F.lit(0))).cast("long").alias(name) for name, value in zip(SUM_COLUMNS, (
            F.count(F.lit(1)), F.count("rating"), F.sum("rating"), F.count(score),
            F.sum(F.round(score / SCORE_UNIT).cast("long")), F.count_if(score > POSITIVE_THRESHOLD)), strict=True)])


def metrics_of_sums(sums: DataFrame) -> DataFrame:
    """The per-hotel metrics that the sums stand for."""
    return sums.select(
        "hotel_id", F.col("reviews").alias("review_count"),
        F.try_divide("rating_sum", "rated").alias("average_rating"),
        F.try_divide(F.col("score_sum") * SCORE_UNIT, F.col("scored")).alias("average_sentiment"),
        F.try_divide("positive", "reviews").alias("positive_ratio"))


def start(warehouse: Warehouse, hotel_sheet: DataFrame, review_sheet: DataFrame, scores: DataFrame,
          photo_rows: DataFrame, run_ts: dt.datetime) -> None:
    """Fill the relations from the tables as they are before the first event."""
    change = warehouse.change()
    buckets = max(LEAST_BUCKETS, -(-review_sheet.count() // BUCKET_REVIEWS))
    reviews = metrics.attach_scores(conform_reviews(review_sheet, run_ts), scores).withColumns({
        "sentiment_score": F.col("score"), "applied_at": F.lit(None).cast("timestamp"),
        "applied_feed_id": F.lit(None).cast("long"), "deleted": F.lit(False)}).drop("score")
    # Reviews without an id are never changed; other columns spread them over the buckets.
    change.replace(REVIEWS, reviews, by=["review_id", "user_id", "text", "hotel_id"], buckets=buckets)
    change.replace(SUMS, hotel_sums(change.read(REVIEWS)), by=["hotel_id"], buckets=LEAST_BUCKETS)
    change.replace(HOTELS, conform_hotels(hotel_sheet, run_ts), by=["parent_geo", "hotel_id", "name"], buckets=buckets)
    change.replace(PHOTOS, mart.best_photo(photo_rows).select(
        "hotel_id", F.col("photo_url").alias("url_regular"), F.lit(0).cast("long").alias("likes")))
    change.replace(DASHBOARD, mart.hotel_dashboard(change.read(HOTELS), metrics_of_sums(change.read(SUMS)),
                                                   change.read(PHOTOS)),
                   by=["city", "hotel_id", "hotel_name"], buckets=buckets)
    change.commit()


def newer_winners(reviews: DataFrame, winners: DataFrame) -> DataFrame:
    """Those of ``winners`` that are newer than the event their review was last changed by."""
    applied = reviews.where("applied_feed_id is not null").groupBy("review_id").agg(
        F.max(F.struct("applied_at", "applied_feed_id")).alias("applied"))
    event = F.struct(F.col("arrived_at").alias("applied_at"), F.col("feed_id").alias("applied_feed_id"))
    return winners.join(applied, "review_id", "left").where(
        F.col("applied").isNull() | (event > F.col("applied"))).drop("applied")


def merge_changes(reviews: DataFrame, changes: DataFrame) -> DataFrame:
    """Every review row with the newest values of its id; ids new to the table get one row.

    Deleted reviews stay, marked, so that a later event can bring them back.
    """
    values = {"hotel_id": "hotel_id", "rating": "rating", "language": "language", "text": "text",
              "sentiment_score": "sentiment_score", "applied_at": "arrived_at", "applied_feed_id": "feed_id",
              "deleted": "deleted"}
    new = changes.select(F.col("review_id").alias("changed_id"),
                         *[F.col(source).alias(f"new_{c}") for c, source in values.items()])
    changed = F.col("changed_id").isNotNull()
    return reviews.join(new, F.col("review_id") == F.col("changed_id"), "full").select(*[
        F.coalesce("review_id", "changed_id").alias(c) if c == "review_id"
        else F.when(changed, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
        for c in reviews.columns])


def apply_events(warehouse: Warehouse, events: DataFrame, score_reviews: ScoreReviews) -> bool:
    """Apply a batch of events to all relations; returns whether they changed anything."""
    change = warehouse.change()
    winners = stored(feed.feed_winners(events), "live-winners")
    touched = change.touched(REVIEWS, winners, ["review_id"])
    before = change.read(REVIEWS, touched)
    newer = newer_winners(before, winners)
    has_text = F.col("text").isNotNull() & ~F.col("deleted")
    changes = stored(score_reviews(newer.where(has_text)).select(*newer.columns, "sentiment_score").unionByName(
        newer.where(~has_text).withColumn("sentiment_score", F.lit(None).cast("double"))), "live-changes")
    if changes.isEmpty():
        return False
    change.replace_buckets(REVIEWS, merge_changes(before, changes), touched)

    ids = changes.select("review_id")
    moved = hotel_sums(before.join(ids, "review_id", "left_semi"), -1).unionByName(
        hotel_sums(change.read(REVIEWS, touched).join(ids, "review_id", "left_semi")))
    differences = stored(moved.groupBy("hotel_id").agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS]), "live-differences")
    hotels = change.touched(SUMS, differences)
    change.replace_buckets(SUMS, change.read(SUMS, hotels).unionByName(differences).groupBy("hotel_id").agg(
        *[F.sum(c).alias(c) for c in SUM_COLUMNS]).where("reviews > 0"), hotels)

    cities = change.touched(HOTELS, change.read(HOTELS).join(differences, "hotel_id", "left_semi"))
    change.replace_buckets(DASHBOARD, mart.hotel_dashboard(
        change.read(HOTELS, cities), metrics_of_sums(change.read(SUMS)), change.read(PHOTOS)), cities)
    change.commit()
    return True


def run_live_dashboard(spark: SparkSession, source: str, root: str, score_reviews: ScoreReviews,
                       files_per_batch: int | None = None, max_batches: int | None = None) -> None:
    """Apply the feed, or ``max_batches`` micro-batches of it, to the warehouse in ``root``.

    Progress is kept below ``root``; a stopped run goes on from there.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_events(Warehouse(batch.sparkSession, root), batch, score_reviews)

    run_query(read_feed(spark, source, files_per_batch).writeStream.foreachBatch(apply).option(
        "checkpointLocation", f"{root}/progress"), max_batches is None, max_batches)
