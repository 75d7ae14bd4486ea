"""Applying the review change feed: newest change per review wins.

Per review id the winner is the event with the greatest ``arrived_at``, ties
to the greatest ``feed_id``. Redelivered copies are identical rows, so taking
a maximum makes them harmless, and an older event can never overwrite a newer
one whatever order events are read in. The same winner rule serves the batch
merge and every streaming result.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayscope.functions import language_code, origin_label
from stayscope.operators.vi_sentiment import vi_sentiment
from stayscope.session import stored

WINNER_FIELDS = ["arrived_at", "feed_id", "deleted", "hotel_id", "rating", "language", "text"]


def winner_struct() -> F.Column:
    return F.max(F.struct(*[F.col(c) for c in WINNER_FIELDS])).alias("w")


def feed_winners(events: DataFrame) -> DataFrame:
    """One row per review id: its winning event's fields (a partial/final aggregate)."""
    return flatten_winners(events.groupBy("review_id").agg(winner_struct()))


def flatten_winners(grouped: DataFrame) -> DataFrame:
    return grouped.select("review_id", *[F.col(f"w.{c}").alias(c) for c in WINNER_FIELDS])


def merge_winners(changes: DataFrame) -> DataFrame:
    """Reduce several partial winner rows per review id (e.g. one per micro-batch) to one."""
    return feed_winners(changes)


def with_feed_columns(reviews: DataFrame) -> DataFrame:
    """Review rows that no event has touched yet, as ``merge_feed`` takes them."""
    return reviews.withColumns({"applied_feed_id": F.lit(None).cast("long"), "deleted": F.lit(False)})


def live_reviews(merged: DataFrame) -> DataFrame:
    """The rows of a merged review table that are not deleted."""
    return merged.where(~F.col("deleted")).drop("deleted")


def apply_feed(target: DataFrame, winners: DataFrame) -> DataFrame:
    """The live review rows after all ``winners``, see ``merge_feed``."""
    return live_reviews(merge_feed(with_feed_columns(target), winners))


def merge_feed(target: DataFrame, winners: DataFrame) -> DataFrame:
    """Merge the winners into review rows (review_id, hotel_id, user_id, rating, language,
    text, created_date_raw, applied_feed_id, deleted).

    Untouched rows keep their values; matched rows take the winner's hotel,
    rating, language and text even when NULL; ids new to the table are
    inserted once. Rows whose winner is deleted stay, marked ``deleted``, so
    that a later event can bring them back with their other columns.
    ``applied_feed_id`` is the winner's feed id. Merging the same winners
    again changes nothing.
    """
    w = winners.select(F.col("review_id").alias("__w_id"), F.col("feed_id").alias("__feed_id"),
                       F.col("deleted").alias("__deleted"), F.col("hotel_id").alias("__hotel_id"),
                       F.col("rating").alias("__rating"), F.col("language").alias("__language"),
                       F.col("text").alias("__text"), F.lit(True).alias("__in_feed"))
    t = target.withColumn("__in_target", F.lit(True))
    j = t.join(w, t["review_id"] == w["__w_id"], "full")
    matched = F.col("__in_feed").isNotNull()
    return j.select(
        F.coalesce(F.col("review_id"), F.col("__w_id")).alias("review_id"),
        F.when(matched, F.col("__hotel_id")).otherwise(F.col("hotel_id")).alias("hotel_id"),
        F.col("user_id"),
        F.when(matched, F.col("__rating")).otherwise(F.col("rating")).alias("rating"),
        F.when(matched, F.col("__language")).otherwise(F.col("language")).alias("language"),
        F.when(matched, F.col("__text")).otherwise(F.col("text")).alias("text"),
        F.col("created_date_raw"),
        F.when(matched, F.col("__feed_id")).otherwise(F.col("applied_feed_id")).alias("applied_feed_id"),
        F.when(matched, F.col("__deleted")).otherwise(F.col("deleted")).alias("deleted"))


def live_winners(winners: DataFrame) -> DataFrame:
    return winners.where(~F.col("deleted"))


def hotel_review_counts(winners: DataFrame) -> DataFrame:
    """Per hotel of live winners: live reviews, rated ones and their mean rating."""
    return (live_winners(winners).groupBy("hotel_id")
            .agg(F.count(F.lit(1)).alias("live_reviews"), F.count("rating").alias("rated"),
                 F.avg("rating").alias("average_rating")))


def live_origin_counts(winners: DataFrame) -> DataFrame:
    """Live reviews per (hotel, origin of the winner's declared language)."""
    return (live_winners(winners)
            .select("hotel_id", origin_label(language_code("language")).alias("country_label"))
            .where(F.col("country_label").isNotNull())
            .groupBy("hotel_id", "country_label").agg(F.count(F.lit(1)).alias("reviews")))


def live_vi_scores(winners: DataFrame) -> DataFrame:
    """Vietnamese score of each live review whose winner declares a ``vi...`` language."""
    return (live_winners(winners).where(language_code("language").startswith("vi"))
            .select("review_id", F.col("feed_id").alias("applied_feed_id"),
                    vi_sentiment(F.coalesce(F.col("text"), F.lit(""))).alias("vi_score")))


VI_SCORES = "review_id string, applied_feed_id long, vi_score double"


def merge_vi_scores(scores: DataFrame, winners: DataFrame) -> DataFrame:
    """Stored Vietnamese scores with those of the reviews in ``winners`` replaced or removed."""
    return scores.join(winners, "review_id", "left_anti").unionByName(live_vi_scores(winners))


def hourly_arrivals(events: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: distinct events, upserts, deletes and distinct reviews."""
    distinct_events = events.dropDuplicates(["feed_id"])
    return (distinct_events.groupBy(F.window("arrived_at", "1 hour").start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(~F.col("deleted")).alias("upserts"),
                 F.count_if(F.col("deleted")).alias("deletes"),
                 F.count_distinct("review_id").alias("reviews")))


def arrival_latency(events: DataFrame, share: float = 0.99) -> DataFrame:
    """Per UTC hour of arrival, how late events come compared with the order of the feed.

    An event is as late as the greatest arrival time up to it in feed order exceeds its own. That
    maximum runs over the whole feed: events are sorted into ranges of feed ids, each range
    starts from the maximum of those before it, and only one row per range meets in one place.
    """
    once = events.groupBy("feed_id").agg(F.min("arrived_at").alias("arrived_at"))
    ranges = stored(once.repartitionByRange("feed_id").withColumn("range", F.spark_partition_id()), "feed-ranges")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    tops = ranges.groupBy("range").agg(F.max("arrived_at").alias("top")).select(
        "range", F.max("top").over(earlier).alias("top_before"))
    up_to_it = Window.partitionBy("range").orderBy("feed_id")
    greatest = F.greatest(F.max("arrived_at").over(up_to_it), "top_before")
    late = ranges.join(F.broadcast(tops), "range").select(
        F.window("arrived_at", "1 hour").start.alias("window_start"),
        (F.unix_micros(greatest) - F.unix_micros("arrived_at")).alias("micros"))
    # Events with equal lateness are one row from here on, and most are not late at all.
    counts = late.groupBy("window_start", "micros").agg(F.count(F.lit(1)).alias("n"))
    hour = Window.partitionBy("window_start")
    reached = counts.withColumns({"not_later": F.sum("n").over(hour.orderBy("micros")), "events": F.sum("n").over(hour)})
    enough = F.col("not_later") >= F.ceil(F.col("events") * F.lit(Decimal(str(share))))
    return reached.groupBy("window_start").agg(
        F.sum("n").alias("events"), F.coalesce(F.sum(F.when(F.col("micros") > 0, F.col("n"))), F.lit(0)).alias("late_events"),
        (F.min(F.when(enough, F.col("micros"))) / 1e6).alias("p99_seconds"), (F.max("micros") / 1e6).alias("max_seconds"))


def feed_faults(events: DataFrame, hotel_sheet: DataFrame) -> DataFrame:
    """Events (not deleted) with a missing hotel, an unknown hotel or a rating outside 1..5."""
    known = (hotel_sheet.where(F.col("locationId").isNotNull())
             .select(F.col("locationId").alias("__known_id")).distinct()
             .withColumn("__known", F.lit(True)))
    j = events.join(known, events["hotel_id"] == known["__known_id"], "left")
    live = ~F.col("deleted")
    flagged = j.select(
        "feed_id", "review_id", "hotel_id", "rating",
        (live & F.col("hotel_id").isNull()).alias("missing_hotel"),
        (live & F.col("hotel_id").isNotNull() & F.col("__known").isNull()).alias("unknown_hotel"),
        (live & F.coalesce(~F.col("rating").between(1, 5), F.lit(False))).alias("bad_rating"))
    return flagged.where(F.col("missing_hotel") | F.col("unknown_hotel") | F.col("bad_rating"))


def review_table_from_sheet(review_sheet: DataFrame) -> DataFrame:
    """The review rows the feed applies to, under the merged table's column names."""
    return review_sheet.select(F.col("id").alias("review_id"), F.col("locationId").alias("hotel_id"),
                               F.col("userId").alias("user_id"), "rating", "language", "text",
                               F.col("createdDate").alias("created_date_raw"))
