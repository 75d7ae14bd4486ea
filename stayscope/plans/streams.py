"""Named streaming queries: run the feed stream to the end, return the final table.

Each call uses a fresh checkpoint and log folder below the session's
checkpoint root. ``feed_source`` defaults to the folder's ``review_feed``
table; pointing it at a landing folder keeps the same job incremental.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayscope.operators import feed, langid
from stayscope.operators.routing import route_sentiment
from stayscope.plans.common import RUN_TS, table
from stayscope.session import fresh_folder
from stayscope.sources.tables import table_path
from stayscope.sources.warehouse import Warehouse
from stayscope.streaming import bursts
from stayscope.streaming import feed_jobs as fj
from stayscope.streaming import live_dashboard as live

#: The namespace under which SQL finds the relations that the live dashboard keeps.
LIVE_NAMESPACE = "live_hotel_analytics"


def _paths(spark: SparkSession, purpose: str) -> fj.FeedPaths:
    return fj.FeedPaths(fresh_folder(spark, purpose))


def review_feed_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review table kept current from the streamed feed, merged per micro-batch on review id."""
    paths = _paths(spark, "feed-upsert")
    base = feed.with_feed_columns(feed.review_table_from_sheet(table(spark, data_dir, "review_sheet")))
    fj.run_merge(spark, table_path(data_dir, "review_feed"), paths, base, feed.merge_feed,
                 spread_by=["user_id", "text", "hotel_id"])
    return feed.live_reviews(fj.merged_table(spark, paths))


def hotel_review_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live review counts and mean rating per hotel, the table updated per micro-batch."""
    from stayscope.streaming import hotel_counts
    paths = _paths(spark, "feed-hotel-counts")
    hotel_counts.run_hotel_counts(spark, table_path(data_dir, "review_feed"), paths)
    return hotel_counts.current_hotel_counts(spark, paths)


def stream_origin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live reviews per hotel and traveller origin, the table updated per micro-batch."""
    from stayscope.streaming import hotel_counts
    paths = _paths(spark, "feed-origins")
    hotel_counts.run_origin_counts(spark, table_path(data_dir, "review_feed"), paths)
    return hotel_counts.current_origin_counts(spark, paths)


def stream_vi_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vietnamese score of each live Vietnamese review's newest text, merged per micro-batch."""
    paths = _paths(spark, "feed-vi-scores")
    base = spark.createDataFrame([], feed.VI_SCORES)
    fj.run_merge(spark, table_path(data_dir, "review_feed"), paths, base, feed.merge_vi_scores)
    return fj.merged_table(spark, paths)


def feed_arrivals_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct feed events per hour of arrival, late ones in their own hour."""
    paths = _paths(spark, "feed-hourly")
    fj.run_hourly(spark, table_path(data_dir, "review_feed"), paths)
    return fj.merged_table(spark, paths)


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faulty feed events diverted to the dead-letter table while the stream runs."""
    paths = _paths(spark, "feed-dead-letter")
    fj.run_dead_letter(spark, table_path(data_dir, "review_feed"),
                       table(spark, data_dir, "hotel_sheet"), paths)
    return fj.dead_letters(spark, paths)


def live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hotel dashboard after all changes of the streamed feed, scored and published per micro-batch."""
    root = fresh_folder(spark, "live-dashboard")
    live.start(Warehouse(spark, root), *[table(spark, data_dir, name) for name in (
        "hotel_sheet", "review_sheet", "review_scores", "photo_rows")], RUN_TS)
    model, lexicon = langid.train(table(spark, data_dir, "lang_samples")), table(spark, data_dir, "en_lexicon")
    live.run_live_dashboard(spark, table_path(data_dir, "review_feed"), root,
                            lambda reviews: route_sentiment(reviews, lexicon, model))
    Warehouse(spark, root).register(LIVE_NAMESPACE)
    return spark.table(f"{LIVE_NAMESPACE}.{live.DASHBOARD}")


def low_rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotels with at least three poor ratings without a quiet week between them, from the streamed feed."""
    root = fresh_folder(spark, "rating-bursts")
    bursts.run_bursts(spark, table_path(data_dir, "review_feed"), root)
    return Warehouse(spark, root).read(bursts.BURSTS)
