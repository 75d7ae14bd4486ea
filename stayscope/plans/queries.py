"""Named queries: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding one Parquet dataset per input table
(``hotel_sheet.parquet``, ``review_sheet.parquet``, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope import schemas
from stayscope.functions import normalize_text, token_count
from stayscope.operators import metrics, reviews
from stayscope.operators.ingest import trial_batch
from stayscope.functions.language import language_code
from stayscope.plans import jobs
from stayscope.session import fresh_folder
from stayscope.sources.sinks import TableStore
from stayscope.plans.common import (RUN_TS, hotel_search_rows, hotels, scored_reviews,
                                    scored_sheet, table)


# -- metrics -----------------------------------------------------------------
def review_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-hotel count, mean rating, mean score and positive share over all reviews."""
    return metrics.review_metrics(scored_reviews(spark, data_dir))


def rated_review_metrics_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.rated_review_metrics(scored_reviews(spark, data_dir))


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest step's summary: reviews with an id and mean rating to 2 places."""
    return metrics.rating_summary(table(spark, data_dir, "review_sheet"), hotel_col="locationId",
                                  id_col="id")


def hotel_metrics_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.attach_metrics(hotels(spark, data_dir), review_metrics(spark, data_dir))


def city_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: unweighted means of its hotel rows' metrics."""
    return metrics.city_baseline(hotel_metrics_rows(spark, data_dir))


def origin_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.origin_trend(table(spark, data_dir, "review_sheet"))


# -- review reports ----------------------------------------------------------------
def review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.review_trend(scored_sheet(spark, data_dir))


def trip_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.trip_type_mix(table(spark, data_dir, "review_sheet"))


def most_helpful_reviews(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return reviews.most_helpful_reviews(table(spark, data_dir, "review_sheet"), k)


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.rating_histogram(table(spark, data_dir, "review_sheet"))


def score_rating_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.score_rating_agreement(scored_sheet(spark, data_dir))


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.reviewer_activity(table(spark, data_dir, "review_sheet"))


def trial_review_batch(spark: SparkSession, data_dir: str, n: int = 500) -> DataFrame:
    from stayscope.functions import created_date
    r = table(spark, data_dir, "review_sheet").select(
        F.col("id").alias("review_id"), F.col("locationId").alias("hotel_id"), "language", "text",
        "rating", created_date("createdDate").alias("created_date"))
    return trial_batch(r, n)


# -- text --------------------------------------------------------------------------
def normalized_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    r = table(spark, data_dir, "review_sheet")
    n = normalize_text("text")
    return r.select(F.col("id").alias("review_id"), "text", n.alias("normalized"),
                    token_count(n).alias("token_count"))


# -- jobs that write tables ---------------------------------------------------------


def _store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, fresh_folder(spark, purpose))


def hotel_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hotel workbook rows into a fresh hotel table and return it."""
    store = _store(spark, "hotel-ingest")
    jobs.load_hotels(store, table(spark, data_dir, "hotel_sheet"), RUN_TS)
    return store.read(jobs.HOTELS)


def review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review workbook rows into a fresh review table and return it."""
    store = _store(spark, "review-ingest")
    jobs.load_reviews(store, table(spark, data_dir, "review_sheet"), RUN_TS)
    return store.read(jobs.REVIEWS)


def ingest_with_rating_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both workbooks and merge the rating summary into the hotel table."""
    store = _store(spark, "ingest")
    jobs.ingest_job(store, table(spark, data_dir, "hotel_sheet"),
                    table(spark, data_dir, "review_sheet"), RUN_TS)
    return store.read(jobs.HOTELS)


def review_sentiment_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored scores into the review table (update only) and return the reviews."""
    store = _store(spark, "score-merge")
    jobs.load_reviews(store, table(spark, data_dir, "review_sheet"), RUN_TS)
    jobs.merge_scores(store, table(spark, data_dir, "review_scores"))
    return store.read(jobs.REVIEWS).select("review_id", "hotel_id", "rating", "language", "text",
                                           "sentiment_score")


def score_merge_metrics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored scores, recompute metrics over all reviews, upsert into the stored metrics."""
    store = _store(spark, "metrics-refresh")
    jobs.load_reviews(store, table(spark, data_dir, "review_sheet"), RUN_TS)
    store.overwrite(jobs.METRICS, table(spark, data_dir, "metrics_prior"))
    jobs.ensure_metrics_schema(store)
    jobs.merge_scores(store, table(spark, data_dir, "review_scores"))
    jobs.refresh_metrics(store)
    return store.read(jobs.METRICS)


def evolve_metrics_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the two sentiment columns to the stored metrics table."""
    store = _store(spark, "metrics-schema")
    store.overwrite(jobs.METRICS, table(spark, data_dir, "metrics_prior"))
    return jobs.ensure_metrics_schema(store)


def rated_review_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the metrics table with the metrics over rated reviews."""
    store = _store(spark, "rated-metrics")
    store.overwrite(jobs.METRICS, rated_review_metrics_frame(spark, data_dir))
    return store.read(jobs.METRICS)


def hotel_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write flagged hotel rows to the quarantine table and return them."""
    store = _store(spark, "hotel-quarantine")
    jobs.quarantine_hotels(store, table(spark, data_dir, "hotel_sheet"))
    return store.read(jobs.HOTEL_QUARANTINE)


def review_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine flagged review rows, load the clean ones, return the quarantine table."""
    store = _store(spark, "review-quarantine")
    jobs.quarantine_reviews(store, table(spark, data_dir, "review_sheet"),
                            table(spark, data_dir, "hotel_sheet"), RUN_TS)
    return store.read(jobs.REVIEW_QUARANTINE)


def photo_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the photo rows found by the fallback search to a fresh photo table."""
    store = _store(spark, "photos")
    appended = jobs.photo_job(store, hotel_search_rows(spark, data_dir),
                              table(spark, data_dir, "search_responses"), RUN_TS)
    if appended == 0:
        return spark.createDataFrame([], schemas.PHOTOS)
    return store.read(jobs.PHOTOS)


# -- the review change feed (batch) ---------------------------------------------------------
def review_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole change feed into the review table on review id and return the table."""
    from stayscope.operators import feed
    target = feed.review_table_from_sheet(table(spark, data_dir, "review_sheet"))
    store = _store(spark, "feed-merge")
    store.overwrite(jobs.REVIEWS, feed.apply_feed(target, feed.feed_winners(table(spark, data_dir, "review_feed"))))
    return store.read(jobs.REVIEWS)
