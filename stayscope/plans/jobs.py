"""End-to-end jobs of the pipeline, writing their tables to a TableStore.

The documented order of a refresh is: ingest the workbooks, score sentiment
and refresh per-hotel metrics, find hotel photos, count traveller origins and
publish the dashboard view. Each job reads DataFrames, computes its result as
a Spark plan and writes it once; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope import schemas
from stayscope.functions.parsing import instant
from stayscope.operators import mart, merge, metrics, origin, photos, quality
from stayscope.operators.ingest import conform_hotels, conform_reviews, enrichable_hotels
from stayscope.operators.schema_evolution import evolve_metrics
from stayscope.sources.sinks import TableStore
from stayscope.sources.workbook import read_workbooks

log = logging.getLogger("stayscope.jobs")

HOTELS = "hotels_core"
REVIEWS = "hotel_reviews"
PHOTOS = "hotel_photos"
METRICS = "hotel_metrics"
COUNTRY_STATS = "hotel_country_stats"
HOTEL_QUARANTINE = "hotel_quarantine"
REVIEW_QUARANTINE = "review_quarantine"
FLAGGED_REVIEWS = "flagged_reviews"
PHOTO_SEARCH = "photo_search"
PHOTO_MISSES = "photo_misses"
DASHBOARD_VIEW = "hotel_dashboard_view"


def create_tables(store: TableStore) -> None:
    """Create the three base tables empty with their declared types, replacing existing ones."""
    for name, schema in ((HOTELS, schemas.HOTELS), (REVIEWS, schemas.REVIEWS),
                         (PHOTOS, schemas.PHOTOS)):
        store.create_empty(name, schema)


def load_hotels(store: TableStore, hotel_sheet: DataFrame, run_ts: dt.datetime) -> int:
    """Replace the hotel table with the conformed workbook rows; returns rows loaded."""
    rows = store.overwrite(HOTELS, conform_hotels(hotel_sheet, run_ts))
    log.info("loaded %d hotel rows", rows)
    return rows


def load_reviews(store: TableStore, review_sheet: DataFrame, run_ts: dt.datetime) -> int:
    """Replace the review table with the conformed workbook rows; returns rows loaded."""
    rows = store.overwrite(REVIEWS, conform_reviews(review_sheet, run_ts))
    log.info("loaded %d review rows", rows)
    return rows


def ingest_job(store: TableStore, hotel_sheet: DataFrame, review_sheet: DataFrame,
               run_ts: dt.datetime) -> dict[str, int]:
    """Load both workbooks, summarise ratings and merge them into the hotels.

    The rating summary is stored as the three-column metrics table. The merge
    is update-only on hotel_id: orphan summaries are ignored, and hotels
    without reviews keep NULL rating and count.
    """
    counts = {"hotels": load_hotels(store, hotel_sheet, run_ts),
              "reviews": load_reviews(store, review_sheet, run_ts)}
    summary = metrics.rating_summary(store.read(REVIEWS))
    counts["summary"] = store.overwrite(METRICS, summary)
    stamped = store.read(METRICS).withColumn("last_updated", instant(run_ts))
    merged = merge.update_only(store.read(HOTELS), stamped, "hotel_id",
                               ["average_rating", "review_count", "last_updated"])
    counts["hotels_merged"] = store.overwrite(HOTELS, merged)
    return counts


def load_workbooks(store: TableStore, hotel_folder: str, review_folder: str, run_ts: dt.datetime) -> dict[str, int]:
    """Ingest every workbook of both folders; returns the number of rows loaded per table."""
    reviews = {name: "bigint" if name in ("rating", "helpfulVotes") else "string" for name in schemas.REVIEW_HEADERS}
    return ingest_job(store, read_workbooks(store.spark, hotel_folder, dict.fromkeys(schemas.HOTEL_HEADERS, "string")),
                      read_workbooks(store.spark, review_folder, reviews), run_ts)


def ensure_metrics_schema(store: TableStore) -> DataFrame:
    """Add missing sentiment columns to the stored metrics table (or create it empty)."""
    current = store.read(METRICS) if store.exists(METRICS) else None
    if current is not None and {"average_sentiment", "positive_ratio"} <= set(current.columns):
        return current
    store.overwrite(METRICS, evolve_metrics(current, store.spark))
    return store.read(METRICS)


def merge_scores(store: TableStore, scores: DataFrame) -> int:
    """Write scores into the review table by an update-only merge on review_id.

    ``scores`` has ``review_id`` and ``sentiment_score``; a matched review takes
    the score even when it is NULL, ``ingested_at`` is kept, unmatched score
    rows are ignored, and two score rows for one review id fail the job.
    """
    merged = merge.update_only(store.read(REVIEWS), scores, "review_id", ["sentiment_score"])
    return store.overwrite(REVIEWS, merged)


def refresh_metrics(store: TableStore) -> int:
    """Recompute metrics over all reviews and upsert them into the metrics table."""
    ensure_metrics_schema(store)
    reviews = store.read(REVIEWS).select("hotel_id", "rating",
                                         F.col("sentiment_score").alias("score"))
    fresh = metrics.review_metrics(reviews)
    upserted = merge.upsert(store.read(METRICS), fresh, "hotel_id",
                            ["review_count", "average_rating", "average_sentiment", "positive_ratio"])
    return store.overwrite(METRICS, upserted)


def sentiment_job(store: TableStore, score_reviews, lexicon: DataFrame | None = None,
                  samples: DataFrame | None = None, trial: int | None = None) -> dict[str, int]:
    """Score every review with text, write scores back, refresh and upsert metrics.

    ``score_reviews(reviews, lexicon, samples)`` returns the reviews it is given with
    ``sentiment_score`` set. Each row is scored from its own text, so reviews that share an id
    do not share a score. With nothing to score the job stops after the schema step. For a trial
    run, ``trial`` limits scoring to that many review ids; all other rows stay as they are.
    """
    ensure_metrics_schema(store)
    reviews = store.read(REVIEWS)
    scorable, rest = reviews.where(F.col("text").isNotNull()), reviews.where(F.col("text").isNull())
    if trial is not None:
        ids = scorable.select("review_id").dropna().distinct().orderBy("review_id").limit(trial)
        rest = rest.unionByName(scorable.join(ids, "review_id", "left_anti").select(reviews.columns))
        scorable = scorable.join(ids, "review_id", "left_semi").select(reviews.columns)
    if scorable.isEmpty():
        return {"scored": 0}
    scored = score_reviews(scorable, lexicon, samples).select(reviews.columns)
    counts = {"scored": store.overwrite(REVIEWS, scored.unionByName(rest))}
    counts["metrics"] = refresh_metrics(store)
    return counts


def photo_job(store: TableStore, hotel_rows: DataFrame, responses: DataFrame,
              run_ts: dt.datetime, trial: int | None = None) -> int:
    """Append photo rows of the first hitting query per hotel; returns the rows appended.

    The search runs once into a table of its own. Hotels whose queries all missed are listed
    in the table of missed hotels. For a trial run, ``trial`` limits the search to that many
    hotel rows, smallest ids first.
    """
    if trial is not None:
        hotel_rows = enrichable_hotels(hotel_rows, trial)
    store.overwrite(PHOTO_SEARCH, photos.search_hotels(hotel_rows, responses))
    found = store.read(PHOTO_SEARCH)
    store.overwrite(PHOTO_MISSES, photos.missed_hotels(found))
    appended = store.append(PHOTOS, photos.photo_rows_from_hits(found, run_ts))
    log.info("appended %d photo rows", appended)
    return appended


def country_stats_job(store: TableStore, reviews: DataFrame) -> int:
    return store.overwrite(COUNTRY_STATS, origin.origin_counts(reviews))


def publish_dashboard(store: TableStore, photo_rows: DataFrame | None = None) -> DataFrame:
    """Create or replace the dashboard view over the stored tables."""
    photos_df = photo_rows if photo_rows is not None else store.read(PHOTOS)
    dash = mart.hotel_dashboard(store.read(HOTELS), metrics.one_per_hotel(store.read(METRICS)), photos_df)
    return store.publish_view(DASHBOARD_VIEW, dash)


def quarantine_hotels(store: TableStore, hotel_sheet: DataFrame) -> int:
    return store.overwrite(HOTEL_QUARANTINE, quality.hotel_quarantine(hotel_sheet))


def quarantine_reviews(store: TableStore, review_sheet: DataFrame, hotel_sheet: DataFrame,
                       run_ts: dt.datetime) -> dict[str, int]:
    """Set flagged review rows aside and load the clean rows into the review table.

    All rows are written once with their flags, so the check against the hotels runs once.
    """
    store.overwrite(FLAGGED_REVIEWS, quality.review_flags(review_sheet, hotel_sheet))
    clean, bad = quality.split_flagged(store.read(FLAGGED_REVIEWS))
    return {"quarantined": store.overwrite(REVIEW_QUARANTINE, bad),
            "loaded": store.overwrite(REVIEWS, conform_reviews(clean, run_ts))}
