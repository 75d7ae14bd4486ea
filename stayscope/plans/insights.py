"""Named queries that look beyond single tables: places, words, authors, models and time.

Like all named queries, each takes (spark, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.functions import is_blank, language_code, normalize_text
from stayscope.operators import (en_sentiment, feed, history, nearby, photos, pseudonyms, reviews, sentiment_model,
                                 words)
from stayscope.operators.vi_sentiment import VI_LEXICON_TENTHS
from stayscope.plans.common import scored_sheet, table
from stayscope.session import fresh_folder
from stayscope.sources.sinks import TableStore

SHARED_REVIEWS = "shared_reviews"
REVIEW_VERSIONS = "review_versions"
REVIEW_CUBE = "review_cube"
GALLERY_VIEW = "hotel_gallery_view"


def nearby_hotels(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five nearest other hotels of every hotel with a readable place."""
    return nearby.nearby_hotels(nearby.hotel_places(table(spark, data_dir, "hotel_sheet")), k)


def sentiment_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on star ratings, store the model, and score every review with text by the stored one.

    Reviews whose id ends in 0 or 5 take no part in the training, so they can judge the scores.
    """
    sheet = table(spark, data_dir, "review_sheet").select(F.col("id").alias("review_id"), "rating", "text")
    path = fresh_folder(spark, "sentiment-model") + "/model"
    sentiment_model.fit_sentiment(sheet.where("review_id is not null and not endswith(review_id, '0')"
                                              " and not endswith(review_id, '5')")).write().save(path)
    return sentiment_model.score_sentiment(
        PipelineModel.load(path), sheet.where(~is_blank("text")).select("review_id", "text"))


def review_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of arrival, how late feed events come, to size the state of streaming jobs."""
    return feed.arrival_latency(table(spark, data_dir, "review_feed"))


def hotel_rating_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel and month, the last twelve months' mean rating against the twelve before."""
    return reviews.rating_momentum(table(spark, data_dir, "review_sheet"))


def hotel_distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that set each hotel's reviews apart."""
    return words.distinctive_words(table(spark, data_dir, "review_sheet"), hotel_col="locationId")


def aspect_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel, guests' mean rating of each aspect such as rooms or service."""
    return reviews.aspect_ratings(table(spark, data_dir, "review_sheet"))


def anonymized_reviews(spark: SparkSession, data_dir: str, secret: bytes | None = None) -> DataFrame:
    """Write the reviews with pseudonyms for their authors to a table that can be shared."""
    store = TableStore(spark, fresh_folder(spark, "shared-reviews"))
    store.overwrite(SHARED_REVIEWS, pseudonyms.anonymized_reviews(table(spark, data_dir, "review_sheet"), secret))
    return store.read(SHARED_REVIEWS)


def en_sentiment_golden(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed English score of every review text."""
    sheet = table(spark, data_dir, "review_sheet").select(F.col("id").alias("review_id"), "text").where("text is not null")
    return en_sentiment.fixed_en_sentiment(sheet, "text", table(spark, data_dir, "en_lexicon"))


def hotel_photo_gallery_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three best distinct photos of each dashboard hotel as the gallery view."""
    hotels = table(spark, data_dir, "hotel_sheet").select(F.col("locationId").alias("hotel_id"))
    store = TableStore(spark, fresh_folder(spark, "gallery"))
    return store.publish_view(GALLERY_VIEW, photos.best_photos(hotels, table(spark, data_dir, "photo_rows")))


def review_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each review, from the table and its change feed, with the time it held."""
    sheet = feed.review_table_from_sheet(table(spark, data_dir, "review_sheet"))
    store = TableStore(spark, fresh_folder(spark, "review-history"))
    store.overwrite(REVIEW_VERSIONS, history.review_versions(sheet, table(spark, data_dir, "review_feed")))
    return store.read(REVIEW_VERSIONS)


def review_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write review figures by city, origin and month with all subtotals as a table."""
    store = TableStore(spark, fresh_folder(spark, "review-cube"))
    store.overwrite(REVIEW_CUBE, reviews.review_cube(scored_sheet(spark, data_dir), table(spark, data_dir, "hotel_sheet")))
    return store.read(REVIEW_CUBE)


def lexicon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telling words and phrases that neither the Vietnamese nor the English lexicon has."""
    code = language_code("language")
    lexicon = F.when(code.startswith("vi"), "vi").when(code.startswith("en"), "en")
    vietnamese = spark.createDataFrame([("vi", term) for term in VI_LEXICON_TENTHS], "lexicon string, term string")
    english = table(spark, data_dir, "en_lexicon").select(F.lit("en").alias("lexicon"), normalize_text("term").alias("term"))
    return words.lexicon_candidates(table(spark, data_dir, "review_sheet").select(lexicon.alias("lexicon"), "rating", "text"),
                                    vietnamese.unionByName(english))
