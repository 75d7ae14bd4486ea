"""Shared inputs of the named queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.operators.ingest import conform_hotels
from stayscope.operators.metrics import attach_scores
from stayscope.sources.tables import load_table

# Fixed run time, so repeated runs stamp identical audit columns.
RUN_TS = dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load_table(spark, data_dir, name)


def hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conformed hotel table from the hotel workbook rows."""
    return conform_hotels(table(spark, data_dir, "hotel_sheet"), RUN_TS)


def scored_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw review rows with ``score`` from the stored sentiment scores."""
    reviews = table(spark, data_dir, "review_sheet")
    return attach_scores(reviews, table(spark, data_dir, "review_scores"), id_col="id")


def scored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows as (hotel_id, rating, score) for the metric definitions."""
    return scored_sheet(spark, data_dir).select(
        F.col("locationId").alias("hotel_id"), "rating", "score")


def hotel_search_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel rows with the columns the photo search uses."""
    return table(spark, data_dir, "hotel_sheet").select(
        F.col("locationId").alias("hotel_id"), "name", F.col("parentGeo").alias("parent_geo"))
