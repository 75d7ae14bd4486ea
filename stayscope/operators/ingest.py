"""Conforming raw spreadsheet rows to the typed hotel and review tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope import schemas
from stayscope.functions import created_date, decimal_or_null, stay_date
from stayscope.functions.parsing import instant

SOURCE_TAG = "excel"


def normalize_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Trim header names, then rename mapped ones; others pass through unchanged."""
    trimmed = df.toDF(*[c.strip() for c in df.columns])
    present = {k: v for k, v in mapping.items() if k in trimmed.columns}
    return trimmed.withColumnsRenamed(present)


def _ts(run_ts: dt.datetime):
    return instant(run_ts)


def conform_hotels(raw: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Hotel workbook rows to the hotel table: one row per input row, ids untouched."""
    df = normalize_columns(raw, schemas.HOTEL_HEADERS)
    for c in schemas.HOTEL_HEADERS.values():
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return df.select(
        F.col("hotel_id").cast("string").alias("hotel_id"),
        F.col("name").cast("string").alias("name"),
        F.col("parent_geo").cast("string").alias("parent_geo"),
        F.col("parent_geo_id").cast("string").alias("parent_geo_id"),
        decimal_or_null(F.col("latitude").cast("string")).alias("latitude"),
        decimal_or_null(F.col("longitude").cast("string")).alias("longitude"),
        F.lit(None).cast("double").alias("average_rating"),
        F.lit(None).cast("bigint").alias("review_count"),
        F.lit(SOURCE_TAG).alias("source"),
        _ts(run_ts).alias("created_at"),
        _ts(run_ts).alias("last_updated"),
    )


def conform_reviews(raw: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Review workbook rows to the review table: dates parsed, ingest time stamped."""
    df = normalize_columns(raw, schemas.REVIEW_HEADERS)
    for f in schemas.REVIEWS.fields:
        if f.name not in df.columns and f.name not in ("sentiment_score", "ingested_at"):
            df = df.withColumn(f.name, F.lit(None).cast("string"))
    cols = []
    for f in schemas.REVIEWS.fields:
        if f.name == "created_date":
            cols.append(created_date(F.col("created_date").cast("string")).alias(f.name))
        elif f.name == "stay_date":
            cols.append(stay_date(F.col("stay_date").cast("string")).alias(f.name))
        elif f.name == "sentiment_score":
            cols.append(F.lit(None).cast("double").alias(f.name))
        elif f.name == "ingested_at":
            cols.append(_ts(run_ts).alias(f.name))
        elif f.dataType.typeName() == "long":
            cols.append(F.col(f.name).try_cast("bigint").alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(*cols)


def scorable_reviews(reviews: DataFrame, filter_null: bool = True) -> DataFrame:
    """Reviews the scorer works on: those with text (empty text stays)."""
    df = reviews.select("review_id", "hotel_id", "language", "text", "rating", "created_date")
    return df.where(F.col("text").isNotNull()) if filter_null else df


def trial_batch(reviews: DataFrame, n: int = 500) -> DataFrame:
    """Scorable rows whose id is among the ``n`` smallest distinct ids.

    The id list is a bounded top-n (``TakeOrderedAndProject``), so joining it
    back by broadcast has a proven size bound of ``n`` rows.
    """
    scorable = scorable_reviews(reviews)
    ids = (scorable.where(F.col("review_id").isNotNull()).select("review_id").distinct()
           .orderBy("review_id").limit(n))
    return scorable.join(F.broadcast(ids), "review_id", "left_semi")


def enrichable_hotels(hotels: DataFrame, limit: int | None = None) -> DataFrame:
    """Hotel rows the photo search can use: id and name present.

    ``limit`` keeps the first rows by hotel id (a trial run); it is a bounded
    top-n, never a sample.
    """
    out = (hotels.select("hotel_id", "name", "parent_geo")
           .where(F.col("hotel_id").isNotNull() & F.col("name").isNotNull()))
    return out.orderBy("hotel_id", "name", "parent_geo").limit(limit) if limit else out
