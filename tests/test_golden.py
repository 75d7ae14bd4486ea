"""Hand-derived cases: Vietnamese scores, metrics, dashboard filling, photo fallback, merges."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from stayscope.operators import  metrics
from stayscope.operators.ingest import conform_hotels

VI_CASES = [
    ("tốt", 20, 0.667), ("TỐT!!!", 20, 0.667), ("ồn ồn", -18, -0.6), ("không tốt", 10, 0.333),
    ("không hài lòng", -10, -0.333), ("thân-thiện", 12, 0.4), ("tuyệt vời", 39, 1.0),
    ("Phòng bẩn, ồn!", -36, -1.0), ("nguồn", -6, -0.2), ("chậm_chạp", -5, -0.167),
    ("đẹp nhưng đắt", 0, 0.0), ("tốt, rõ ràng, đắt", 9, 0.3),
    (None, 0, 0.0), ("", 0, 0.0), ("   ", 0, 0.0), ("tốt", 20, 0.667),
]


@pytest.fixture()
def golden(spark):
    # Hotels, reviews and photos below are made up for the test.
    hotels = spark.createDataFrame(
        [("h1", "A", "10.7769004", "106"), ("h2", "A", "n/a", "106.5"), ("h3", "A", "10.5", "106.25"),
         ("h4", "B", "21", "105.85"), ("h5", None, "16", "108"), ("h6", None, "12", "109")],
        "locationId string, parentGeo string, latitude string, longitude string")
    hotels = conform_hotels(hotels.withColumn("name", F.col("locationId")), dt.datetime(2025, 1, 1))
    reviews = spark.createDataFrame(
        [("r1", "h1", 5, 0.9), ("r2", "h1", 4, 0.3), ("r3", "h1", None, -0.6), (None, "h1", 5, None),
         ("r5", "h2", 2, None), ("r6", "h6", 4, -0.5), ("r7", "h9", 3, 0.0), ("r8", None, 1, 0.5)],
        "review_id string, hotel_id string, rating long, score double")
    photo_rows = spark.createDataFrame(
        [("h1", None, 99), ("h1", "b", 7), ("h1", "a", 7), ("h2", "c", None), ("h3", None, 1)],
        "hotel_id string, url_regular string, likes long")
    return hotels, reviews, photo_rows


def test_three_metric_definitions_differ(golden):
    _, reviews, _ = golden
    summary = {r.hotel_id: r for r in metrics.rating_summary(reviews).collect()}
    rated = {r.hotel_id: r for r in metrics.rated_review_metrics(reviews).collect()}
    full = {r.hotel_id: r for r in metrics.review_metrics(reviews).collect()}
    assert (summary["h1"].review_count, summary["h1"].average_rating) == (3, 4.67)
    assert rated["h1"].review_count == 3 and rated["h1"].average_sentiment == pytest.approx(0.6)
    assert rated["h1"].positive_ratio == pytest.approx(1 / 3)
    assert full["h1"].review_count == 4 and full["h1"].average_sentiment == pytest.approx(0.2)
    assert full["h1"].positive_ratio == pytest.approx(0.25)
    assert None in full and None not in summary


def _response(query, status, n_results, fetched="2025-06-01 00:00:00", rid=1):
    """A stored search response made up for the test."""
    results = ",".join(f'{{"id": "{query}-{i}", "likes": {i}, "urls": {{"regular": "u{i}"}}}}'
                       for i in range(n_results))
    return (rid, query, status, f'{{"total": {n_results}, "results": [{results}]}}',
            dt.datetime.fromisoformat(fetched))


def test_trend_grain_and_trial_limit(spark, sf_small):
    from stayscope.operators import reviews as rv
    from stayscope.operators.ingest import enrichable_hotels
    from stayscope.plans.common import scored_sheet
    scored = scored_sheet(spark, sf_small)
    monthly = rv.review_trend(scored)
    yearly = rv.review_trend(scored, grain="year")
    assert "period" in yearly.columns and "month" in monthly.columns
    assert yearly.agg(F.sum("reviews")).collect()[0][0] == monthly.agg(F.sum("reviews")).collect()[0][0]
    hotels = spark.read.parquet(f"{sf_small}/hotel_sheet.parquet").select(
        F.col("locationId").alias("hotel_id"), "name", F.col("parentGeo").alias("parent_geo"))
    first = enrichable_hotels(hotels, limit=1).collect()
    smallest = enrichable_hotels(hotels).orderBy("hotel_id", "name").first()
    assert len(first) == 1 and first[0].hotel_id == smallest.hotel_id
