"""The fixed English score and versions of reviews, by hand-made cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from stayscope.operators.history import review_versions, reviews_as_of

TERMS = {"good": 2.0, "bad": -2.0, "not bad": 1.0, ":)": 1.5}


def scaled(total: float) -> float:
    return round(total / math.sqrt(total * total + 15), 3)


def test_reviews_as_of_a_moment(spark):
    def day(n: int) -> dt.datetime:
        return dt.datetime(2025, 7, n)

    sheet = spark.createDataFrame([("a", "h", 1, "en", "old"), (None, "h", 1, "en", "no id")],
                                  "review_id string, hotel_id string, rating long, language string, text string")
    events = [(3, day(9), "a", "h", None, None, None, True), (1, day(3), "a", "h", 2, "en", "new", False),
              (4, day(5), "a", "h", 3, "en", "late", False), (4, day(5), "a", "h", 3, "en", "late", False)]
    versions = review_versions(sheet, spark.createDataFrame(
        events, "feed_id long, arrived_at timestamp, review_id string, hotel_id string, rating long, language string,"
                " text string, deleted boolean"))
    held = {n: sorted(r["text"] for r in reviews_as_of(versions, day(n)).collect()) for n in (1, 3, 4, 5, 9)}
    assert held == {1: ["no id", "old"], 3: ["new", "no id"], 4: ["new", "no id"], 5: ["late", "no id"], 9: ["no id"]}
