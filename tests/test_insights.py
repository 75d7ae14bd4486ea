"""Places around the globe, odd JSON, pseudonyms, late events and the stored sentiment model."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from stayscope.operators.feed import arrival_latency
from stayscope.operators.nearby import EARTH_METRES, nearby_hotels
from stayscope.operators.pseudonyms import anonymized_reviews
from stayscope.operators.reviews import aspect_ratings, rating_momentum
from stayscope.operators.sentiment_model import fit_sentiment, score_sentiment


def metres(a, b) -> int:
    half = (math.sin(math.radians(a[0] - b[0]) / 2) ** 2 + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0]))
            * math.sin(math.radians(a[1] - b[1]) / 2) ** 2)
    return math.floor(2 * EARTH_METRES * math.asin(math.sqrt(min(1, half))) + 0.5)


def test_nearest_hotels_anywhere_on_the_globe(spark):
    rng = random.Random(3)
    spots = [(90.0, 0.0), (90.0, 120.0), (-90.0, 5.0), (0.0, 180.0), (0.0, -180.0), (0.01, -179.99), (0.0, 179.98)]
    spots += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    spots += [(21.03 + rng.gauss(0, 0.00002), 105.85 + rng.gauss(0, 0.00002)) for _ in range(80)]
    spots += [(21.03, 105.85)] * 40
    places = {f"h{i}": spot for i, spot in enumerate(spots)}
    rows = spark.createDataFrame([(i, *spot) for i, spot in places.items()], "hotel_id string, latitude double, longitude double")
    got = {}
    for r in nearby_hotels(rows).orderBy("hotel_id", "rank").collect():
        got.setdefault(r["hotel_id"], []).append((r["distance_m"], r["neighbour_id"]))
    assert got == {i: sorted((metres(a, b), j) for j, b in places.items() if j != i)[:5] for i, a in places.items()}
    few = nearby_hotels(rows.where("hotel_id in ('h0', 'h2', 'h3')")).collect()
    assert len(few) == 6 and nearby_hotels(rows.limit(0)).count() == nearby_hotels(rows.limit(1)).count() == 0


def test_no_side_of_the_neighbour_search_is_sent_to_every_executor(spark):
    spots = [(f"h{i}", 21.0 + i % 20 / 100, 105.0 + i // 20 / 100) for i in range(200)]
    plan = nearby_hotels(spark.createDataFrame(spots, "hotel_id string, latitude double, longitude double"))
    assert "Broadcast" not in plan._jdf.queryExecution().executedPlan().toString()


def test_odd_items_cost_only_themselves(spark):
    texts = ['[{"type":"a","rating":3},"x",3,null,{"type":5,"rating":3},{"type":"a","rating":"4"},{"type":"a","rating":4.5}]',
             '{"type":"a","rating":1}', "[]", '[{"type":"a","rating":1}] x', '[{"type":"a","rating":1}]]', None, "",
             ' [{"type":"a","rating":1e1,"rating":6}] ', '["{\\"type\\":\\"a\\",\\"rating\\":1}"]', '[{"type":"a","rating":NaN}]',
             '[{"type":"a","rating":true}]', '[{"rating":1}, {"type":"A","rating":2}]', "[" * 100_000]
    rows = spark.createDataFrame([("h", t) for t in texts] + [(None, texts[0])], "locationId string, additionalRatings string")
    assert {(r["aspect"], r["ratings"], r["average_rating"]) for r in aspect_ratings(rows).collect()} == {
        ("a", 3, 4.5), ("A", 1, 2.0)}


def test_pseudonyms_need_the_secret(spark):
    columns = "id,locationId,userId,username,language,rating,createdDate,helpfulVotes,title,text,tripType".split(",")
    users = ["u1", "u1", " u1", "U1", "", None]
    sheet = spark.createDataFrame([tuple(user if c == "userId" else "x" for c in columns) for user in users],
                                  ", ".join(f"{c} string" for c in columns)).coalesce(1)
    secret = b"made up for this test"
    shared = anonymized_reviews(sheet, secret)
    keys = [r["reviewer_key"] for r in shared.collect()]
    assert keys[0] == keys[1] and len(set(keys)) == 5 and keys[5] is None and not set(keys) & set(users[:5])
    assert keys == [r["reviewer_key"] for r in anonymized_reviews(sheet, secret).collect()]
    assert not set(keys[:5]) & {r["reviewer_key"] for r in anonymized_reviews(sheet).collect()}
    plan = shared._jdf.queryExecution().toString()
    assert secret.decode() not in plan and secret.hex() not in plan.lower()
    assert not {"id", "userId", "username"} & set(shared.columns)


def test_lateness_counts_the_whole_feed_before_an_event(spark):
    start = dt.datetime(2025, 7, 1)
    hours = [0, 5, 1, 9, 8.5, 2, 2]
    rows = [(i, start + dt.timedelta(hours=h)) for i, h in enumerate(hours)] + [(2, start + dt.timedelta(hours=1))]
    got = {r["window_start"].hour: tuple(r)[1:] for r in arrival_latency(
        spark.createDataFrame(rows[::-1], "feed_id long, arrived_at timestamp")).collect()}
    assert got == {0: (1, 0, 0, 0), 5: (1, 0, 0, 0), 1: (1, 1, 14400, 14400), 9: (1, 0, 0, 0), 8: (1, 1, 1800, 1800),
                   2: (2, 2, 25200, 25200)}


def test_months_without_ratings_are_there(spark):
    rows = [("h", 5, "2020-01-31"), ("h", 3, "2020-01-01"), ("h", 1, "2021-03-05"), ("h", 2, "no date"), (None, 1, "2020-01-01")]
    got = rating_momentum(spark.createDataFrame(rows, "locationId string, rating long, createdDate string")).orderBy("month").collect()
    assert len(got) == 15 and got[0]["month"] == dt.date(2020, 1, 1)
    assert tuple(got[0])[2:] == (2, 4.0, None, None) and tuple(got[12])[2:] == (0, None, 4.0, None)
    assert tuple(got[14])[2:] == (1, 1.0, 4.0, -3.0)


def test_stored_model_orders_texts(spark, tmp_path):
    good, bad = ["phòng sạch đẹp", "lovely quiet room"], ["phòng bẩn ồn", "awful noisy room"]
    rows = [(t, 5) for t in good * 8] + [(t, 1) for t in bad * 8] + [(None, 5), ("", 1), ("lovely", None)]
    reviews = spark.createDataFrame(rows, "text string, rating long")
    fit_sentiment(reviews).write().save(f"{tmp_path}/model")
    scored = score_sentiment(PipelineModel.load(f"{tmp_path}/model"), reviews.withColumn("__n", F.lit(1)))
    scores = {r["text"]: r["model_score"] for r in scored.collect()}
    assert scored.columns == ["text", "rating", "__n", "model_score"] and len(scores) == 7
    assert min(scores[t] for t in good) > 0 > max(scores[t] for t in bad) and all(-1 <= s <= 1 for s in scores.values())
