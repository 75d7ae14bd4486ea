"""Streaming jobs: results equal the batch merge whatever the batches, stops and restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from stayscope.operators import feed
from stayscope.streaming import feed_jobs as fj

from compare import rows_of_spark


def _split_feed(spark, data_dir, parts):
    """The feed cut into ``parts`` files, newest events first, so late events come later."""
    folder = tempfile.mkdtemp(prefix="feed-split-")
    events = spark.read.parquet(os.path.join(data_dir, "review_feed.parquet"))
    ranked = events.withColumn("__part", F.pmod(F.col("feed_id") * 7919, F.lit(parts)))
    for p in range(parts):
        (ranked.where(F.col("__part") == p).drop("__part")
         .coalesce(1).write.parquet(os.path.join(folder, f"part={p:02d}-src")))
    landing = os.path.join(folder, "landing")
    os.makedirs(landing)
    for p in range(parts):
        src = os.path.join(folder, f"part={p:02d}-src")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(landing, f"{p:02d}-{name}"))
    return landing, events


def test_winners_survive_restarts(spark, sf_mid):
    landing, events = _split_feed(spark, sf_mid, 5)
    paths = fj.FeedPaths(tempfile.mkdtemp(prefix="feed-state-"))
    fj.run_winners(spark, landing, paths, files_per_batch=1, max_batches=2)
    fj.run_winners(spark, landing, paths, files_per_batch=1, max_batches=4)
    fj.run_winners(spark, landing, paths, files_per_batch=2)
    streamed = feed.hotel_review_counts(fj.current_winners(spark, paths))
    batch = feed.hotel_review_counts(feed.feed_winners(events))
    assert rows_of_spark(streamed, batch.columns) == rows_of_spark(batch, batch.columns)
    vi_stream = feed.live_vi_scores(fj.current_winners(spark, paths))
    vi_batch = feed.live_vi_scores(feed.feed_winners(events))
    assert rows_of_spark(vi_stream, vi_batch.columns) == rows_of_spark(vi_batch, vi_batch.columns)


def test_events_counted_once_across_restarts(spark, sf_mid):
    landing, events = _split_feed(spark, sf_mid, 4)
    paths = fj.FeedPaths(tempfile.mkdtemp(prefix="feed-events-"))
    fj.run_events(spark, landing, paths, files_per_batch=1, max_batches=1)
    fj.run_events(spark, landing, paths, files_per_batch=1)
    streamed = feed.hourly_arrivals(fj.logged_events(spark, paths))
    batch = feed.hourly_arrivals(events)
    assert rows_of_spark(streamed, batch.columns) == rows_of_spark(batch, batch.columns)


def test_hotel_table_advances_per_batch_and_survives_restarts(spark, sf_mid):
    from stayscope.streaming import hotel_counts
    landing, events = _split_feed(spark, sf_mid, 5)
    paths = fj.FeedPaths(tempfile.mkdtemp(prefix="feed-hotels-"))
    hotel_counts.run_hotel_counts(spark, landing, paths, files_per_batch=1, max_batches=2)
    hotel_counts.run_hotel_counts(spark, landing, paths, files_per_batch=1)
    streamed = hotel_counts.current_hotel_counts(spark, paths)
    batch = feed.hotel_review_counts(feed.feed_winners(events))
    assert rows_of_spark(streamed, batch.columns) == rows_of_spark(batch, batch.columns)


def test_origin_table_survives_restarts(spark, sf_mid):
    from stayscope.streaming import hotel_counts
    landing, events = _split_feed(spark, sf_mid, 4)
    paths = fj.FeedPaths(tempfile.mkdtemp(prefix="feed-origins-"))
    hotel_counts.run_origin_counts(spark, landing, paths, files_per_batch=1, max_batches=1)
    hotel_counts.run_origin_counts(spark, landing, paths, files_per_batch=2)
    streamed = hotel_counts.current_origin_counts(spark, paths)
    batch = feed.live_origin_counts(feed.feed_winners(events))
    assert rows_of_spark(streamed, batch.columns) == rows_of_spark(batch, batch.columns)


def test_review_table_is_merged_per_batch_and_survives_restarts(spark, sf_small):
    landing, events = _split_feed(spark, sf_small, 4)
    sheet = feed.review_table_from_sheet(spark.read.parquet(os.path.join(sf_small, "review_sheet.parquet")))
    paths = fj.FeedPaths(tempfile.mkdtemp(prefix="feed-merge-"))
    base = feed.with_feed_columns(sheet)
    fj.run_merge(spark, landing, paths, base, feed.merge_feed, files_per_batch=1, max_batches=2)
    assert feed.live_reviews(fj.merged_table(spark, paths)).where("applied_feed_id is not null").count() > 0
    fj.run_merge(spark, landing, paths, base, feed.merge_feed, files_per_batch=1)
    streamed = feed.live_reviews(fj.merged_table(spark, paths))
    batch = feed.apply_feed(sheet, feed.feed_winners(events))
    assert rows_of_spark(streamed, batch.columns) == rows_of_spark(batch, batch.columns)


def test_a_deleted_review_comes_back_with_its_other_columns(spark):
    # Made-up events: the review is deleted, then written again.
    review = spark.createDataFrame(
        [("r", "h", "u", 3, "en", "old", "2025-01-01")],
        "review_id string, hotel_id string, user_id string, rating long, language string, text string,"
        " created_date_raw string")
    event = ("review_id string, feed_id long, deleted boolean, hotel_id string, rating long, language string,"
             " text string")
    delete = spark.createDataFrame([("r", 1, True, None, None, None, None)], event)
    again = spark.createDataFrame([("r", 2, False, "h", 5, "en", "new")], event)
    deleted = feed.merge_feed(feed.with_feed_columns(review), delete)
    assert feed.live_reviews(deleted).count() == 0
    back = feed.live_reviews(feed.merge_feed(deleted, again)).collect()
    assert [tuple(r) for r in back] == [("r", "h", "u", 5, "en", "new", "2025-01-01", 2)]


def test_vi_scores_and_hourly_counts_are_kept_per_batch(spark, sf_small):
    landing, events = _split_feed(spark, sf_small, 3)
    scores, hours = (fj.FeedPaths(tempfile.mkdtemp(prefix="feed-kept-")) for _ in range(2))
    empty = spark.createDataFrame([], feed.VI_SCORES)
    fj.run_merge(spark, landing, scores, empty, feed.merge_vi_scores, files_per_batch=1, max_batches=1)
    fj.run_merge(spark, landing, scores, empty, feed.merge_vi_scores, files_per_batch=1)
    fj.run_hourly(spark, landing, hours, files_per_batch=1, max_batches=1)
    fj.run_hourly(spark, landing, hours, files_per_batch=1)
    for paths, batch in ((scores, feed.live_vi_scores(feed.feed_winners(events))),
                         (hours, feed.hourly_arrivals(events))):
        assert rows_of_spark(fj.merged_table(spark, paths), batch.columns) == rows_of_spark(batch, batch.columns)
