"""Per-hotel tables of live reviews maintained as the feed stream advances.

Each review's newest event is kept as what it adds to the table, without its text. When a
micro-batch brings a newer one, the old contribution is taken off and the new one added, in the
buckets of the hotels concerned. Newest events and sums change together, so a micro-batch that is
replayed after a crash finds nothing newer and adds nothing twice.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.functions import language_code, origin_label
from stayscope.sources.warehouse import Warehouse
from stayscope.streaming.feed_jobs import BUCKETS, FeedPaths, newer_events, read_feed, run_query, start_newest


class Tally(NamedTuple):
    """A table of sums: what it groups by, and what a live review adds to each sum (never null).

    A row whose first sum is zero stands for no review.
    """

    name: str
    keys: dict[str, Column]
    sums: dict[str, Column]


def _hotel_tally() -> Tally:
    rating = F.col("rating")
    return Tally("hotel_counts", {"hotel_id": F.col("hotel_id")},
                 {"live": F.lit(1).cast("long"), "rated": rating.isNotNull().cast("long"),
                  "rating_sum": F.coalesce(rating, F.lit(0).cast("long"))})


def _origin_tally() -> Tally:
    label = origin_label(language_code("language"))
    return Tally("origin_counts", {"hotel_id": F.col("hotel_id"), "country_label": label},
                 {"reviews": label.isNotNull().cast("long")})


def _differences(newer: DataFrame, tally: Tally) -> DataFrame:
    """What newer events change in the sums: their own values less those of the events before."""
    added = newer.select(*tally.keys, *tally.sums)
    taken = newer.where("old_feed_id is not null").select(
        *[F.col(f"old_{k}").alias(k) for k in tally.keys], *[(-F.col(f"old_{s}")).alias(s) for s in tally.sums])
    return _summed(added.unionByName(taken), tally).where(" or ".join(f"{s} <> 0" for s in tally.sums))


def _summed(rows: DataFrame, tally: Tally) -> DataFrame:
    return rows.groupBy(*tally.keys).agg(*[F.sum(s).alias(s) for s in tally.sums])


def _maintain(spark: SparkSession, source: str, paths: FeedPaths, tally: Tally,
              files_per_batch: int | None, max_batches: int | None) -> None:
    columns = [*tally.keys, *tally.sums]

    def fold(batch: DataFrame, batch_id: int) -> None:
        change = Warehouse(batch.sparkSession, paths.root).change()
        events = batch.select("review_id", "arrived_at", "feed_id", *[c.alias(k) for k, c in tally.keys.items()], *[
            F.when(F.col("deleted"), 0).otherwise(c).alias(s) for s, c in tally.sums.items()])
        if tally.name not in change.relations:
            start_newest(change, events, columns)
            change.replace(tally.name, batch.sparkSession.createDataFrame([], events.select(*columns).schema),
                           by=["hotel_id"], buckets=BUCKETS)
        differences = _differences(newer_events(change, events, columns), tally)
        touched = change.touched(tally.name, differences)
        sums = _summed(change.read(tally.name, touched).unionByName(differences), tally)
        change.replace_buckets(tally.name, sums.where(F.col(next(iter(tally.sums))) > 0), touched)
        change.commit()

    run_query(read_feed(spark, source, files_per_batch).writeStream.foreachBatch(fold).option(
        "checkpointLocation", f"{paths.checkpoint}/{tally.name}"), max_batches is None, max_batches)


def run_hotel_counts(spark: SparkSession, source: str, paths: FeedPaths,
                     files_per_batch: int | None = None, max_batches: int | None = None) -> None:
    """Advance the per-hotel table through the feed (or ``max_batches`` micro-batches)."""
    _maintain(spark, source, paths, _hotel_tally(), files_per_batch, max_batches)


def current_hotel_counts(spark: SparkSession, paths: FeedPaths) -> DataFrame:
    """The newest per-hotel table: hotels with live reviews, rated ones and mean rating."""
    return Warehouse(spark, paths.root).read(_hotel_tally().name).select(
        "hotel_id", F.col("live").alias("live_reviews"), "rated",
        F.try_divide(F.col("rating_sum"), F.col("rated")).alias("average_rating"))


def run_origin_counts(spark: SparkSession, source: str, paths: FeedPaths,
                      files_per_batch: int | None = None, max_batches: int | None = None) -> None:
    """Advance the per-(hotel, origin) table of live reviews through the feed."""
    _maintain(spark, source, paths, _origin_tally(), files_per_batch, max_batches)


def current_origin_counts(spark: SparkSession, paths: FeedPaths) -> DataFrame:
    """The newest per-(hotel, origin) table, without pairs that have no live review."""
    return Warehouse(spark, paths.root).read(_origin_tally().name)
