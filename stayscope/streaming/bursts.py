"""Hotels that get several poor ratings in quick succession, reported while the feed runs.

Poor events and the bursts that they form are kept in buckets by hotel. A micro-batch adds its
events to the buckets of their hotels and forms the bursts there anew. So a late event counts at
its own time, can join two bursts into one, and repeated or replayed events change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayscope.session import stored
from stayscope.sources.warehouse import Warehouse
from stayscope.streaming.feed_jobs import read_feed, run_query

POOR_RATING = 2
QUIET_DAYS = 7
LEAST_REVIEWS = 3
EVENTS, BURSTS = "poor_events", "rating_bursts"
BUCKETS = 64


def poor_events(events: DataFrame) -> DataFrame:
    """(feed_id, hotel_id, review_id, arrived_at) of new poor ratings."""
    return events.where((F.col("rating") <= POOR_RATING) & F.col("hotel_id").isNotNull() & ~F.col("deleted")).select(
        "feed_id", "hotel_id", "review_id", "arrived_at")


def rating_bursts(poor: DataFrame) -> DataFrame:
    """Runs of a hotel's poor ratings without a quiet week between them, from three reviews on."""
    in_order = Window.partitionBy("hotel_id").orderBy("arrived_at", "feed_id")
    before = F.lag("arrived_at").over(in_order)
    quiet = F.unix_micros("arrived_at") - F.unix_micros(before) >= QUIET_DAYS * 86_400_000_000
    numbered = poor.withColumn("starts", F.coalesce(quiet.cast("int"), F.lit(1))).withColumn(
        "burst", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("hotel_id", "burst").agg(
        F.min("arrived_at").alias("first_at"), F.max("arrived_at").alias("last_at"),
        F.count_distinct("review_id").alias("reviews")).where(F.col("reviews") >= LEAST_REVIEWS).drop("burst")


def add_events(warehouse: Warehouse, events: DataFrame) -> None:
    """Bring the bursts of the hotels in ``events`` up to date."""
    change = warehouse.change()
    fresh = stored(poor_events(events), "poor-events")
    if EVENTS not in change.relations:
        change.replace(EVENTS, fresh.limit(0), by=["hotel_id"], buckets=BUCKETS)
        change.replace(BURSTS, rating_bursts(fresh.limit(0)), by=["hotel_id"], buckets=BUCKETS)
    touched = change.touched(EVENTS, fresh)
    change.replace_buckets(EVENTS, change.read(EVENTS, touched).unionByName(fresh).dropDuplicates(["feed_id"]), touched)
    change.replace_buckets(BURSTS, rating_bursts(change.read(EVENTS, touched)), touched)
    change.commit()


def run_bursts(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None,
               max_batches: int | None = None) -> None:
    """Report bursts over the feed, or ``max_batches`` micro-batches of it; a later run goes on from there."""
    def add(batch: DataFrame, batch_id: int) -> None:
        add_events(Warehouse(batch.sparkSession, root), batch)

    run_query(read_feed(spark, source, files_per_batch).writeStream.foreachBatch(add).option(
        "checkpointLocation", f"{root}/progress"), max_batches is None, max_batches)
