"""Streaming jobs over the review change feed.

Every job reads the feed folder as a file stream and keeps its progress and
state in a checkpoint location, so it can be stopped at any point and
restarted from the checkpoint; the final tables do not depend on how the
feed was cut into micro-batches.

* The winner job keeps one state row per review id: a streaming aggregate of
  ``max(struct(arrived_at, feed_id, ...))``. In update mode each micro-batch
  emits the current winner of the ids it touched; a late event that loses
  leaves the winner unchanged. ``foreachBatch`` writes those rows to a change
  log folder named by the batch id with mode ``overwrite``, so a batch that
  is replayed after a crash rewrites the same folder instead of appending
  twice (idempotent sink).
* The merge job keeps a table current, the review table or Vietnamese scores, in
  buckets of a warehouse. Beside it stands which event each review was last changed
  by, so late, repeated and replayed events change nothing and need no other state.
* The hourly job keeps the distinct events in buckets by day of arrival and recounts
  only the buckets that a micro-batch has events of.
* The event job de-duplicates feed ids in state (``dropDuplicates`` without a
  watermark, since no event may be dropped however late) and logs distinct
  events per batch the same idempotent way; the dead-letter job logs faulty events.

Other state lives in RocksDB when the session uses its provider, so large id sets
spill to local disk and are snapshotted into the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope import schemas
from stayscope.operators import feed
from stayscope.session import stored
from stayscope.sources.warehouse import Change, Warehouse

#: The relation that a merging job keeps, and which event each review in it was last changed by.
TABLE, NEWEST = "current", "newest_events"
#: Buckets of a relation with one row per review, unless the table to start from needs more.
BUCKETS = 32
BUCKET_ROWS = 200_000
#: Distinct events by day of arrival; a micro-batch has events of few days.
EVENTS = "events_by_day"
DAY_BUCKETS = 366


@dataclass
class FeedPaths:
    """Where a feed job keeps its checkpoint and output logs (a shared folder)."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def changes(self) -> str:
        return f"{self.root}/winner_changes"

    @property
    def events(self) -> str:
        return f"{self.root}/events"

    @property
    def dead_letter(self) -> str:
        return f"{self.root}/dead_letter"


def read_feed(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The feed as a stream of Parquet files.

    ``source`` is a folder that new feed files land in, or a single Parquet
    file, which is then watched in its parent folder through a name filter.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schemas.REVIEW_FEED)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fs.exists(path) and not fs.getFileStatus(path).isDirectory():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def _write_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def run_query(query_builder, available_now: bool, max_batches: int | None):
    query = query_builder.trigger(availableNow=True).start() if available_now else \
        query_builder.trigger(processingTime="0 seconds").start()
    if max_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and (query.lastProgress is None
                                  or query.lastProgress.get("batchId", -1) + 1 < max_batches):
            query.awaitTermination(0.2)
        query.stop()
    return query


def run_winners(spark: SparkSession, source: str, paths: FeedPaths,
                files_per_batch: int | None = None, max_batches: int | None = None) -> None:
    """Process the feed (or ``max_batches`` micro-batches of it) into the winner change log."""
    winners = read_feed(spark, source, files_per_batch).groupBy("review_id").agg(feed.winner_struct())
    builder = (winners.writeStream.outputMode("update")
               .option("checkpointLocation", f"{paths.checkpoint}/winners")
               .foreachBatch(_write_batch(paths.changes)))
    run_query(builder, max_batches is None, max_batches)


def start_newest(change: Change, events: DataFrame, kept: Iterable[str] = (), buckets: int = BUCKETS) -> None:
    """Make the relation that ``newer_events`` compares with, for events like ``events``."""
    change.replace(NEWEST, events.sparkSession.createDataFrame([], events.select(
        "review_id", "arrived_at", "feed_id", *kept).schema), by=["review_id"], buckets=buckets)


def newer_events(change: Change, events: DataFrame, values: Iterable[str]) -> DataFrame:
    """The newest of ``events`` per review, with ``values``, where it is newer than the one applied before.

    These become the reviews' newest events. What is kept of the event before stands in columns
    that begin with ``old_``, null for reviews without one.
    """
    touched = change.touched(NEWEST, events)
    before = change.read(NEWEST, touched)
    old = before.select("review_id", *[F.col(c).alias(f"old_{c}") for c in before.columns if c != "review_id"])
    newest = events.groupBy("review_id").agg(
        F.max(F.struct("arrived_at", "feed_id", *values)).alias("event")).select("review_id", "event.*")
    later = (F.col("arrived_at") > F.col("old_arrived_at")) | (
        (F.col("arrived_at") == F.col("old_arrived_at")) & (F.col("feed_id") > F.col("old_feed_id")))
    newer = stored(newest.join(old, "review_id", "left").where(F.col("old_feed_id").isNull() | later), "newer-events")
    change.replace_buckets(NEWEST, before.join(newer, "review_id", "left_anti").unionByName(
        newer.select(before.columns)), touched)
    return newer


def run_merge(spark: SparkSession, source: str, paths: FeedPaths, base: DataFrame, merge,
              files_per_batch: int | None = None, max_batches: int | None = None,
              spread_by: Iterable[str] = ()) -> None:
    """Keep a table current: every micro-batch merges its newer events into the buckets they concern.

    ``merge(table, winners)`` returns the new rows of these buckets; ``base`` is the table before
    the first event. Its rows without a review id are spread by the columns ``spread_by``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        change = Warehouse(batch.sparkSession, paths.root).change()
        newer = newer_events(change, batch, feed.WINNER_FIELDS[2:])
        touched = change.touched(TABLE, newer, ["review_id"])
        if touched:
            change.replace_buckets(TABLE, merge(change.read(TABLE, touched), newer), touched)
            change.commit()

    warehouse = Warehouse(spark, paths.root)
    if not warehouse.version():
        buckets = max(BUCKETS, -(-base.count() // BUCKET_ROWS))
        change = warehouse.change()
        change.replace(TABLE, base, by=["review_id", *spread_by], buckets=buckets)
        start_newest(change, spark.createDataFrame([], schemas.REVIEW_FEED), buckets=buckets)
        change.commit()
    run_query(read_feed(spark, source, files_per_batch).writeStream.foreachBatch(write).option(
        "checkpointLocation", f"{paths.checkpoint}/merge"), max_batches is None, max_batches)


def merged_table(spark: SparkSession, paths: FeedPaths) -> DataFrame:
    """The table that ``run_merge`` or ``run_hourly`` keeps, as of the last complete micro-batch."""
    return Warehouse(spark, paths.root).read(TABLE)


def run_hourly(spark: SparkSession, source: str, paths: FeedPaths,
               files_per_batch: int | None = None, max_batches: int | None = None) -> None:
    """Keep the hourly event counts current: a micro-batch recounts the buckets of its events' days.

    The counts themselves are one row an hour, however many events there are.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        change = Warehouse(batch.sparkSession, paths.root).change()
        events = batch.select("feed_id", "review_id", "arrived_at", "deleted",
                              F.expr("unix_seconds(arrived_at) div 86400").alias("day"))
        if EVENTS not in change.relations:
            none = batch.sparkSession.createDataFrame([], events.schema)
            change.replace(EVENTS, none, by=["day"], buckets=DAY_BUCKETS)
            change.replace(TABLE, feed.hourly_arrivals(none))
        touched = change.touched(EVENTS, events)
        change.replace_buckets(EVENTS, change.read(EVENTS, touched).unionByName(events).dropDuplicates(["feed_id"]),
                               touched)
        counts = stored(feed.hourly_arrivals(change.read(EVENTS, touched)), "hourly-counts")
        change.replace(TABLE, change.read(TABLE).join(counts, "window_start", "left_anti").unionByName(counts))
        change.commit()

    run_query(read_feed(spark, source, files_per_batch).writeStream.foreachBatch(write).option(
        "checkpointLocation", f"{paths.checkpoint}/hourly"), max_batches is None, max_batches)


def run_events(spark: SparkSession, source: str, paths: FeedPaths,
               files_per_batch: int | None = None, max_batches: int | None = None) -> None:
    """Process the feed into the log of distinct events (one row per feed_id)."""
    events = read_feed(spark, source, files_per_batch).dropDuplicates(["feed_id"])
    builder = (events.writeStream.outputMode("append")
               .option("checkpointLocation", f"{paths.checkpoint}/events")
               .foreachBatch(_write_batch(paths.events)))
    run_query(builder, max_batches is None, max_batches)


def run_dead_letter(spark: SparkSession, source: str, hotel_sheet: DataFrame, paths: FeedPaths,
                    files_per_batch: int | None = None, max_batches: int | None = None) -> None:
    """Divert faulty events to the dead-letter log while the stream runs.

    The flags come from a stream-static join with the hotel ids; redelivered
    copies are dropped in state first, so each event lands at most once.
    """
    events = read_feed(spark, source, files_per_batch).dropDuplicates(["feed_id"])
    faulty = feed.feed_faults(events, hotel_sheet)
    builder = (faulty.writeStream.outputMode("append")
               .option("checkpointLocation", f"{paths.checkpoint}/dead_letter")
               .foreachBatch(_write_batch(paths.dead_letter)))
    run_query(builder, max_batches is None, max_batches)


def _read_log(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path).drop("batch_id")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


_WINNER_LOG = ("review_id string, w struct<arrived_at:timestamp, feed_id:bigint, deleted:boolean,"
               " hotel_id:string, rating:bigint, language:string, text:string>")


def current_winners(spark: SparkSession, paths: FeedPaths) -> DataFrame:
    """The newest winner per review id over all logged micro-batches."""
    log = _read_log(spark, paths.changes, _WINNER_LOG)
    return feed.flatten_winners(log.groupBy("review_id").agg(F.max("w").alias("w")))


def logged_events(spark: SparkSession, paths: FeedPaths) -> DataFrame:
    return _read_log(spark, paths.events, schemas.REVIEW_FEED).dropDuplicates(["feed_id"])


def dead_letters(spark: SparkSession, paths: FeedPaths) -> DataFrame:
    schema = ("feed_id bigint, review_id string, hotel_id string, rating bigint,"
              " missing_hotel boolean, unknown_hotel boolean, bad_rating boolean")
    return _read_log(spark, paths.dead_letter, schema).dropDuplicates(["feed_id"])
