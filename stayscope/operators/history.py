"""Every version of each review with the time it held."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayscope.functions.parsing import instant

VALUES = ("hotel_id", "rating", "language", "text")


def review_versions(reviews: DataFrame, events: DataFrame) -> DataFrame:
    """Versions from the review table and its change feed, each valid up to its review's next event.

    A review row holds from the beginning (``valid_from`` is NULL) to the first event of its id. An
    event holds from its arrival; a deletion only ends the version before it. Events are put in
    order of arrival, so a late one falls between the versions that it belongs between, and
    repeated ones count once.
    """
    order = Window.partitionBy("review_id").orderBy("arrived_at", "feed_id")
    ordered = events.dropDuplicates(["feed_id"]).withColumn("valid_to", F.lead("arrived_at").over(order))
    changed = ordered.where("not deleted").select(
        "review_id", *VALUES, "feed_id", F.col("arrived_at").alias("valid_from"), "valid_to")
    first = events.groupBy("review_id").agg(F.min("arrived_at").alias("valid_to"))
    return reviews.select("review_id", *VALUES).join(first, "review_id", "left").select(
        "review_id", *VALUES, F.lit(None).cast("long").alias("feed_id"), F.lit(None).cast("timestamp").alias("valid_from"),
        "valid_to").unionByName(changed)


def reviews_as_of(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The versions that held at ``moment``; a naive time is in UTC."""
    at = instant(moment)
    return versions.where((F.col("valid_from").isNull() | (F.col("valid_from") <= at))
                          & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
