"""Table store: empty typed tables, replace with row counts, append without de-duplication."""

from __future__ import annotations

import tempfile

from stayscope import schemas
from stayscope.plans import jobs
from stayscope.sources.sinks import TableStore


def test_create_replace_append(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    jobs.create_tables(store)
    assert store.read(jobs.HOTELS).schema == schemas.HOTELS and store.read(jobs.HOTELS).count() == 0
    rows = spark.createDataFrame([("p1", "h1")], "photo_id string, hotel_id string")
    assert store.append(jobs.PHOTOS, rows) == 1
    assert store.append(jobs.PHOTOS, rows) == 1
    assert store.read(jobs.PHOTOS).count() == 2
    assert store.append(jobs.PHOTOS, rows.limit(0)) == 0
    first = store.location(jobs.HOTELS)
    df = spark.createDataFrame([("h1",), ("h2",)], "hotel_id string")
    assert store.overwrite(jobs.HOTELS, df) == 2
    assert store.location(jobs.HOTELS) != first and store.read(jobs.HOTELS).count() == 2
    again = store.read(jobs.HOTELS)
    assert store.overwrite(jobs.HOTELS, again.union(again)) == 4
