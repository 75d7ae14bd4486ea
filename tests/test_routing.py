"""Routes of the sentiment scorers, odd photo responses and rich workbook text."""

from __future__ import annotations

import datetime as dt
import zipfile
from xml.etree import ElementTree as ET

from pyspark.sql import functions as F
from stayscope.plans import jobs
from stayscope.sources.sinks import TableStore
from stayscope.sources.workbook import _MAIN, _rich_text, read_workbooks

EN = "the room was very clean and the staff were kind "
VI = "phòng rất sạch sẽ và nhân viên thân thiện "


def test_phonetic_guides_are_no_cell_text():
    space = _MAIN.strip("{}")
    item = ET.fromstring(f'<si xmlns="{space}"><r><t>東</t></r><r><t>京</t></r><rPh><t>トウキョウ</t></rPh></si>')
    assert _rich_text(item) == "東京"


def test_hotels_without_a_hit_are_listed(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    hotels = spark.createDataFrame([("1", "Sea", "Hue"), ("2", "Sun", "Hue")],
                                   "hotel_id string, name string, parent_geo string")
    responses = spark.createDataFrame(
        [(1, "Sea Hue", 200, '{"results": [{"id": "p"}]}', dt.datetime(2025, 1, 1))],
        "response_id long, query string, status int, body string, fetched_at timestamp")
    assert jobs.photo_job(store, hotels, responses, dt.datetime(2025, 1, 2)) == 1
    assert [r["hotel_id"] for r in store.read(jobs.PHOTO_MISSES).collect()] == ["2"]


def test_trial_runs_leave_the_other_rows_alone(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = [("a", "x", 0.5), ("b", "y", 0.5), (None, "z", 0.5), ("d", None, None)]
    store.overwrite(jobs.REVIEWS, spark.createDataFrame(
        [(i, "h", 3, t, s) for i, t, s in rows],
        "review_id string, hotel_id string, rating long, text string, sentiment_score double"))
    jobs.sentiment_job(store, lambda r, lex, s: r.withColumn("sentiment_score", F.lit(1.0)), trial=1)
    got = {(r["review_id"], r["text"], r["sentiment_score"]) for r in store.read(jobs.REVIEWS).collect()}
    assert got == {("a", "x", 1.0), ("b", "y", 0.5), (None, "z", 0.5), ("d", None, None)}
    hotels = spark.createDataFrame([("2", "Sun", "Hue"), ("1", "Sea", None), (None, "No", "Hue")],
                                   "hotel_id string, name string, parent_geo string")
    responses = spark.createDataFrame(
        [(1, "hotel interior", 200, '{"results": [{"id": "p"}]}', dt.datetime(2025, 1, 1))],
        "response_id long, query string, status int, body string, fetched_at timestamp")
    assert jobs.photo_job(store, hotels, responses, dt.datetime(2025, 1, 2), trial=1) == 1
    assert [(r["hotel_id"], r["query_used"]) for r in store.read(jobs.PHOTOS).collect()] == [("1", "hotel interior")]


def test_workbook_folder_to_typed_dates(spark, tmp_path):
    space = _MAIN.strip("{}")
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    cells = [("day", "note"), ("45658", "45658"), ("45658.5", "x"), ("2025-01-03", "y")]
    rows = "".join("<row>" + "".join(f'<c t="str"><v>{v}</v></c>' for v in r) + "</row>" for r in cells)
    with zipfile.ZipFile(tmp_path / "book.xlsx", "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{space}" xmlns:r="{rel}"><sheets>'
                                         '<sheet name="s" sheetId="1" r:id="r1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels",
                      '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                      '<Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        book.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{space}"><sheetData>{rows}</sheetData></worksheet>')
    got = read_workbooks(spark, str(tmp_path), {"day": "string", "note": "string"}, dates=("day",)).collect()
    assert [tuple(r) for r in got] == [("2025-01-01", "45658"), ("2025-01-01", "x"), ("2025-01-03", "y")]
