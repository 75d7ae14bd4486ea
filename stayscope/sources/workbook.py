"""Reading folders of .xlsx workbooks as DataFrames of text cells.

An .xlsx file is a zip of XML parts. Files are listed by Spark's
``binaryFile`` source and decoded inside tasks by ``mapInPandas``: the first
sheet is streamed with ``iterparse`` (memory stays flat however many rows a
sheet has) and rows are emitted in batches. One file is one task's work, so
scale comes from many files; a folder of workbooks is read in parallel.

Cells are read by their type. Shared strings, inline strings and formula strings are text, also
where they look like numbers. A number with a date format is a date, returned as ``yyyy-MM-dd``
and, if it has a time part, ``yyyy-MM-ddTHH:mm:ss``; other numbers keep their stored text (cast by
the caller). Empty cells are NULL. Text is returned exactly as stored, including outer spaces and
``_xHHHH_`` escapes turned back into their characters. Header names are trimmed.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.session import ship_package

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")
BATCH_ROWS = 5000

#: Numbers of the built-in formats that show a date or a time.
BUILT_IN_DATES = frozenset([*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)])
#: Parts of a format that are shown as they are, colours and conditions; elapsed times stay.
_LITERAL = re.compile(r'"[^"]*"|\\.|_.|\*.|\[(?!h+\]|m+\]|s+\])[^\]]*\]', re.IGNORECASE)
DAY_SECONDS = 86_400


def unescape(text: str) -> str:
    """Undo the ``_xHHHH_`` escapes spreadsheets use for characters XML cannot hold."""
    return _ESCAPE.sub(lambda m: chr(int(m.group(1), 16)), text)


def column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``B7`` or ``AA12``."""
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        else:
            break
    return n - 1


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = wb.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rid = sheet.get(f"{_REL}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    with zf.open("xl/sharedStrings.xml") as fh:
        for _event, el in ET.iterparse(fh):
            if el.tag == f"{_MAIN}si":
                out.append(_rich_text(el))
                el.clear()
    return out


def _rich_text(el) -> str:
    """Text of a string item: its own and that of its runs, without phonetic guides."""
    parts = [*el.findall(f"{_MAIN}t"), *el.findall(f"{_MAIN}r/{_MAIN}t")]
    return unescape("".join(t.text or "" for t in parts))


def is_date_format(code: str) -> bool:
    """Whether a number format such as ``dd/mm/yyyy`` or ``[h]:mm`` shows a date or time."""
    shown = _LITERAL.sub("", code).lower()
    return "general" not in shown and any(sign in shown for sign in "dmyhs")


def _date_styles(zf: zipfile.ZipFile) -> set[str]:
    """Numbers of the cell styles whose format shows a date or time."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    styles = ET.fromstring(zf.read("xl/styles.xml"))
    own = {f.get("numFmtId"): is_date_format(f.get("formatCode", "")) for f in styles.iter(f"{_MAIN}numFmt")}
    formats = [x.get("numFmtId", "0") for x in styles.iterfind(f"{_MAIN}cellXfs/{_MAIN}xf")]
    return {str(i) for i, f in enumerate(formats) if own.get(f, int(f) in BUILT_IN_DATES)}


def _counts_from_1904(zf: zipfile.ZipFile) -> bool:
    properties = ET.fromstring(zf.read("xl/workbook.xml")).find(f"{_MAIN}workbookPr")
    return properties is not None and properties.get("date1904") in ("1", "true")


def serial_date(number: str, from_1904: bool = False) -> str:
    """A stored day count as ISO text; what is no date on the calendar stays as it is.

    Spreadsheets count from 1900 as if that were a leap year, so days before March 1900 are one
    off and day 60 does not exist. Less than a day is a time.
    """
    try:
        days, seconds = divmod(round(float(number) * DAY_SECONDS), DAY_SECONDS)
        time = f"{seconds // 3600:02d}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"
        if from_1904:
            first = dt.date(1904, 1, 1)
        elif days == 0:
            return time
        elif days < 0 or days == 60:
            return number
        else:
            first = dt.date(1899, 12, 31) if days < 60 else dt.date(1899, 12, 30)
        day = (first + dt.timedelta(days=days)).isoformat()
    except (ValueError, OverflowError):
        return number
    return f"{day}T{time}" if seconds else day


def _cell_value(c, shared: list[str], date_styles: set[str], from_1904: bool):
    kind = c.get("t")
    if kind == "inlineStr":
        is_ = c.find(f"{_MAIN}is")
        return None if is_ is None else _rich_text(is_)
    v = c.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "str":
        return unescape(v.text)
    if kind in (None, "n") and c.get("s") in date_styles:
        return serial_date(v.text, from_1904)
    return v.text


def iter_sheet_rows(content: bytes, columns: list[str]):
    """Yield lists of cell values (in ``columns`` order) for the data rows of the first sheet."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared = _shared_strings(zf)
    date_styles, from_1904 = _date_styles(zf), _counts_from_1904(zf)
    position: dict[int, int] = {}
    header_seen = False
    with zf.open(_first_sheet_path(zf)) as fh:
        rows = None
        for event, el in ET.iterparse(fh, ("start", "end")):
            if event == "start" and el.tag == f"{_MAIN}sheetData":
                rows = el
            if event == "start" or el.tag != f"{_MAIN}row":
                continue
            cells = {}
            for c in el.iter(f"{_MAIN}c"):
                ref = c.get("r")
                idx = column_index(ref) if ref else len(cells)
                cells[idx] = _cell_value(c, shared, date_styles, from_1904)
            rows.clear()
            if not header_seen:
                header_seen = True
                names = {i: (v or "").strip() for i, v in cells.items()}
                position = {i: columns.index(n) for i, n in names.items() if n in columns}
                continue
            row = [None] * len(columns)
            for i, v in cells.items():
                if i in position and v is not None:
                    row[position[i]] = v
            yield row


def _decode(columns: list[str]):
    def decode(batches):
        for pdf in batches:
            for content in pdf["content"]:
                buf = []
                for row in iter_sheet_rows(bytes(content), columns):
                    buf.append(row)
                    if len(buf) >= BATCH_ROWS:
                        yield pd.DataFrame(buf, columns=columns, dtype=object)
                        buf = []
                if buf:
                    yield pd.DataFrame(buf, columns=columns, dtype=object)
    return decode


def date_text(c: str) -> Column:
    """Cell text with a serial day number (1 is 1900-01-01 from March 1900 on) as ``yyyy-MM-dd``."""
    days = F.col(c).try_cast("double").cast("int")
    day = F.date_add(F.lit("1899-12-30").cast("date"), days)
    return F.when(F.col(c).rlike(r"^[0-9]{1,7}(\.[0-9]+)?$"), day.cast("string")).otherwise(F.col(c))


def read_workbooks(spark: SparkSession, folder: str, columns: dict[str, str],
                   dates: tuple[str, ...] = ()) -> DataFrame:
    """Rows of the first sheet of every ``.xlsx`` file in ``folder``.

    ``columns`` maps trimmed header names to Spark types; number cells are
    read into ``bigint`` or ``double`` columns, everything else stays text.
    Headers the caller does not name are skipped. Cells with a date format are dates by
    themselves; for exports that lost their formats, text columns named in ``dates`` may hold
    serial day numbers, which come back as ``yyyy-MM-dd``.
    """
    ship_package(spark)
    names = list(columns)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
             .select("content"))
    schema = ", ".join(f"`{n}` string" for n in names)
    raw = files.mapInPandas(_decode(names), schema)
    raw = raw.withColumns({c: date_text(c) for c in dates}) if dates else raw
    return raw.select(*[_typed(F.col(f"`{n}`"), t).alias(n) for n, t in columns.items()])


def _typed(cell: Column, kind: str) -> Column:
    """Cell text as a value; whole numbers can also be stored as ``5.0`` or ``5E0``."""
    if kind == "string":
        return cell
    if kind != "bigint":
        return cell.try_cast(kind)
    number = cell.try_cast("double")
    return F.coalesce(cell.try_cast("bigint"), F.when(number == F.floor(number), number.try_cast("bigint")))
