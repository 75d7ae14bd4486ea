"""Cells by type and number format, in a small workbook written by hand."""

from __future__ import annotations

import zipfile

import pytest

from stayscope.sources.workbook import is_date_format, read_workbooks, serial_date

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"
STYLES = f"""<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="170" formatCode="0.0&quot; days&quot;"/>
<numFmt numFmtId="171" formatCode="[$-409]d\\-mmm\\-yyyy;@"/></numFmts><cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>"""


@pytest.mark.parametrize("code,expected", [
    ("dd/mm/yyyy", True), ("[h]:mm", True), ("[$-409]d\\-mmm", True), ("General", False), ("0.00", False),
    ('0" days"', False), ("[Red]0", False), ("#,##0\\d", False), ("@", False)])
def test_date_formats(code, expected):
    assert is_date_format(code) == expected


@pytest.mark.parametrize("number,expected", [
    ("45292", "2024-01-01"), ("45292.5", "2024-01-01T12:00:00"), ("1", "1900-01-01"), ("59", "1900-02-28"), ("60", "60"),
    ("61", "1900-03-01"), ("0.25", "06:00:00"), ("-3", "-3"), ("1e9", "1e9"), ("x", "x"), ("45292.999999999", "2024-01-02")])
def test_day_counts(number, expected):
    assert serial_date(number) == expected


@pytest.mark.parametrize("from_1904,day", [(False, "2024-01-01"), (True, "2028-01-02")])
def test_cells_by_type(spark, tmp_path, from_1904, day):
    cells = ['<c r="A2" s="1"><v>45292</v></c>', '<c r="A3" t="str" s="1"><v>45292</v></c>', '<c r="A4" s="2"><v>45292</v></c>',
             '<c r="A5" s="3"><v>45292</v></c>', '<c r="A6"><v>45292.0</v></c>', '<c r="A7" s="1"/>']
    rows = '<row><c r="A1" t="str"><v> value </v></c></row>' + "".join(f"<row>{c}</row>" for c in cells)
    with zipfile.ZipFile(tmp_path / "book.xlsx", "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{DOCUMENT}"><workbookPr date1904="{int(from_1904)}"/>'
                                         '<sheets><sheet name="s" sheetId="1" r:id="r1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels",
                      f'<Relationships xmlns="{PACKAGE}"><Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        book.writestr("xl/styles.xml", STYLES)
        book.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>')
    got = [r["value"] for r in read_workbooks(spark, str(tmp_path), {"value": "string"}).collect()]
    assert got == [day, "45292", "45292", day, "45292.0", None]
    numbers = [r["value"] for r in read_workbooks(spark, str(tmp_path), {"value": "bigint"}).collect()]
    assert numbers == [None, 45292, 45292, None, 45292, None]
