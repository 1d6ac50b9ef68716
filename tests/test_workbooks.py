"""A sheet made up for the test is read row by row."""

from __future__ import annotations

import gc
import io
import zipfile
from xml.etree import ElementTree as ET

from fiscalflow.sources.workbooks import sheet_rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def test_rows_already_read_are_let_go():
    rows = "".join(f'<row r="{r}"><c r="B{r}"><v>{r}</v></c></row>' for r in range(1, 20_001))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as target:
        target.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets><sheet name="a" r:id="r1"/></sheets></workbook>')
        target.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="r1" Target="worksheets/a.xml"/></Relationships>')
        target.writestr("xl/worksheets/a.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>')
    for number, (r, cells) in enumerate(sheet_rows(buffer.getvalue()), start=1):
        assert (r, cells) == (number, {1: str(number)})
        if r == 19_000:
            held = sum(isinstance(thing, ET.Element) for thing in gc.get_objects())
    assert number == 20_000 and held < 10_000
