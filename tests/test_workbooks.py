"""The workbook reader on a small hand-built .xlsx with shared strings, a time style and blanks."""

import io
import os
import tempfile
import tracemalloc
import zipfile

from peloton.sources.workbooks import read_workbooks, workbook_cells

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _package(sheets, styles=""):
    """A workbook of the given sheets, as bytes: {name: rows in XML}."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        named = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, 1))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{named}</sheets></workbook>')
        links = "".join(f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml"/>' for i in range(1, len(sheets) + 1))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{links}</Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}">{styles}</styleSheet>')
        for i, rows in enumerate(sheets.values(), 1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>')
    return out.getvalue()


def test_times_beyond_a_day_and_cells_without_places():
    formats = ["0", "21", "22", "46", "164", "165", "166"]
    styles = ('<numFmts><numFmt numFmtId="164" formatCode="[hh]:mm:ss"/><numFmt numFmtId="165" formatCode="dd.mm.yy hh:mm"/>'
              '<numFmt numFmtId="166" formatCode="[Red]0.0 &quot;hours&quot;"/></numFmts>'
              "<cellXfs>" + "".join(f'<xf numFmtId="{f}"/>' for f in formats) + "</cellXfs>")
    cells = "".join(f'<c s="{i}"><v>1.5</v></c>' for i in range(len(formats)))
    book = _package({"S": f'<row>{cells}</row><row r="5"><c r="C5"><v>1</v></c><c><v>2</v></c></row><row><c><v>3</v></c></row>'}, styles)
    got = list(workbook_cells(book))
    assert [v for _, row, _, v, _ in got if row == 1] == ["1.5", "36:00:00", "12:00:00", "36:00:00", "36:00:00", "12:00:00", "1.5"]
    assert [(row, col, v) for _, row, col, v, _ in got if row > 1] == [(5, 3, "1"), (5, 4, "2"), (6, 1, "3")]


def test_large_sheets_are_decoded_as_a_stream():
    book = _package({"S": "".join(f'<row r="{r}"><c r="A{r}"><v>{r}</v></c></row>' for r in range(1, 200_001))})
    tracemalloc.start()
    count = sum(1 for _ in workbook_cells(book))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == 200_000 and peak < 5_000_000


def _write(path):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   '<sheet name="Results" sheetId="1" r:id="rId1"/><sheet name="Zweite Seite" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="worksheets/sheet1.xml"/>'
                   f'<Relationship Id="rId2" Type="{REL}/worksheet" Target="/xl/worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}"><si><t>Pos.</t></si><si><r><t>Zoë </t></r><r><t>Müller</t></r></si></sst>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="164" formatCode="[h]:mm:ss"/></numFmts>'
                   '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="2"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
                   '<row r="3"><c r="A3"><v>12</v></c><c r="B3" s="2"><v>2.5</v></c><c r="C3" s="1"><v>0.0434027777777778</v></c>'
                   '<c r="D3" s="1"/><c r="AB3" t="inlineStr"><is><t>x</t></is></c></row></sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{MAIN}"><sheetData><row r="2"><c r="B2" t="str"><v>DNF</v></c></row></sheetData></worksheet>')


def test_read_workbooks(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(os.path.join(folder, "results", "1", "Stage A.xlsx"))
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not a workbook")
    got = sorted(tuple(r) for r in read_workbooks(spark, folder).collect())
    f = "results/1/Stage A.xlsx"
    assert got == sorted([
        (f, "Results", 1, 1, "Pos.", "text"),
        (f, "Results", 1, 2, "Zoë Müller", "text"),
        (f, "Results", 3, 1, "12", "number"),
        (f, "Results", 3, 2, "2.5", "number"),
        (f, "Results", 3, 3, "1:02:30", "time"),
        (f, "Results", 3, 4, None, "blank"),
        (f, "Results", 3, 28, "x", "text"),
        (f, "Zweite Seite", 2, 2, "DNF", "text"),
    ])
