"""Workbooks with native cells. All workbooks are made up for the tests."""

import datetime as dt
import io
import zipfile

import pytest

from plotline.sources.store import default_store
from plotline.sources.typed_workbooks import import_typed_workbooks, shows_date

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
STYLES = f"""<styleSheet {MAIN}><numFmts><numFmt numFmtId="170" formatCode="d\\.m\\.yyyy"/><numFmt numFmtId="171" formatCode="0.00"/>
  </numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="170"/><xf numFmtId="14"/><xf numFmtId="171"/></cellXfs></styleSheet>"""


def text(value):
    return f' t="inlineStr"><is><t>{value}</t></is>'


def workbook(headers, *lines, sheet="PROPERTIES", settings="", shared=()):
    """A workbook whose cells are given as XML, from behind their reference on; None leaves a cell out."""
    rows = ""
    for number, cells in enumerate([[text(h) for h in headers], *lines], 1):
        parts = (f'<c r="{chr(65 + i)}{number}"{cell}</c>' for i, cell in enumerate(cells) if cell)
        rows += f'<row r="{number}">{"".join(parts)}</row>'
    files = {
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{LINKS}">{settings}<sheets><sheet name="{sheet}" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="r1" Target="/xl/worksheets/a.xml"/></Relationships>',
        "xl/worksheets/a.xml": f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>",
        "xl/styles.xml": STYLES,
        "xl/sharedStrings.xml": f"<sst {MAIN}>{''.join(f'<si><t>{s}</t></si>' for s in shared)}</sst>",
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as book:
        for name, content in files.items():
            book.writestr(name, content)
    return out.getvalue()


def load(spark, *contents, **options):
    rows = [(i, "amenity", content) for i, content in enumerate(contents, 1)]
    files = spark.createDataFrame(rows, "workbook_id bigint, dataset string, content binary")
    return import_typed_workbooks(default_store(spark), files, **options).orderBy("workbook_id", "row").collect()


def test_kinds_of_cells(spark):
    headers = ["ID", " Datum dokončení RUIAN ", "PSČ", "Město", "Město", "Poznámka"]
    found = load(
        spark,
        workbook(
            headers,
            ["><v>1.0000000007E10</v>", ' s="1"><v>43831</v>', "><v>11000</v>", ' t="s"><v>1</v>', text("second"), text("x")],
            [text(" 12.0 "), ' s="2"><v>61.75</v>', text("110 00"), ' t="str"><v>Brodec</v>', None, None],
            [None, None, None, None, None, text("no value of a property")],
            [text("NA"), ' s="3"><v>43831</v>', ' t="e"><v>#N/A</v>', text("NaN"), None, None],
            ["><v>5</v>", text("7.2.2001"), ' t="b"><v>1</v>', None, None, None],
            ["><v>6</v>", ' t="d"><v>2001-02-07T00:00:00</v>', None, None, None, None],
            shared=["first", "Praha"],
        ),
    )
    assert [(r["row"], r["id"], r["completed_on"], r["postcode"], r["city"]) for r in found] == [
        (1, 10000000007, dt.date(2020, 1, 1), "11000", "Praha"),
        (2, 12, dt.date(1900, 3, 1), "110 00", "Brodec"),
        (5, 5, dt.date(2001, 2, 7), "1", None),
        (6, 6, dt.date(2001, 2, 7), None, None),
    ]


def test_days_counted_from_1904(spark):
    line = ["><v>1</v>", ' s="2"><v>366</v>']
    found = load(spark, workbook(["ID", "Datum dokončení RUIAN"], line, settings='<workbookPr date1904="1"/>'))
    assert found[0]["completed_on"] == dt.date(1905, 1, 1)


def test_missing_and_reordered_columns(spark):
    found = load(spark, workbook(["GPS", "Kraj", "ID"], [text("N 1 E 2"), text("Kraj"), "><v>3</v>"]), workbook([]))
    assert len(found) == 1 and found[0]["id"] == 3 and found[0]["gps_text"] == "N 1 E 2" and found[0]["street"] is None


def test_sheet_under_another_name(spark):
    good, renamed = workbook(["ID"], ["><v>1</v>"]), workbook(["ID"], ["><v>2</v>"], sheet="properties")
    with pytest.raises(Exception, match="workbook 2 has no sheet 'PROPERTIES'"):
        load(spark, good, renamed)
    assert [row["id"] for row in load(spark, good, renamed, strict=False)] == [1]
    assert [row["workbook_id"] for row in default_store(spark).read("rejected_workbooks").collect()] == [2]


@pytest.mark.parametrize(
    "code, date",
    [("General", False), ("0.00", False), ("d/m/yy", True), ("[Red]0", False), ('0" days"', False), ("mm:ss", False), ("yyyy", True)],
)
def test_number_formats(code, date):
    assert shows_date(code) == date
