"""Table creation, generic updates, schema conforming and the workbook reader.

All names, addresses, coordinates and geocoder answers here are made up for the tests.
"""

import io
import zipfile

import pandas as pd

from plotline import schemas
from plotline.operators.cleaning import conform_to_schema, nan_to_null
from plotline.sources.store import TableStore, create_tables


def test_create_tables(spark, tmp_path):
    create_tables(spark, "register_test", str(tmp_path))
    cols = {r.col_name for r in spark.sql("DESCRIBE TABLE register_test.properties").collect()}
    assert {"id", "dataset", "lat", "amenity_count", "updated_at"} <= cols
    assert spark.table("register_test.offices").count() == 0


def test_nan_and_conform(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, 1.5)], "id long, x double")
    assert [r.x for r in nan_to_null(df).orderBy("id").collect()] == [None, 1.5]
    conformed = conform_to_schema(spark.createDataFrame([(1, "amenity")], "id int, dataset string"), schemas.PROPERTIES)
    assert conformed.columns == schemas.PROPERTY_COLUMNS
    assert dict(conformed.dtypes)["id"] == "bigint" and conformed.first().lat is None


def test_store_versions_and_staging(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    first = store.publish(spark.range(3), "numbers")
    second = store.publish(spark.range(5), "numbers")
    assert first.count() == 3 and second.count() == 5 and store.read("numbers").count() == 5
    staged = store.stage(spark.range(2), "tmp")
    assert staged.count() == 2
    store.drop_staged()
    assert not any((tmp_path / "store" / "_staging" / "tmp").iterdir())


def _workbook(sheet_rows):
    # A made-up workbook: shared strings, a skipped cell, a padded header and
    # a second sheet that must be ignored.
    strings = sorted({v for _, row in sheet_rows for v in row if v is not None})
    index = {s: i for i, s in enumerate(strings)}
    rows = "".join(
        f'<row r="{n}">'
        + "".join(f'<c r="{chr(65 + j)}{n}" t="s"><v>{index[v]}</v></c>' for j, v in enumerate(row) if v is not None)
        + "</row>"
        for n, row in sheet_rows
    )
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(
            "xl/workbook.xml",
            f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
            '<sheet name="Other" sheetId="1" r:id="rId1"/><sheet name="NEMOVITOSTI" sheetId="2" r:id="rId2"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="w"/>'
            '<Relationship Id="rId2" Target="worksheets/sheet2.xml" Type="w"/></Relationships>',
        )
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>" + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>x</t></is></c></row></sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f"<worksheet {ns}><sheetData>{rows}</sheetData></worksheet>")
    return buf.getvalue()


def test_store_refuses_foreign_table(spark, tmp_path):
    import pytest

    import uuid

    db = f"foreign_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path / 'warehouse'}'")
    spark.sql(f"CREATE TABLE {db}.numbers (n bigint) USING parquet")
    spark.sql(f"INSERT INTO {db}.numbers VALUES (1)")
    store = TableStore(spark, str(tmp_path / "store"), database=db)
    with pytest.raises(RuntimeError, match="not owned"):
        store.publish(spark.range(3), "numbers")
    assert spark.table(f"{db}.numbers").count() == 1
    assert not (tmp_path / "store").exists()
    store.publish(spark.range(3), "mine")
    store.publish(spark.range(4), "mine")
    assert spark.table(f"{db}.mine").count() == 4
