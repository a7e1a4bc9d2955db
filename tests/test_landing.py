"""Landing workbooks and offers: forms of files that other programs write, and
tables that are added to. All rows are made up."""

import datetime as dt
import io
import zipfile

from catalog_analytics.plans.ingest import OFFER_COLUMNS, convert_exports, ingest_offers
from catalog_analytics.sources.tables import RESPONSE_SCHEMA
from catalog_analytics.sources.workbooks import read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"


def workbook(sheet):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets><sheet name="a" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PACKAGE}"><Relationship Id="rId1" Type="{LINKS}/worksheet" '
                                                 'Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{sheet}</sheetData></worksheet>')
    return content.getvalue()


def text(value, at=""):
    return f'<c t="inlineStr"{at}><is><t>{value}</t></is></c>'


def test_cells_without_a_reference(spark, tmp_path):
    rows = [text("name") + text("pieces") + text("price"),
            text("Boat") + "<c><v>12</v></c><c><v>9.5</v></c>",
            text("Raft") + '<c r="C3"><v>1.5</v></c>',
            "<c/>" + "<c><v>7</v></c>"]
    (tmp_path / "made_up.xlsx").write_bytes(workbook("".join(f"<row>{row}</row>" for row in rows)))
    found = read_workbooks(spark, str(tmp_path), "name string, pieces long, price double")
    assert {tuple(row) for row in found.collect()} == {("Boat", 12, 9.5), ("Raft", None, 1.5), (None, 7, None)}


def test_unusual_cells(spark, tmp_path):
    runs = '<c t="inlineStr" r="AB2"><is><r><t>Red </t></r><r><t>boat</t></r></is></c>'
    rows = [text("Price", ' r="A1"') + text("PIECES", ' r="B1"') + text("name", ' r="AB1"'),
            text("nan", ' r="A2"') + '<c r="B2"><v>3.0</v></c>' + runs,
            text(" 7 ", ' r="A3"') + text("many", ' r="B3"') + '<c r="AB3"><v>1.25</v></c>',
            '<c r="A4" t="b"><v>1</v></c><c r="B4" t="b"><v>0</v></c><c r="AB4" t="b"><v>1</v></c>',
            '<c r="A5" t="e"><v>#N/A</v></c><c r="B5"><v></v></c><c r="AB5" t="inlineStr"><is><t></t></is></c>', ""]
    (tmp_path / "made_up.xlsx").write_bytes(workbook("".join(f"<row>{row}</row>" for row in rows)))
    found = read_workbooks(spark, str(tmp_path), "name string, pieces long, price double, absent string")
    assert "MapInArrow" in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(row) for row in found.collect()] == [
        ("Red boat", 3, None, None), ("1.25", None, 7.0, None), ("true", 0, 1.0, None), ("", None, None, None), (None,) * 4]


def test_columns_of_landed_exports_are_counted_while_written(spark, tmp_path):
    (tmp_path / "pieces.csv").write_text('id,kind,row_count\n007,,true\n\n8\n9,x,FALSE,cut\n')
    (tmp_path / "none.csv").write_text("id,name\n")
    found = convert_exports(spark, str(tmp_path), f"{tmp_path}/lake", ["pieces", "none"])
    assert "parquet" not in found._jdf.queryExecution().executedPlan().toString().lower()
    assert [tuple(row) for row in found.collect()] == [
        ("pieces", "id", "BIGINT", 3, 0), ("pieces", "kind", "STRING", 3, 2), ("pieces", "row_count", "BOOLEAN", 3, 1),
        ("pieces", "inserted_at", "TIMESTAMP", 3, 0),
        ("none", "id", "STRING", 0, 0), ("none", "name", "STRING", 0, 0), ("none", "inserted_at", "TIMESTAMP", 0, 0)]
    stored, = (tmp_path / "lake" / "pieces").iterdir()
    assert spark.read.parquet(str(stored)).count() == 3


def test_offers_are_added_to_the_landed_ones(spark, scratch):
    spark.sql(f"CREATE DATABASE offers_test LOCATION '{scratch}/offers_test.db'")
    page = ('<meta property="product:price:amount" content="{}"><meta property="product:price:currency" content="EUR">'
            '<script>{{"rating":4.5}}</script>')
    sets = spark.createDataFrame([("1-1", 2023), ("2-1", 2023)], "set_num string, year long")

    def land(append, *offers):
        rows = [(key, 1, 200, None, page.format(price), dt.datetime(2024, 5, 2)) for key, price in offers]
        landed, _ = ingest_offers(spark, sets, spark.createDataFrame(rows, RESPONSE_SCHEMA), scratch, years=None, append=append, database="offers_test")
        stored = spark.table("offers_test.offers")
        assert stored.columns == landed.columns == OFFER_COLUMNS
        assert sorted(stored.collect()) == sorted(landed.collect())
        return sorted((row.set_num, row.price) for row in stored.collect())

    assert land(True, ("1", "5.00")) == [("1", "5.00")]
    assert land(True, ("1", "5.00"), ("2", "6.00")) == [("1", "5.00"), ("1", "5.00"), ("2", "6.00")]
    assert land(False, ("2", "7.00")) == [("2", "7.00")]
    assert land(True, ("1", "8.00")) == [("1", "8.00"), ("2", "7.00")]
