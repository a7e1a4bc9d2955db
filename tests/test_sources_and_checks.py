"""Ragged CSV exports, workbooks, data checks and sampling on rows built
here (all made up for the tests)."""

import gzip
import io
import zipfile


from catalog_analytics.operators.quality import NOT_NULL, UNIQUE, Check, check_report, failing_rows
from catalog_analytics.plans.reviews import sample_reviews_per_set
from catalog_analytics.sources.csv_exports import read_csv_export
from catalog_analytics.sources.tables import REVIEW_SCHEMA
from catalog_analytics.sources.workbooks import read_workbooks


def test_ragged_csv_rows_are_repaired(spark, scratch):
    text = ('id,name,flag\n2,b\n3,c,f,extra\n4,"x ""q"", y",f\n5,"two\nlines",t\n\n6,caf\xff\xfee,t\n7,,\n')
    path = f"{scratch}/t.csv.gz"
    with gzip.open(path, "wb") as fh:
        fh.write(text.encode("latin-1"))
    rows = {r.id: (r.name, r.flag) for r in read_csv_export(spark, path, "id BIGINT, name STRING, flag STRING").collect()}
    assert rows[2] == ("b", "")
    assert rows[3] == ("c", "f")
    assert rows[4] == ('x "q", y', "f")
    assert rows[5] == ("two\nlines", "t")
    assert rows[6][0] == "cafe"
    assert rows[7] == ("", "")
    assert len(rows) == 6


def _sheet(rows_xml, shared):
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/'
                   '2006/relationships"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/'
                   '2006/relationships"><Relationship Id="rId1" Type="x" Target="worksheets/sheet1.xml"/>'
                   '</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{rows_xml}</sheetData></worksheet>")
    return buf.getvalue()


def test_workbooks_read_in_parallel_with_nulls_and_text_keys(spark, scratch):
    head = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>Name</t></is></c>' \
           '<c r="C1" t="s"><v>1</v></c></row>'
    one = head + '<row r="2"><c r="A2"><v>10312</v></c><c r="B2" t="inlineStr"><is><t>Ship</t></is></c>' \
                 '<c r="C2"><v>9.5</v></c></row>'
    two = head + '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="C2"><v>3</v></c></row>'
    for i, body in enumerate([one, two]):
        with open(f"{scratch}/w{i}.xlsx", "wb") as fh:
            fh.write(_sheet(body, ["NUMBER", "price", "010"]))
    got = sorted(read_workbooks(spark, scratch, "number STRING, name STRING, price DOUBLE").collect())
    assert [tuple(r) for r in got] == [("010", None, 3.0), ("10312", "Ship", 9.5)]


def test_checks_count_nulls_and_repeated_values(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,), ("",)], "k string")
    report = {r.check: (r.failures, r.passed) for r in
              check_report({"m": df}, [Check("m", "k", NOT_NULL), Check("m", "k", UNIQUE)]).collect()}
    assert report == {"not_null": (2, False), "unique": (1, False)}
    assert [tuple(r) for r in failing_rows(df, "k", UNIQUE).collect()] == [("a", 2)]


def test_sample_is_exact_in_size_and_stable(spark):
    rows = [(f"s{i % 5}", f"u{i}", None, None, None, str(i), None, None) for i in range(200)]
    rows += [("solo", "u", None, None, None, "1", None, None)] * 2
    df = spark.createDataFrame(rows, REVIEW_SCHEMA)
    a = sample_reviews_per_set(df, k=3, seed=9)
    counts = {r.set_num: r["count"] for r in a.groupBy("set_num").count().collect()}
    assert counts == {"s0": 3, "s1": 3, "s2": 3, "s3": 3, "s4": 3, "solo": 2}
    b = sample_reviews_per_set(df.repartition(7), k=3, seed=9)
    assert sorted(a.collect()) == sorted(b.collect())
    c = sample_reviews_per_set(df, k=3, seed=10)
    assert sorted(a.collect()) != sorted(c.collect())
    assert a.exceptAll(df).count() == 0


def test_unknown_csv_exports_get_inferred_types(spark, scratch):
    from catalog_analytics.sources.csv_exports import csv_to_parquet
    with gzip.open(f"{scratch}/widgets.csv.gz", "wb") as fh:
        fh.write(b"id,label,weight,spare,n\n007,a,2.5,True,4\n\n2\n3,,3,false,,extra\n")
    with open(f"{scratch}/notes.txt", "w") as fh:
        fh.write("not a csv")
    written = csv_to_parquet(spark, scratch, f"{scratch}/out", {})
    assert list(written) == ["widgets"]
    df = spark.read.parquet(written["widgets"])
    assert dict(df.dtypes) == {"id": "bigint", "label": "string", "weight": "double", "spare": "boolean", "n": "bigint"}
    assert sorted(map(tuple, df.collect())) == [(2, "", None, None, None), (3, "", 3.0, False, None), (7, "a", 2.5, True, 4)]


def test_materialize_as_view_table_or_inline(spark, scratch):
    import pytest as _pytest

    from catalog_analytics.sources.snapshots import materialize, register_external
    df = spark.createDataFrame([(1, "a")], "k long, v string")
    assert materialize(df, "mat_view", "view").count() == 1
    spark.sql(f"CREATE DATABASE IF NOT EXISTS mat LOCATION '{scratch}/mat.db'")
    assert materialize(df, "t", "table", path=f"{scratch}/t", database="mat").count() == 1
    assert materialize(df.union(df), "t", "table", path=f"{scratch}/t", database="mat").count() == 2
    assert spark.table("mat.t").count() == 2
    assert materialize(df, "x", "inline") is df
    spark.sql("CREATE TABLE mat.managed (k BIGINT) USING parquet")
    with _pytest.raises(RuntimeError):
        register_external(spark, "managed", f"{scratch}/t", "mat")


def test_price_quarantine_splits_every_row_once(spark, data_dir):
    from catalog_analytics.plans.prices import split_price_records
    raw = spark.read.parquet(f"{data_dir}/odd/price_records.parquet")
    passing, failing = split_price_records(raw)
    assert passing.count() + failing.count() == raw.count()
    assert failing.where("size(reasons) = 0").count() == 0
    assert passing.unionByName(failing.drop("reasons")).exceptAll(raw).count() == 0


def test_quarantine_table_and_staged_rest(spark, data_dir, scratch):
    from catalog_analytics.plans.ingest import quarantine_and_stage_prices
    raw = spark.read.parquet(f"{data_dir}/odd/price_records.parquet")
    staged = quarantine_and_stage_prices(spark, raw, f"{scratch}/lake")
    quarantined = spark.table("price_quarantine")
    assert staged.count() + quarantined.count() == raw.count()
    assert len(staged.columns) == 41 and "reasons" in quarantined.columns


def test_sample_leaves_out_each_position_about_equally(spark):
    # 800 made-up sets of four rows each; with k = 3 one row per set is left out.
    rows = [(f"s{i}", f"pos{p}", None, None, None, None, None, None) for i in range(800) for p in range(4)]
    df = spark.createDataFrame(rows, REVIEW_SCHEMA)
    kept = sample_reviews_per_set(df, k=3, seed=4)
    left_out = df.exceptAll(kept).groupBy("review_url").count().collect()
    counts = {r.review_url: r["count"] for r in left_out}
    assert sum(counts.values()) == 800
    assert all(140 <= counts.get(f"pos{p}", 0) <= 260 for p in range(4))
