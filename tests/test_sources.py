"""CSV exports: quoting, multi-line fields, empty strings and nulls."""

import os
import tempfile

import pytest

from pagelens.operators.cleaning import preprocess
from pagelens.session import run_dir
from pagelens.sources.files import read_csv_export, write_csv


def test_csv_round_trip_keeps_text_whole(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir=spark.conf.get("spark.checkpoint.dir").replace("file:", ""))
    path = os.path.join(folder, "court_pages.csv")
    # Made-up export rows: a quoted field with a comma, doubled quotes and a
    # line break, the text 'NA', an empty field and a quoted empty string.
    with open(path, "w", encoding="utf-8") as f:
        f.write('page_id,body,category\n')
        f.write('1,"a, ""b""\nc",3\n')
        f.write('2,NA,0\n')
        f.write('3,,1\n')
    rows = {r.page_id: r for r in read_csv_export(spark, path, "court_pages").collect()}
    assert rows[1].body == 'a, "b"\nc' and rows[1].category == 3
    assert rows[2].body == "NA"
    assert rows[3].body is None
    df = spark.createDataFrame([(1, "a\nb, \"c\""), (2, None), (3, " x "), (4, "")], "page_id long, body string")
    out = os.path.join(folder, "written")
    write_csv(df, out)
    back = {r.page_id: r.body for r in read_csv_export(spark, out, "unlabelled_pages").collect()}
    assert back == {1: 'a\nb, "c"', 2: None, 3: " x ", 4: ""}


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_clean_export_keeps_empty_text(spark, odd, fmt):
    from pagelens.plans.pipelines import clean_and_export

    rows = clean_and_export(spark, odd, ["BASICA", "completa"], fmt=fmt).collect()
    assert rows and all(r.text is not None for r in rows)
    assert any(r.text == "" for r in rows)
    assert {(r.split, r.level) for r in rows} == {(s, lv) for s in ("train", "test") for lv in ("basica", "completa")}
    with pytest.raises(ValueError):
        clean_and_export(spark, "/nonexistent", ["fina"])


def test_csv_and_parquet_exports_are_equal(spark, sf001):
    from pagelens.plans.pipelines import clean_and_export

    folder = run_dir(spark, "test_export")
    exports = [clean_and_export(spark, sf001, out_dir=f"{folder}/{fmt}", fmt=fmt) for fmt in ("csv", "parquet")]
    a, b = ({tuple(r) for r in e.collect()} for e in exports)
    assert a == b and any('"' in r[4] for r in a) and any(r[4] == "" for r in a)
    assert "category" not in spark.read.parquet(f"{folder}/parquet/pages/split=test").columns


def test_preprocess_levels(spark):
    df = spark.createDataFrame([(1, '{"STF não deu provimento"}')], "page_id long, body string")
    row = preprocess(preprocess(df, "BASICA"), "Completa").collect()[0]
    assert (row.body_basica, row.body_completa) == ("stf não deu provimento", "deu provimento")
    with pytest.raises(ValueError):
        preprocess(df, "media")
