"""File sources and sinks: round trips through a fresh folder."""

import json
import os

from marketlens.operators import coercion
from marketlens.sinks.files import export_csv
from marketlens.sources import files


def test_csv_round_trip_and_inference(spark, scratch):
    # made-up rows for the test: a text code "NA", a zero-padded id, a nullable integer and a date column
    df = spark.createDataFrame(
        [("NA", "007", 1, "2025-01-01", "a,b", True), ("DE", "X10", None, "20250102", 'say "x"\nnext', None)],
        "country string, code string, n bigint, date string, note string, flag boolean",
    )
    path = export_csv(df, scratch, "proj", "yyyymm_sample", "202509")
    assert path.endswith("/proj/202509_sample.csv")
    back = files.scan_csv(spark, path)
    types = dict(back.dtypes)
    assert types == {"country": "string", "code": "string", "n": "bigint", "date": "string", "note": "string", "flag": "boolean"}
    rows = sorted(back.collect(), key=lambda r: r.country)
    assert rows[1].country == "NA" and rows[1].code == "007" and rows[1].n == 1
    assert rows[0].n is None and rows[0].note == 'say "x"\nnext'
    dated = coercion.coerce_dates(back, {"date": {"proj": ["sample"]}}, "proj", "202509_sample.csv")
    assert dict(dated.dtypes)["date"] == "date"
    assert sorted(r.date.isoformat() for r in dated.collect()) == ["2025-01-01", "2025-01-02"]


def test_bad_value_keeps_column_as_text(spark):
    df = spark.createDataFrame([("2025-01-01",), ("soon",)], "date string")
    assert dict(coercion.coerce_dates(df, {"date": {"p": ["x"]}}, "p", "x.csv").dtypes)["date"] == "string"


def test_empty_export_has_header(spark, scratch):
    df = spark.createDataFrame([], "a string, b bigint")
    path = export_csv(df, scratch, "p", "yyyymm_empty", "202512")
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    assert text.startswith("a,b")


def test_snapshot_inventory(spark, scratch):
    for project, name in (("p1", "202511_sales.csv"), ("p1", "202512_sales.csv"), ("p2", "notes.txt")):
        folder = os.path.join(scratch, project, name[:6] if name[0].isdigit() else "202512")
        os.makedirs(folder, exist_ok=True)
        open(os.path.join(folder, name), "w").write("a\n1\n")
    rows = files.scan_snapshots(spark, scratch).collect()
    assert sorted((r.project, r.stamp, r.dataset, r.file_type) for r in rows) == [
        ("p1", "202511", "sales", "csv"), ("p1", "202512", "sales", "csv")]
    assert {r.report_stamp for r in rows} == {"202512"}


def test_workbook_folders(spark, scratch):
    good = os.path.join(scratch, "[p1] Monthly, 2025-10")
    bad = os.path.join(scratch, "Loose folder")
    os.makedirs(good)
    os.makedirs(bad)
    open(os.path.join(good, "a.twb"), "w").write("<workbook/>")
    open(os.path.join(bad, "b.twb"), "w").write("<workbook/>")
    rows = files.scan_workbooks(spark, scratch).collect()
    assert [(r.project, r.folder, r.xml) for r in rows] == [("p1", "[p1] Monthly, 2025-10", "<workbook/>")]


def test_shard_files_are_pruned_by_suffix(spark, scratch):
    from marketlens.sources.tables import scan_shard_files

    for day in ("20251030", "20251101", "20251102"):
        spark.createDataFrame([(day, 1)], "d string, n int").write.parquet(f"{scratch}/ratings_{day}")
    got = scan_shard_files(spark, f"{scratch}/ratings_*", "20251001", "20251101")
    assert sorted(r.d for r in got.collect()) == ["20251030", "20251101"]


def test_query_parameters_are_bound(spark):
    from marketlens.sources.tables import run_query

    spark.createDataFrame([("2025-01",), ("2025-03",)], "month string").createOrReplaceTempView("months_for_test")
    got = run_query(spark, "SELECT month FROM months_for_test WHERE month >= :start", {"start": "2025-02"}).collect()
    assert [r.month for r in got] == ["2025-03"]


def test_extract_from_csv_stores_nan_as_null(spark, scratch):
    from marketlens.sinks.files import export_extract

    df = spark.createDataFrame([("a", 1.5), ("b", float("nan")), ("c", None)], "k string, v double")
    path = export_csv(df, scratch, "p", "yyyymm_values", "202512")
    typed = files.scan_csv(spark, path)
    assert dict(typed.dtypes)["v"] == "string"
    assert export_extract(df, f"{scratch}/extract") == 3
    back = {r.k: r.v for r in spark.read.parquet(f"{scratch}/extract").collect()}
    assert back == {"a": 1.5, "b": None, "c": None}


def test_integer_dates_and_null_tokens(spark, scratch):
    from marketlens.operators import coercion

    df = spark.createDataFrame([(20250101, "NA", "x"), (20250215, "DE", "n/a")], "report_date bigint, country string, note string")
    rules = {"report_date": {"p": ["sales"]}, "month": {}}
    dated = coercion.coerce_dates(df, rules, "p", "202503_sales.csv")
    assert sorted(r.report_date.isoformat() for r in dated.collect()) == ["2025-01-01", "2025-02-15"]
    assert coercion.coerce_dates(df, rules, "other", "202503_sales.csv").dtypes == df.dtypes
    path = export_csv(df, scratch, "p", "yyyymm_tokens", "202503")
    back = files.scan_csv(spark, path, null_tokens=("n/a",))
    rows = {r.country: r.note for r in back.collect()}
    assert rows == {"NA": "x", "DE": None}
