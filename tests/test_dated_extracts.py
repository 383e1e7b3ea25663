"""Ruled date columns of exported files against Python's csv module."""

import csv
import datetime as dt
import io
import os
import re

import pyarrow.parquet as pq
import pytest

from marketlens.plans import dated_extracts
from marketlens.sources.tables import table_path
from tests.helpers import spark_rows


def _day(text):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}|\d{8}", text):
        return None
    try:
        return dt.datetime.strptime(text.replace("-", ""), "%Y%m%d").date().isoformat()
    except ValueError:
        return None


def _expected(files):
    newest = {}
    for f in files:
        if re.fullmatch(r"/exports/[^/]+/[^/]+/[^/]+\.csv", f["path"]) and f["content"]:
            rank = (f["modified_at"], f["file_id"])
            if f["path"] not in newest or rank > newest[f["path"]][0]:
                newest[f["path"]] = rank, f["content"]
    for path, (_, content) in newest.items():
        header, *records = [r or [""] for r in csv.reader(io.StringIO(content, newline=""))]
        project, name = path.split("/")[2], path.split("/")[-1][:-4]
        for column, projects in dated_extracts.DATE_RULES.items():
            ruled = any(project.startswith(p) and part in name for p, parts in projects.items() for part in parts)
            if ruled and column in header:
                i = header.index(column)
                values = [r[i] for r in records if i < len(r) and r[i]]
                days = [_day(v) for v in values]
                known = all(days)
                yield path, column, len(values), known, *((min(days), max(days)) if known and days else (None, None))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ruled_columns_become_dates(spark, data_dir, scratch, folder):
    root = os.path.join(data_dir, folder)
    found = spark_rows(dated_extracts.rule_dated_extracts(spark, root, out=scratch))
    expected = list(_expected(pq.read_table(table_path(root, "export_files")).to_pylist()))
    assert sorted(found) == sorted(expected) and expected
    for path, column, _, converted, first, _ in expected:
        extract = pq.read_table(f"{scratch}/extracts/{path.removeprefix('/exports/')}/extract.parquet")
        assert str(extract.schema.field(column).type) == ("date32[day]" if converted and first else "string")


def test_made_up_files(spark, scratch):
    """The files are made up for the test: repeated headers, short records, a header alone, an older copy, one bad day."""
    when = dt.datetime(2025, 12, 1)
    rows = [
        (1, "/exports/hotels_x/202512/app one.csv", when, 'date,date,n\n2025-01-02,x,007\n,y\n20250101,"a,b",8\n'),
        (2, "/exports/hotels_x/202512/web.csv", when, "report_date,month\n"),
        (3, "/exports/hotels_x/202512/web.csv", dt.datetime(2025, 11, 1), "report_date\nsoon\n"),
        (4, "/exports/loyalty/202512/app.csv", when, "date,k\n2025-02-30,1\n2025-02-03,2\n"),
        (5, "/exports/loyalty/202512/other.csv", when, "date\n2025-02-03\n"),
        (6, "/exports/loyalty/202512/app2.csv", when, ""),
    ]
    files = spark.createDataFrame(rows, "file_id long, path string, modified_at timestamp, content string")
    files.write.parquet(table_path(f"{scratch}/tables", "export_files"))
    found = spark_rows(dated_extracts.rule_dated_extracts(spark, f"{scratch}/tables", out=f"{scratch}/out"))
    assert sorted(found) == [
        ("/exports/hotels_x/202512/app one.csv", "date", 2, True, "2025-01-01", "2025-01-02"),
        ("/exports/hotels_x/202512/web.csv", "month", 0, True, None, None),
        ("/exports/hotels_x/202512/web.csv", "report_date", 0, True, None, None),
        ("/exports/loyalty/202512/app.csv", "date", 2, False, None, None),
    ]
    one = pq.read_table(f"{scratch}/out/extracts/hotels_x/202512/app one.csv/extract.parquet").to_pydict()
    assert one == {"date": [dt.date(2025, 1, 2), None, dt.date(2025, 1, 1)], "date_2": ["x", "y", "a,b"], "n": ["007", None, "8"]}
    assert pq.read_table(f"{scratch}/out/extracts/hotels_x/202512/web.csv/extract.parquet").num_rows == 0
