import datetime as dt
import os

from marketlens.operators import merge
from marketlens.plans import incremental
from marketlens.sources.tables import scan_table
from tests.helpers import assert_same_rows, spark_rows


def _files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_merge_equals_full_aggregation(spark, sf, duck, scratch):
    got = incremental.incremental_downloads_merge(spark, sf, out=f"{scratch}/t")
    assert_same_rows(got, duck, incremental.INCREMENTAL_DOWNLOADS_MERGE_SQL)


def test_days_add_folders_and_rewrite_none(spark, sf, duck, scratch):
    rows, path = scan_table(spark, sf, "app_downloads"), f"{scratch}/t"
    assert merge.merge_batches(spark, rows, path, until=dt.date(2024, 1, 5)) <= dt.date(2024, 1, 5)
    before = _files(path)
    merge.merge_batches(spark, rows, path, until=dt.date(2024, 1, 5))
    assert _files(path) == before
    merge.merge_batches(spark, rows, path, until=dt.date(2024, 1, 7))
    added = _files(path) - before
    assert before <= _files(path) and added and all("batch=2024-01-0" in name for name in added)
    merge.merge_batches(spark, rows, path)
    assert before <= _files(path)  # a month that is over counts instead of its days, which stay where they were
    assert_same_rows(merge.read_totals(spark, path), duck, incremental.INCREMENTAL_DOWNLOADS_MERGE_SQL)


def test_merge_stopped_between_two_folders(spark, sf, duck, scratch):
    """A day and a month have not been put in place when the run stops."""
    rows, path = scan_table(spark, sf, "app_downloads"), f"{scratch}/t"
    merge.merge_batches(spark, rows, path, until=dt.date(2024, 6, 9))
    days = sorted(name for name in os.listdir(path) if name.startswith("batch=2024-06-"))
    os.rename(f"{path}/{days[2]}", f"{scratch}/day")
    os.rename(f"{path}/batch=2023-11", f"{scratch}/month")
    merge.merge_batches(spark, rows, path, until=dt.date(2024, 6, 9))
    assert sorted(name for name in os.listdir(path) if name.startswith("batch=2024-06-")) == days
    merge.merge_batches(spark, rows, path)
    assert_same_rows(merge.read_totals(spark, path), duck, incremental.INCREMENTAL_DOWNLOADS_MERGE_SQL)


def test_rows_without_a_day_count_once(spark, scratch):
    schema = "month string, country string, company string, store string, app_id string, downloads long, ingested_at timestamp_ntz"
    when = dt.datetime(2025, 1, 2)
    rows = spark.createDataFrame([("2025-01", None, "a", "ios", "x", 5, None), ("2025-01", None, "a", "ios", "x", None, when)], schema)
    for _ in range(2):
        merge.merge_batches(spark, rows, f"{scratch}/t")
        assert spark_rows(merge.read_totals(spark, f"{scratch}/t")) == [("2025-01", None, "a", "ios", "x", 5, 2, when.isoformat())]
    assert merge.merge_batches(spark, rows.limit(0), f"{scratch}/empty") is None
    assert merge.read_totals(spark, f"{scratch}/empty").isEmpty()
