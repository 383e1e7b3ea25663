"""Market presence, cleaned downloads, source checks and restored catalogs, against reference SQL and by hand."""

import datetime as dt
import os

import pytest

from marketlens.plans import template_runs
from marketlens.sinks.texts import write_texts


def test_a_new_template_is_a_new_report(spark, sf, scratch):
    """The templates are made up for the test."""
    texts = [
        ("one.sql", "SELECT :start_date, 1"), ("x_app_ratings.sql", "SELECT :end_date AS a, 2.5 AS b"), ("bad.sql", "SELECT * FROM nowhere"),
        ("late.sql", "SELECT company, raise_error('stopped') FROM brand_domains"), ("notes.txt", "no template"),
    ]
    write_texts(spark.createDataFrame(texts, "target string, content string"), f"{scratch}/templates")
    found = {r.template: r for r in template_runs.run_templates(spark, sf, f"{scratch}/templates", f"{scratch}/results").collect()}
    assert found.keys() == {"one.sql", "x_app_ratings.sql", "bad.sql", "late.sql"}
    assert tuple(found["one.sql"]) == ("one.sql", "2023-11-01", 1.0, None)
    assert tuple(found["x_app_ratings.sql"]) == ("x_app_ratings.sql", "20251101", 2.5, None)
    assert "nowhere" in found["bad.sql"].error and "stopped" in found["late.sql"].error
