"""Randomised comparisons with plain Python and pandas, many cases per Spark job."""

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from marketlens.functions import periods
from marketlens.operators import documents as doc
from marketlens.operators import metrics

RULES_TYPE = "array<struct<k:int, ord:int, old:string, new:string>>"


def _random_case(rng):
    text = "".join(rng.choice("ab c") for _ in range(rng.randint(0, 30)))
    rules = []
    for ord_ in range(1, rng.randint(1, 4) + 1):
        old = "".join(rng.choice("abc") for _ in range(rng.randint(0, 3)))
        new = "".join(rng.choice("abc ") for _ in range(rng.randint(0, 3)))
        rules.append((-len(old), ord_, old, new))
    return text, sorted(rules)


def test_replacements_match_str_replace(spark):
    rng = random.Random(7)
    cases = [_random_case(rng) for _ in range(300)]
    df = spark.createDataFrame([(i, t, r) for i, (t, r) in enumerate(cases)], f"id int, xml string, rules {RULES_TYPE}")
    got = {r.id: (r.xml, r.hits) for r in doc.replace_all(df).collect()}
    counts = {}
    for r in doc.count_hits(df).select("id", "__c.*").collect():
        counts.setdefault(r.id, []).append((r.ord, r.old_hits, r.new_hits))
    for i, (text, rules) in enumerate(cases):
        t, hits = text, 0
        for _, _, old, new in rules:
            if old:
                hits += t.count(old)
                t = t.replace(old, new)
        assert got[i] == (t, hits), (text, rules)
        want = [(o, text.count(old) if old else 0, text.count(new) if new else 0) for _, o, old, new in rules]
        assert sorted(counts[i]) == sorted(want), (text, rules)


def test_growth_matches_pandas_pct_change(spark):
    rng = random.Random(11)
    rows = []
    for c in range(40):
        months = sorted(rng.sample(range(24), rng.randint(1, 12)))
        for m in months:
            rows.append((f"c{c}", f"{2024 + m // 12}-{m % 12 + 1:02d}", rng.choice([0, 0, 1, 2, 5, 10, 100])))
    df = spark.createDataFrame(rows, "company string, month string, x bigint")
    got = {(r.company, r.month): r.growth for r in df.transform(metrics.period_growth, "x", ["company"], "month").collect()}
    pdf = pd.DataFrame(rows, columns=["company", "month", "x"]).sort_values(["company", "month"])
    pdf["g"] = pdf.groupby("company")["x"].pct_change().fillna(0.0)
    for r in pdf.itertuples():
        assert got[(r.company, r.month)] == r.g, r


def test_rollup_matches_pandas_sum(spark):
    rng = random.Random(3)
    rows = [(rng.choice("abc"), rng.choice(["2025-01", "2025-02"]), rng.choice([None, 1.0, 2.5])) for _ in range(500)]
    df = spark.createDataFrame(rows, "company string, month string, v double")
    got = {(r.company, r.month): r.v for r in metrics.monthly_rollup(df, ["company", "month"], ["v"]).collect()}
    want = pd.DataFrame(rows, columns=["company", "month", "v"]).groupby(["company", "month"])["v"].sum()
    assert got == {k: float(v) for k, v in want.items()}


def test_month_arithmetic_agrees_with_spark(spark):
    days = [dt.date(y, m, d) for y in range(1998, 2031) for m in range(1, 13) for d in (1, 28)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    ks = (-25, -12, -3, -1, 1, 13)
    got = df.select("d", *[periods.shift_month("d", k).alias(f"k{i}") for i, k in enumerate(ks)]).collect()
    for r in got:
        for i, k in enumerate(ks):
            assert r[f"k{i}"] == periods.add_months(r.d, k)
    stamps = df.select(F.date_format("d", "yyyyMM").alias("s")).distinct().collect()
    for r in stamps:
        ctx = periods.report_context(r.s)
        assert ctx.report_month == periods.add_months(periods.parse_stamp(r.s), -1)
        assert ctx.axis_origin == periods.add_months(ctx.report_month, -24)
        assert len(periods.history_window(periods.parse_stamp(r.s)).months()) == 25
