"""Small hand-built inputs for the exact semantics of the operators."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from marketlens.functions import naming, periods
from marketlens.operators import catalog as cat
from marketlens.operators import documents as doc
from marketlens.operators import metrics
from marketlens.operators import payloads as pl
from marketlens.plans import payload_reports


def test_history_and_recent_windows():
    w = periods.history_window(dt.date(2025, 1, 31))
    assert (w.first, w.last) == (dt.date(2022, 12, 1), dt.date(2024, 12, 1))
    assert len(w.months()) == 25
    r = periods.recent_window(dt.date(2025, 1, 31))
    assert (r.first_ym, r.last_ym) == ("2024-10", "2024-12")
    assert not ("20241202" <= w.last_compact)


def test_month_shift_over_many_years(spark):
    days = [dt.date(y, m, 15) for y in range(1999, 2004) for m in range(1, 13)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = df.select(
        "d", periods.shift_month("d", -1).alias("p"), periods.shift_month("d", 13).alias("n"),
        periods.shift_month("d", 0, "member").alias("m"), periods.shift_month("d", 0, "quoted").alias("q"),
    ).collect()
    for r in got:
        assert r.p == periods.add_months(r.d, -1) and r.n == periods.add_months(r.d, 13)
        assert r.m == f"#{r.d:%Y-%m}-01#" and r.q == f'"{r.d:%Y-%m}"'


def test_report_context():
    ctx = periods.report_context("202502")
    assert ctx.report_month == dt.date(2025, 1, 1)
    assert ctx.last_months == (dt.date(2024, 11, 1), dt.date(2024, 12, 1), dt.date(2025, 1, 1))
    assert ctx.axis_origin_text == "#2023-01-01 00:00:00#"


def test_shares_round_and_ties(spark):
    df = spark.createDataFrame([("X", "A", 1), ("X", "B", 7), ("Y", "B", 5), ("Y", "A", 5)], "country string, company string, tt bigint")
    out = df.transform(metrics.share_of_total, "tt", ["country"]).transform(metrics.rank_within, "tt", ["country"])
    got = {(r.country, r.company): (r.percentage, r["rank"]) for r in out.collect()}
    assert got[("X", "A")] == (13.0, 2) and got[("X", "B")] == (88.0, 1)
    assert got[("Y", "A")] == (50.0, 1) and got[("Y", "B")] == (50.0, 2)


def test_zero_total_share_is_null(spark):
    df = spark.createDataFrame([("X", "A", 0), ("X", "B", 0)], "country string, company string, tt bigint")
    assert all(r.percentage is None for r in df.transform(metrics.share_of_total, "tt", ["country"]).collect())


def test_growth_sequence(spark):
    vals = [0, 5, 0, 0, 4, 2]
    df = spark.createDataFrame([("c", f"2025-0{i + 1}", v) for i, v in enumerate(vals)], "company string, month string, x bigint")
    got = [r.growth for r in df.transform(metrics.period_growth, "x", ["company"], "month").orderBy("month").collect()]
    assert got[0] == 0 and math.isinf(got[1]) and got[2] == -1 and got[3] == 0 and math.isinf(got[4]) and got[5] == -0.5
    gap = spark.createDataFrame([("c", "2025-01", 10), ("c", "2025-03", 15)], "company string, month string, x bigint")
    assert [r.growth for r in gap.transform(metrics.period_growth, "x", ["company"], "month").orderBy("month").collect()] == [0.0, 0.5]


def _visits_body(entries):
    return json.dumps({"meta": {"status": "Success"}, "visits": entries})


def _audience_body(entries):
    return json.dumps({"meta": {"status": "Success"}, "data": [{"date": d, "dedup_data": {"total_deduplicated_audience": v}} for d, v in entries]})


PAYLOAD_SCHEMA = "fetch_id bigint, domain string, start_date string, end_date string, fetched_at timestamp_ntz, http_status int, body string, error string"


def _payloads(spark, rows):
    t = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(i, d, "2025-01", "2025-03", t + dt.timedelta(hours=i), 200, b, None) for i, (d, b) in enumerate(rows)], PAYLOAD_SCHEMA)


def test_repeated_dates_sum_in_visits_and_last_in_audience(spark):
    companies = spark.createDataFrame([("C", "T", ["d.example", "d.example"])], "company string, company_type string, domains array<string>")
    visits = _payloads(spark, [("d.example", _visits_body([{"date": "2025-01-01", "visits": 3}, {"date": "2025-01-01", "visits": 4},
                                                          {"date": "2025-02-30", "visits": 9}, {"date": "2025-02-01"}]))])
    w = periods.Window(dt.date(2025, 1, 1), dt.date(2025, 3, 1))
    r5 = {r.month: r.total_visits for r in payload_reports.company_traffic_of(visits, companies, w).collect()}
    assert r5 == {"2025-01": 7.0, "2025-02": 0.0}
    audience = _payloads(spark, [("d.example", _audience_body([("2025-01-01", 1.0), ("2025-01-01", 2.0), ("2025-02-01", 5.0)]))])
    visits2 = _payloads(spark, [("d.example", _visits_body([{"date": "2025-01-01", "visits": 3}, {"date": "2025-01-01", "visits": 4},
                                                           {"date": "2025-03-01", "visits": 8}]))])
    r6 = {r.month: (r.audience, r.total_visits) for r in payload_reports.audience_and_visits_of(visits2, audience, companies, w).collect()}
    assert r6 == {"2025-01": (2.0, 4.0), "2025-02": (5.0, 0.0)}


def test_audience_truncation_and_date_format(spark):
    companies = spark.createDataFrame([("C", "T", ["d.example"])], "company string, company_type string, domains array<string>")
    audience = _payloads(spark, [("d.example", _audience_body([("2025-03-01", 12.9), ("n/a", 1.0), ("2025-03-02", None)])),
                                 ("u.example", _audience_body([("2025-03-01", 1.0)]))])
    rows = payload_reports.domain_audience_of(audience, companies).collect()
    assert [(r.company, r.domain, r.date, r.audience) for r in rows] == [("C", "d.example", "01/03/2025", 12)]


def test_landing_statuses_and_bad_bodies(spark):
    rows = _payloads(spark, [("a", _visits_body([{"date": "2025-13-01", "visits": 1}, {"date": "2025-01-01", "visits": None},
                                                 {"visits": 2}, {"date": "2025-01-01", "visits": 2.5}])),
                             ("b", "not json"), ("c", json.dumps({"meta": {"status": "Error"}})), ("d", None)])
    got = [(r.domain, r.pos, r.raw_date, r.value, r.status) for r in pl.land_entries(rows, pl.VISITS).orderBy("pos").collect()]
    assert got == [("a", 0, "2025-13-01", 1.0, "bad_date"), ("a", 1, "2025-01-01", None, "missing_value"),
                   ("a", 2, None, 2.0, "bad_date"), ("a", 3, "2025-01-01", 2.5, "ok")]
    outcomes = {r.domain: r.outcome for r in pl.with_outcome(rows, pl.VISITS).collect()}
    assert outcomes == {"a": "ok", "b": "error_body", "c": "error_body", "d": "error_body"}


def _fetch_for_test(request):
    if request["domain"] == "bad.example":
        raise ConnectionError("made-up failure for the test")
    return {"http_status": 200, "body": _visits_body([]), "error": None}


def test_failing_fetch_is_recorded_and_others_go_on(spark):
    companies = spark.createDataFrame([("C", "T", ["ok.example", "bad.example"])], "company string, company_type string, domains array<string>")
    got = pl.fetch_payloads(pl.request_keys(companies, "2025-01", "2025-03"), _fetch_for_test, concurrency=2).collect()
    assert len(got) == 4
    bad = [r for r in got if r.domain == "bad.example"]
    assert all(r.http_status is None and "made-up failure" in r.error for r in bad)
    assert all(r.http_status == 200 and r.error is None for r in got if r.domain == "ok.example")


def test_snapshot_names():
    assert naming.snapshot_name("ecommerce_mm_yyyy", "202509") == "202509_ecommerce.csv"
    assert naming.snapshot_name("yyyymm_app_report", "202509") == "202509_app_report.csv"
    assert naming.snapshot_name("commerce_mm", "202509") == "202509_commerce.csv"


def test_snapshot_name_column_matches_python(spark):
    pats = ["ecommerce_mm_yyyy", "yyyymm_app_report", "_mm_x_yyyy_", "a_yyyymm_b"]
    df = spark.createDataFrame([(p,) for p in pats], "p string")
    got = [r.n for r in df.select(naming.snapshot_name_col(F.col("p"), "202512").alias("n")).collect()]
    assert got == [naming.snapshot_name(p, "202512") for p in pats]


def _catalog(spark, rows):
    return spark.createDataFrame(rows, "project string, dataset string, caption string, federated_name string, "
                                       "textscan_name string, object_id string, twb_file string")


def test_reconcile_extra_dataset(spark):
    t = _catalog(spark, [("p", "a", "x", "f", "t", "o", "w")])
    c = _catalog(spark, [("p", "a", "x", "f", "t", "o", None), ("p", "b", "y", "f", "t", "o", None)])
    diffs = cat.reconcile_keys(t, c).collect()
    assert [(r.level, r.kind, r.project, r.dataset) for r in diffs] == [("dataset", "extra", "p", "b")]
    assert [(r.action, r.dataset) for r in cat.suggest_actions(t, c).collect()] == [("remove_files", "b")]


def test_upsert_cases(spark):
    stored = _catalog(spark, [
        ("p", "later", "202501_later", "f1", "t1", "o1", None), ("p", "earlier", "202502_earlier", "f1", "t1", "o1", None),
        ("p", "equal", "202502_equal", "f1", "t1", "o1", None), ("p", "emptyid", "202502_emptyid", "f1", "t1", "", None),
        ("p", "suffix", "202502_suffix", "f1", "t1", "o1", None), ("p", "nostamp", "nostamp", "f1", "t1", "o1", None),
        ("p", "only_stored", "202502_only_stored", "f1", "t1", "o1", None),
    ])
    incoming = _catalog(spark, [
        ("p", "later", "202502_later", "f2", "t2", "o2", None), ("p", "earlier", "202501_earlier", "f2", "t2", "o2", None),
        ("p", "equal", "202502_equal.csv", "f2", "t2", "o2", None), ("p", "emptyid", "202502_emptyid", "f2", "t2", "o2", None),
        ("p", "suffix", "202502_suffix_v2", "f2", "t2", "o2", None), ("p", "nostamp", "202502_nostamp", "f2", "t2", "o2", None),
        ("p", "only_new", "202502_only_new", "f2", "t2", "o2", None),
    ])
    got = {r.dataset: r.source for r in cat.upsert_newest(stored, incoming).collect()}
    assert got == {"later": "incoming", "earlier": "stored", "equal": "stored", "emptyid": "incoming",
                   "suffix": "incoming", "nostamp": "incoming", "only_stored": "stored", "only_new": "incoming"}


WORKBOOK = """<workbook><datasources>
<datasource caption='200109_app' name='federated.a'><connection><named-connections>
<named-connection caption='200109_app' name='textscan.a'/></named-connections><metadata-records>
<metadata-record><parent-name>[200109_app_rank.csv]</parent-name><object-id>[rank_id]</object-id></metadata-record>
<metadata-record><parent-name>[200109_app.csv]</parent-name><object-id>[app_id]</object-id></metadata-record>
</metadata-records></connection></datasource></datasources>
<worksheets>
<worksheet name='none'><table><view><filter class='categorical'><groupfilter function='member' level='[none:country:nk]' member='"Egypt"'/></filter></view></table></worksheet>
<worksheet name='one'><table><view><filter class='categorical'><groupfilter function='member' level='[tmn:month:ok]' member='#2024-06-01#'/></filter></view></table></worksheet>
<worksheet name='two'><table><view><filter class='categorical'><groupfilter function='union'>
<groupfilter function='member' level='[none:month:nk]' member='"2024-01"'/><groupfilter function='member' level='[none:month:nk]' member='"2024-02"'/>
</groupfilter></filter></view></table></worksheet>
<worksheet name='four'><table><view><filter class='categorical'><groupfilter function='union'>
<groupfilter function='member' level='[none:country:nk]' member='"Oman"'/>
<groupfilter function='member' level='[none:month:nk]' member='"2024-01"'/><groupfilter function='member' level='[none:month:nk]' member='"2024-02"'/>
<groupfilter function='member' level='[none:month:nk]' member='"2024-03"'/><groupfilter function='member' level='[none:month:nk]' member='"2024-04"'/>
</groupfilter></filter></view></table></worksheet>
</worksheets></workbook>"""


def test_identifier_match_exact_and_contains(spark):
    parsed = doc.parse_workbooks(spark.createDataFrame([(1, WORKBOOK)], "workbook_id bigint, xml string"))
    exact = doc.resolve_ids(parsed, "exact").collect()[0]
    loose = doc.resolve_ids(parsed, "contains").collect()[0]
    assert (exact.textscan_name, exact.object_id) == ("textscan.a", "[app_id]")
    assert loose.object_id == "[rank_id]"


def test_filter_roll_member_counts(spark):
    parsed = doc.parse_workbooks(spark.createDataFrame([(1, WORKBOOK)], "workbook_id bigint, xml string"))
    got = {r.worksheet: list(r.new_members) for r in doc.roll_filters(parsed, ["2024-11", "2024-12", "2025-01"]).collect()}
    assert got == {"one": ["#2025-01-01#"], "two": ['"2024-12"', '"2025-01"'], "four": ['"Oman"', '"2024-11"', '"2024-12"', '"2025-01"']}


def test_malformed_document_gives_no_rows(spark):
    parsed = doc.parse_workbooks(spark.createDataFrame([(1, WORKBOOK[:200])], "workbook_id bigint, xml string"))
    assert doc.extract_sources(parsed).count() == 0 and doc.roll_filters(parsed, ["2025-01"]).count() == 0


def test_cascading_replacement_and_dry_run(spark):
    docs = spark.createDataFrame([("aab", [(-1, 1, "a", "b"), (-1, 2, "b", "c")])],
                                 "xml string, rules array<struct<k:int, ord:int, old:string, new:string>>")
    r = doc.replace_all(docs).collect()[0]
    assert (r.xml, r.hits) == ("ccc", 5)
    hits = [(c.old, c.old_hits, c.new_hits) for c in doc.count_hits(docs).select("__c.*").collect()]
    assert hits == [("a", 2, 1), ("b", 1, 0)]


def test_empty_old_does_nothing(spark):
    docs = spark.createDataFrame([("abc", [(0, 1, "", "x")])], "xml string, rules array<struct<k:int, ord:int, old:string, new:string>>")
    r = doc.replace_all(docs).collect()[0]
    assert (r.xml, r.hits) == ("abc", 0)


def test_surrogate_ids_by_project_and_stable(spark):
    df = spark.createDataFrame([("p1", "202512_a.csv"), ("p2", "202512_a.csv")], "project string, name string")
    def ids():
        f, t, o = naming.source_ids(F.col("project"), F.col("name"), "salt")
        return {r.project: (r.f, r.t, r.o) for r in df.select("project", f.alias("f"), t.alias("t"), o.alias("o")).collect()}
    first, second = ids(), ids()
    assert first == second and first["p1"] != first["p2"]
    f, t, o = first["p1"]
    assert f.startswith("federated.") and len(f) == 36 and t.startswith("textscan.") and len(t) == 35
    assert o.startswith("[202512_a.csv_") and o.endswith("]") and o[14:-1].isupper() and len(o[14:-1]) == 32


@pytest.mark.parametrize("label,want", [
    ("[p] Title, 2025-10", ("p", "2025-10", "Title, 2025-10")),
    ("No prefix 2024-01", (None, "2024-01", "No prefix 2024-01")),
    ("[p]   Spaced", ("p", None, "Spaced")),
])
def test_report_labels(spark, label, want):
    project, ym, title = naming.parse_report_label(F.lit(label))
    r = spark.range(1).select(project.alias("p"), ym.alias("y"), title.alias("t")).collect()[0]
    assert (r.p, r.y, r.t) == want


def _fetch_with_missing_fields(request):
    # made-up transport for the test: answers with missing markers instead of values
    return {"http_status": float("nan"), "body": None, "error": "timed out"}


def test_fetch_with_missing_status(spark):
    companies = spark.createDataFrame([("C", "T", ["x.example"])], "company string, company_type string, domains array<string>")
    got = pl.fetch_payloads(pl.request_keys(companies, "2025-01", "2025-03"), _fetch_with_missing_fields, 1).collect()
    assert [(r.http_status, r.body, r.error) for r in got] == [(None, None, "timed out")] * 2


def _fetch_ok(request):
    # made-up API answer for the test
    return {"http_status": 200, "body": _visits_body([{"date": "2025-01-01", "visits": 1}]), "error": None}


def test_fetch_lands_once_per_domain_and_endpoint(spark, scratch):
    companies = spark.createDataFrame(
        [("C", "T", ["a.example", "b.example", "a.example"]), ("D", "T", ["b.example"])],
        "company string, company_type string, domains array<string>",
    )
    requests = pl.request_keys(companies, "2025-01", "2025-03")
    landed = payload_reports.api_payload_fetch_of(requests, _fetch_ok, f"{scratch}/landed", concurrency=2)
    rows = landed.collect()
    assert sorted((r.endpoint, r.domain) for r in rows) == [
        ("audience", "a.example"), ("audience", "b.example"), ("visits", "a.example"), ("visits", "b.example")]
    assert len({r.fetch_id for r in rows}) == 4
    assert {r.start_date for r in rows} == {"2025-01"} and {r.end_date for r in rows} == {"2025-03"}
    again = spark.read.parquet(f"{scratch}/landed").count()
    assert again == 4
