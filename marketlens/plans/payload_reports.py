"""Traffic API reports: landing, fetch health, gaps and the company rollups.

The payload tables hold one row per fetch; entries come out of the JSON
bodies with ``from_json`` and ``posexplode``.  Rollups aggregate entries to
(domain, date) before the domain-to-company join, and the company mapping
(a small dimension) is joined as distinct (company, domain) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import periods
from marketlens.operators import metrics
from marketlens.operators import payloads as pl
from marketlens.plans.config import CURRENT_RUN, ReportRun
from marketlens.session import job_dir
from marketlens.sinks.files import export_csv, read_export, write_table
from marketlens.sources.tables import scan_table

COMPANY_TRAFFIC_HEADERS = {
    "month": "Month",
    "company": "Company",
    "total_visits": "Total Visit",
    "unique_visits": "Unique Visit",
    "growth": "Unique Visit Growth from Last Month",
}
AUDIENCE_AND_VISITS_HEADERS = {
    "month": "Month",
    "company": "Company",
    "audience": "Deduplicated Audience",
    "total_visits": "Total Visits",
    "growth": "Unique Visit Growth from Last Month",
}


def _payloads(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return scan_table(spark, root, "visit_payloads"), scan_table(spark, root, "audience_payloads")


def land_payloads(visits: DataFrame, audience: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write the landed entries, their quarantine and the failed fetches under ``path``.

    ``entries`` holds every entry; ``quarantine`` the entries whose status
    is not ok; ``failed_fetches`` the fetches with a non-200 status, an error
    text or an error body.  The default mode replaces the landing.
    """
    entries = pl.land_all(visits, audience)
    entries.write.mode(mode).partitionBy("endpoint").parquet(f"{path}/entries")
    landed = visits.sparkSession.read.schema(entries.schema).parquet(f"{path}/entries")
    landed.where(F.col("status") != "ok").write.mode(mode).parquet(f"{path}/quarantine")
    failed = pl.outcomes_all(visits, audience).where((F.col("outcome") != "ok") | F.col("error").isNotNull())
    failed.write.mode(mode).parquet(f"{path}/failed_fetches")
    return path


def payload_landing(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN, out: str | None = None) -> DataFrame:
    """Land both payload tables and return the landed entries."""
    path = out or job_dir(spark, "payload_landing")
    payloads = _payloads(spark, root)
    land_payloads(*payloads, path)
    return spark.read.schema(pl.land_all(*payloads).schema).parquet(f"{path}/entries").select(*pl.ENTRY_COLUMNS)


def fetch_status_summary(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN) -> DataFrame:
    """Per endpoint and domain: attempts, failures and the latest outcome."""
    return pl.latest_fetch(pl.outcomes_all(*_payloads(spark, root)))


def refetch_plan(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN) -> DataFrame:
    """Listed domains to fetch again, per endpoint, with the reason."""
    companies = scan_table(spark, root, "brand_domains")
    wanted = pl.request_keys(companies, "", "").select("endpoint", "domain")
    latest = pl.latest_fetch(pl.outcomes_all(*_payloads(spark, root))).select("endpoint", "domain", "last_outcome")
    plan = wanted.join(latest, ["endpoint", "domain"], "left")
    reason = F.coalesce(F.col("last_outcome"), F.lit("never_fetched"))
    return plan.where(reason != "ok").select("endpoint", "domain", reason.alias("reason"))


def domain_coverage_audit(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN) -> DataFrame:
    """Every listed or fetched domain with its owners and whether usable data exist."""
    companies = scan_table(spark, root, "brand_domains")
    owners = pl.listed_domains(companies).groupBy("domain").agg(F.sort_array(F.collect_set("company")).alias("companies"))
    usable = pl.outcomes_all(*_payloads(spark, root)).groupBy("domain").agg(
        F.bool_or((F.col("endpoint") == "visits") & (F.col("outcome") == "ok")).alias("has_visits"),
        F.bool_or((F.col("endpoint") == "audience") & (F.col("outcome") == "ok")).alias("has_audience"),
    )
    both = owners.join(usable, "domain", "full_outer")
    return both.select(
        "domain",
        F.coalesce(F.col("companies"), F.array().cast("array<string>")).alias("companies"),
        F.coalesce(F.col("has_visits"), F.lit(False)).alias("has_visits"),
        F.coalesce(F.col("has_audience"), F.lit(False)).alias("has_audience"),
    )


def series_gap_report(
    spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN, first: str = "2023-01", last: str = "2025-12"
) -> DataFrame:
    """Per endpoint and domain with an ok payload: months of the range no ok payload covers."""
    visits, audience = _payloads(spark, root)
    ok = pl.outcomes_all(visits, audience).where(F.col("outcome") == "ok").select("endpoint", "fetch_id", "domain")
    dates = pl.land_all(visits, audience).where(F.col("date").isNotNull()).select("endpoint", "fetch_id", "date")
    lo = periods.parse_stamp(first.replace("-", ""))
    hi = periods.parse_stamp(last.replace("-", ""))
    in_range = dates.where((F.col("date") >= F.lit(lo)) & (F.col("date") < F.lit(periods.add_months(hi, 1))))
    covered = (
        in_range.join(ok, ["endpoint", "fetch_id"], "inner")
        .groupBy("endpoint", "domain")
        .agg(F.collect_set(F.date_format("date", "yyyy-MM")).alias("__covered"))
    )
    domains = ok.select("endpoint", "domain").distinct()
    months = F.transform(F.sequence(F.lit(lo), F.lit(hi), F.expr("interval 1 month")), lambda m: F.date_format(m, "yyyy-MM"))
    gaps = domains.join(covered, ["endpoint", "domain"], "left").select(
        "endpoint", "domain",
        F.array_except(months, F.coalesce(F.col("__covered"), F.array().cast("array<string>"))).alias("missing_months"),
    )
    return gaps.withColumn("missing", F.size("missing_months").cast("int"))


def payload_entry_conflicts(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN) -> DataFrame:
    """Dates repeated inside one payload with all values, their sum and the last one."""
    entries = pl.land_all(*_payloads(spark, root)).where(F.col("status") == "ok")
    g = entries.groupBy("endpoint", "fetch_id", "date").agg(
        F.count(F.lit(1)).cast("int").alias("entries"),
        F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("__vals"),
        F.sum("value").alias("sum_value"),
        F.max_by("value", "pos").alias("last_value"),
    )
    return g.where(F.col("entries") > 1).select(
        "endpoint", "fetch_id", "date", "entries",
        F.transform("__vals", lambda x: x["value"]).alias("values_in_order"), "sum_value", "last_value",
    )


def _in_window(col: str, w: periods.Window):
    return (F.col(col) >= F.lit(w.first)) & (F.col(col) < F.lit(w.end_exclusive))


def company_traffic_of(visits: DataFrame, companies: DataFrame, window: periods.Window) -> DataFrame:
    """Monthly visits per company over its listed domains, with growth.

    Every payload holding the array counts (repeats included), repeated
    dates are summed and a missing count is 0.  Entries are summed per
    (domain, month) before the company join.
    """
    entries = (
        pl.land_counts(visits, pl.VISITS)
        .where(_in_window("date", window))
        .groupBy("domain", F.date_format("date", "yyyy-MM").alias("month"))
        .agg(F.sum("value").alias("total_visits"))
    )
    monthly = pl.attach_company(entries, companies).groupBy("month", "company").agg(
        F.sum("total_visits").alias("total_visits")
    )
    out = monthly.withColumn("unique_visits", F.col("total_visits"))
    out = out.transform(metrics.period_growth, "total_visits", ["company"], "month")
    return out.select("month", "company", "total_visits", "unique_visits", "growth")


def company_traffic(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN, out: str | None = None) -> DataFrame:
    """Company visit rollup of the recent window, exported as a stamped CSV."""
    report = company_traffic_of(scan_table(spark, root, "visit_payloads"), scan_table(spark, root, "brand_domains"), run.recent)
    base = out or job_dir(spark, "company_traffic")
    path = export_csv(report, base, "key_brands", "yyyymm_company_traffic", run.stamp, COMPANY_TRAFFIC_HEADERS)
    return read_export(spark, path, report.schema)


def _latest_valid(entries: DataFrame) -> DataFrame:
    """Per (domain, date): the last valid entry of the latest fetch holding one."""
    return metrics.keep_last(entries, ["domain", "date"], ["fetched_at", "fetch_id", "pos"], ["value"])


def audience_and_visits_of(
    visits: DataFrame, audience: DataFrame, companies: DataFrame, window: periods.Window
) -> DataFrame:
    """Audience-driven monthly audience and visits per company, growth on the audience."""
    keep = ("fetched_at",)
    aud = (
        pl.land_entries(audience, pl.AUDIENCE, keep)
        .where(F.col("status") == "ok")
        .where(_in_window("date", window))
        .transform(_latest_valid)
        .withColumnRenamed("value", "audience")
    )
    vis = (
        pl.land_counts(visits, pl.VISITS, keep)
        .where(_in_window("date", window))
        .transform(_latest_valid)
        .withColumnRenamed("value", "total_visits")
    )
    pairs = aud.join(vis, ["domain", "date"], "left").withColumn(
        "total_visits", F.coalesce(F.col("total_visits"), F.lit(0.0))
    )
    monthly = (
        pl.attach_company(pairs, companies)
        .groupBy(F.date_format("date", "yyyy-MM").alias("month"), "company")
        .agg(F.sum("audience").alias("audience"), F.sum("total_visits").alias("total_visits"))
    )
    out = monthly.transform(metrics.period_growth, "audience", ["company"], "month")
    return out.select("month", "company", "audience", "total_visits", "growth")


def audience_and_visits(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN, out: str | None = None) -> DataFrame:
    """Audience and visits rollup of the recent window, exported as a stamped CSV."""
    visits, audience = _payloads(spark, root)
    report = audience_and_visits_of(visits, audience, scan_table(spark, root, "brand_domains"), run.recent)
    base = out or job_dir(spark, "audience_and_visits")
    path = export_csv(report, base, "key_brands", "yyyymm_audience_and_visits", run.stamp, AUDIENCE_AND_VISITS_HEADERS)
    return read_export(spark, path, report.schema)


def domain_audience_of(audience: DataFrame, companies: DataFrame) -> DataFrame:
    """Per listed domain and valid entry: company, ``dd/MM/yyyy`` date, whole audience."""
    entries = pl.land_entries(audience, pl.AUDIENCE).where(F.col("status") == "ok")
    tagged = pl.attach_company(entries, companies)
    return tagged.select(
        "company", "domain", F.date_format("date", periods.DAY_MONTH_YEAR).alias("date"),
        F.col("value").cast("bigint").alias("audience"),
    )


def domain_audience(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN, out: str | None = None) -> DataFrame:
    """Audience per listed domain and date, exported as a stamped CSV."""
    report = domain_audience_of(scan_table(spark, root, "audience_payloads"), scan_table(spark, root, "brand_domains"))
    base = out or job_dir(spark, "domain_audience")
    path = export_csv(report, base, "key_brands", "yyyymm_domain_audience", run.stamp)
    return read_export(spark, path, report.schema)


def land_fetches(fetched: DataFrame, path: str) -> DataFrame:
    """Persist fetched responses once and split them per endpoint table shape.

    Returns the landed responses read back, so later steps never re-run the
    requests.
    """
    ids = F.xxhash64("endpoint", "domain", "start_date", "end_date", "fetched_at")
    write_table(fetched.withColumn("fetch_id", F.coalesce("fetch_id", ids)), path, ("endpoint",))
    return fetched.sparkSession.read.parquet(path)


def api_payload_fetch_of(requests: DataFrame, fetch: pl.Fetch, path: str, concurrency: int = 8) -> DataFrame:
    """Send every request (see :func:`marketlens.operators.payloads.request_keys`) once and land the responses at ``path``."""
    return land_fetches(pl.fetch_payloads(requests, fetch, concurrency), path)


# Reference SQL (DuckDB) ---------------------------------------------------

_ENTRIES_CTES = """
vp AS (
  SELECT fetch_id, domain, json_extract(body, '$.visits') AS arr FROM visit_payloads WHERE json_valid(body)
), ap AS (
  SELECT fetch_id, domain, json_extract(body, '$.data') AS arr FROM audience_payloads WHERE json_valid(body)
), e AS (
  SELECT 'visits' AS endpoint, fetch_id, domain, p AS pos, json_extract(arr, '$[' || p || ']') AS el, 'visits' AS k
  FROM vp, range(CAST(json_array_length(arr) AS BIGINT)) t(p) WHERE json_type(arr) = 'ARRAY'
  UNION ALL
  SELECT 'audience', fetch_id, domain, p, json_extract(arr, '$[' || p || ']'), 'audience'
  FROM ap, range(CAST(json_array_length(arr) AS BIGINT)) t(p) WHERE json_type(arr) = 'ARRAY'
), v AS (
  SELECT endpoint, fetch_id, domain, CAST(pos AS INTEGER) AS pos,
         json_extract_string(el, '$.date') AS raw_date,
         CASE WHEN k = 'visits' THEN json_extract(el, '$.visits') ELSE json_extract(el, '$.dedup_data.total_deduplicated_audience') END AS vj
  FROM e
), entries AS (
  SELECT endpoint, fetch_id, domain, pos, raw_date,
         CASE WHEN regexp_matches(raw_date, '^\\d{4}-\\d{2}-\\d{2}$') THEN CAST(try_strptime(raw_date, '%Y-%m-%d') AS DATE) END AS date,
         CASE WHEN json_type(vj) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(vj, '$') AS DOUBLE) END AS value
  FROM v
)
"""

PAYLOAD_LANDING_SQL = "WITH" + _ENTRIES_CTES + """
SELECT endpoint, fetch_id, domain, pos, raw_date, date, value,
       CASE WHEN date IS NULL THEN 'bad_date' WHEN value IS NULL THEN 'missing_value' ELSE 'ok' END AS status
FROM entries
"""

_OUTCOMES_CTES = """
f AS (
  SELECT 'visits' AS endpoint, fetch_id, domain, fetched_at, http_status,
         json_valid(body) AND json_type(json_extract(body, '$.visits')) = 'ARRAY' AS has_array
  FROM visit_payloads
  UNION ALL
  SELECT 'audience', fetch_id, domain, fetched_at, http_status,
         json_valid(body) AND json_type(json_extract(body, '$.data')) = 'ARRAY'
  FROM audience_payloads
), o AS (
  SELECT *, CASE WHEN http_status IS NULL THEN 'transport_error' WHEN http_status <> 200 THEN 'http_error'
                 WHEN has_array IS NOT TRUE THEN 'error_body' ELSE 'ok' END AS outcome
  FROM f
), latest AS (
  SELECT endpoint, domain, COUNT(*) AS attempts, COUNT(*) FILTER (WHERE outcome <> 'ok') AS failures,
         arg_max(fetched_at, (fetched_at, fetch_id)) AS last_fetched_at,
         arg_max(outcome, (fetched_at, fetch_id)) AS last_outcome
  FROM o GROUP BY endpoint, domain
)
"""

FETCH_STATUS_SUMMARY_SQL = "WITH" + _OUTCOMES_CTES + "SELECT * FROM latest"

REFETCH_PLAN_SQL = "WITH" + _OUTCOMES_CTES + """
, listed AS (SELECT DISTINCT unnest(domains) AS domain FROM brand_domains)
SELECT e.endpoint, l.domain, COALESCE(latest.last_outcome, 'never_fetched') AS reason
FROM listed l CROSS JOIN (VALUES ('visits'), ('audience')) e(endpoint)
LEFT JOIN latest ON latest.endpoint = e.endpoint AND latest.domain = l.domain
WHERE COALESCE(latest.last_outcome, 'never_fetched') <> 'ok'
"""

DOMAIN_COVERAGE_AUDIT_SQL = "WITH" + _OUTCOMES_CTES + """
, owners AS (
  SELECT domain, list_sort(list_distinct(list(company))) AS companies
  FROM (SELECT company, unnest(domains) AS domain FROM brand_domains) GROUP BY domain
), doms AS (SELECT domain FROM owners UNION SELECT domain FROM o)
SELECT d.domain, COALESCE(owners.companies, []::VARCHAR[]) AS companies,
       EXISTS (SELECT 1 FROM o WHERE o.domain = d.domain AND o.endpoint = 'visits' AND o.outcome = 'ok') AS has_visits,
       EXISTS (SELECT 1 FROM o WHERE o.domain = d.domain AND o.endpoint = 'audience' AND o.outcome = 'ok') AS has_audience
FROM doms d LEFT JOIN owners USING (domain)
"""

SERIES_GAP_REPORT_SQL = "WITH" + _OUTCOMES_CTES + "," + _ENTRIES_CTES + """
, months AS (
  SELECT strftime(d, '%Y-%m') AS month FROM generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) t(d)
), okd AS (SELECT DISTINCT endpoint, domain FROM o WHERE outcome = 'ok'),
cov AS (
  SELECT DISTINCT e.endpoint, e.domain, strftime(e.date, '%Y-%m') AS month
  FROM entries e JOIN o ON o.endpoint = e.endpoint AND o.fetch_id = e.fetch_id AND o.outcome = 'ok'
  WHERE e.date IS NOT NULL
)
SELECT okd.endpoint, okd.domain,
       COALESCE((SELECT list(m.month ORDER BY m.month) FROM months m
                 WHERE NOT EXISTS (SELECT 1 FROM cov WHERE cov.endpoint = okd.endpoint AND cov.domain = okd.domain AND cov.month = m.month)), []::VARCHAR[]) AS missing_months,
       CAST((SELECT COUNT(*) FROM months m
             WHERE NOT EXISTS (SELECT 1 FROM cov WHERE cov.endpoint = okd.endpoint AND cov.domain = okd.domain AND cov.month = m.month)) AS INTEGER) AS missing
FROM okd
"""

PAYLOAD_ENTRY_CONFLICTS_SQL = "WITH" + _ENTRIES_CTES + """
, ok AS (SELECT * FROM entries WHERE date IS NOT NULL AND value IS NOT NULL)
SELECT endpoint, fetch_id, date, CAST(COUNT(*) AS INTEGER) AS entries, list(value ORDER BY pos) AS values_in_order,
       SUM(value) AS sum_value, arg_max(value, pos) AS last_value
FROM ok GROUP BY endpoint, fetch_id, date HAVING COUNT(*) > 1
"""

COMPANY_TRAFFIC_SQL = "WITH" + _ENTRIES_CTES + """
, listed AS (SELECT DISTINCT company, unnest(domains) AS domain FROM brand_domains),
m AS (
  SELECT strftime(e.date, '%Y-%m') AS month, l.company, SUM(COALESCE(e.value, 0)) AS total_visits
  FROM entries e JOIN listed l ON l.domain = e.domain
  WHERE e.endpoint = 'visits' AND e.date >= DATE '2025-09-01' AND e.date < DATE '2025-12-01'
  GROUP BY ALL
), g AS (SELECT *, LAG(total_visits) OVER (PARTITION BY company ORDER BY month) AS prev FROM m)
SELECT month, company, total_visits, total_visits AS unique_visits,
       CASE WHEN prev IS NULL THEN 0.0 WHEN prev = 0 THEN CASE WHEN total_visits > 0 THEN 'inf'::DOUBLE ELSE 0.0 END
            ELSE total_visits / prev - 1 END AS growth
FROM g
"""

DOMAIN_AUDIENCE_SQL = "WITH" + _ENTRIES_CTES + """
, listed AS (SELECT DISTINCT company, unnest(domains) AS domain FROM brand_domains)
SELECT l.company, e.domain, strftime(e.date, '%d/%m/%Y') AS date, CAST(trunc(e.value) AS BIGINT) AS audience
FROM entries e JOIN listed l ON l.domain = e.domain
WHERE e.endpoint = 'audience' AND e.date IS NOT NULL AND e.value IS NOT NULL
"""

AUDIENCE_AND_VISITS_SQL = "WITH" + _ENTRIES_CTES + """
, fe AS (
  SELECT e.*, COALESCE(v.fetched_at, a.fetched_at) AS fetched_at
  FROM entries e
  LEFT JOIN visit_payloads v ON e.endpoint = 'visits' AND v.fetch_id = e.fetch_id
  LEFT JOIN audience_payloads a ON e.endpoint = 'audience' AND a.fetch_id = e.fetch_id
  WHERE e.date >= DATE '2025-09-01' AND e.date < DATE '2025-12-01'
), aud AS (
  SELECT domain, date, arg_max(value, (fetched_at, fetch_id, pos)) AS audience
  FROM fe WHERE endpoint = 'audience' AND value IS NOT NULL GROUP BY domain, date
), vis AS (
  SELECT domain, date, arg_max(COALESCE(value, 0), (fetched_at, fetch_id, pos)) AS visits
  FROM fe WHERE endpoint = 'visits' GROUP BY domain, date
), listed AS (SELECT DISTINCT company, unnest(domains) AS domain FROM brand_domains),
m AS (
  SELECT strftime(aud.date, '%Y-%m') AS month, l.company, SUM(aud.audience) AS audience,
         SUM(COALESCE(vis.visits, 0)) AS total_visits
  FROM aud LEFT JOIN vis USING (domain, date) JOIN listed l ON l.domain = aud.domain
  GROUP BY ALL
), g AS (SELECT *, LAG(audience) OVER (PARTITION BY company ORDER BY month) AS prev FROM m)
SELECT month, company, audience, total_visits,
       CASE WHEN prev IS NULL THEN 0.0 WHEN prev = 0 THEN CASE WHEN audience > 0 THEN 'inf'::DOUBLE ELSE 0.0 END
            ELSE audience / prev - 1 END AS growth
FROM g
"""
