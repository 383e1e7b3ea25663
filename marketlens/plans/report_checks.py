"""Checks between sources and over time, to run before reports go out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import periods
from marketlens.operators import metrics
from marketlens.operators import payloads as pl
from marketlens.plans.config import CURRENT_RUN, ReportRun
from marketlens.plans.payload_reports import PAYLOAD_LANDING_SQL
from marketlens.sources.tables import scan_table

FETCHED = periods.Window(dt.date(2023, 1, 1), dt.date(2025, 12, 1))
USUAL_MONTHS = 12
FAR = 3


def _number(name: str) -> Column:
    """A value, with NaN as missing."""
    return F.when(~F.isnan(name), F.col(name))


def compare_visits(payloads: DataFrame, web: DataFrame, window: periods.Window = FETCHED) -> DataFrame:
    """Monthly visits per domain from the traffic API and from the web traffic table, side by side.

    The API side takes the last usable entry of the latest fetch for each date,
    so fetching again changes nothing; the table side adds up worldwide rows.
    A side without usable values is missing, not 0.
    """
    inside = (F.col("date") >= F.lit(window.first)) & (F.col("date") < F.lit(window.end_exclusive))
    entries = pl.land_entries(payloads, pl.VISITS, ("fetched_at",)).where((F.col("status") == "ok") & inside)
    last = metrics.keep_last(entries, ["domain", "date"], ["fetched_at", "fetch_id", "pos"], ["value"])
    api = last.groupBy("domain", F.trunc("date", "MM").alias("month")).agg(F.sum("value").alias("api_visits"))
    rows = web.select("domain", F.col("month").cast("date").alias("date"), "country", _number("visits").alias("visits"))
    table = rows.where((F.col("country") == "Worldwide") & inside).groupBy("domain", F.trunc("date", "MM").alias("month")).agg(
        F.sum("visits").alias("table_visits")
    ).where("table_visits IS NOT NULL")
    return api.join(table, ["domain", "month"], "full_outer").select(
        "domain", "month", "api_visits", "table_visits", (F.col("api_visits") - F.col("table_visits")).alias("difference")
    )


def visits_source_check(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN) -> DataFrame:
    """Each domain's monthly visits in both sources and how far they are apart."""
    return compare_visits(scan_table(spark, root, "visit_payloads"), scan_table(spark, root, "web_traffic"))


def far_from_usual(figures: DataFrame, report_month: dt.date) -> DataFrame:
    """Figures of the report month that are missing or far from their own median over the year before.

    ``figures`` holds source, company, month (its first day) and figure, once
    for each.  Far means over ``FAR`` times the median, or below it by as much.
    """
    first = periods.add_months(report_month, -USUAL_MONTHS)
    now = F.col("month") == F.lit(report_month)
    known = figures.where(F.col("month").between(F.lit(first), F.lit(report_month)) & F.col("figure").isNotNull())
    both = known.groupBy("source", "company").agg(
        F.max(F.when(now, F.col("figure"))).alias("figure"), F.median(F.when(~now, F.col("figure"))).alias("usual")
    ).where("usual IS NOT NULL")
    reason = (
        F.when(F.col("figure").isNull(), "missing")
        .when(F.col("figure") > FAR * F.col("usual"), "high")
        .when(FAR * F.col("figure") < F.col("usual"), "low")
    )
    return both.withColumn("reason", reason).where("reason IS NOT NULL").select("source", "company", "figure", "usual", "reason")


def unusual_figures(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN) -> DataFrame:
    """Companies whose downloads, web visits or ratings of the report month need a second look."""
    downloads = scan_table(spark, root, "app_downloads").select(
        F.lit("downloads").alias("source"), "company", F.try_to_date("month", "yyyy-MM").alias("month"), F.col("downloads").cast("double").alias("n")
    )
    visits = scan_table(spark, root, "web_traffic").select(
        F.lit("visits").alias("source"), "company", F.trunc("month", "MM").alias("month"), _number("visits").alias("n")
    )
    stars = ["one", "two", "three", "four", "five"]
    given = F.when(F.coalesce(*stars).isNotNull(), sum((F.coalesce(F.col(s), F.lit(0)) for s in stars), F.lit(0)))
    ratings = scan_table(spark, root, "app_ratings").select(
        F.lit("ratings").alias("source"), F.col("brand").alias("company"), F.trunc("date", "MM").alias("month"), given.cast("double").alias("n")
    )
    rows = downloads.unionByName(visits).unionByName(ratings)
    figures = rows.groupBy("source", "company", "month").agg(F.sum("n").alias("figure"))
    return far_from_usual(figures, run.report_month.replace(day=1))


# Reference SQL (DuckDB) ---------------------------------------------------

VISITS_SOURCE_CHECK_SQL = """
WITH landed AS ({landing}),
e AS (
  SELECT l.domain, l.date, l.value FROM landed l JOIN visit_payloads p ON p.fetch_id = l.fetch_id
  WHERE l.endpoint = 'visits' AND l.status = 'ok' AND l.date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
  QUALIFY row_number() OVER (PARTITION BY l.domain, l.date ORDER BY p.fetched_at DESC, p.fetch_id DESC, l.pos DESC) = 1
),
a AS (SELECT domain, date_trunc('month', date)::DATE AS month, SUM(value) AS api_visits FROM e GROUP BY ALL),
t AS (
  SELECT domain, date_trunc('month', month)::DATE AS month, SUM(visits) AS table_visits FROM web_traffic
  WHERE country = 'Worldwide' AND visits - visits = 0 AND month BETWEEN DATE '2023-01-01' AND DATE '2025-12-31' GROUP BY ALL
)
SELECT domain, month, api_visits, table_visits, api_visits - table_visits AS difference FROM a FULL JOIN t USING (domain, month)
""".format(landing=PAYLOAD_LANDING_SQL)

UNUSUAL_FIGURES_SQL = """
WITH f AS (
  SELECT 'downloads' AS source, company, strptime(month, '%Y-%m')::DATE AS month, CAST(SUM(downloads) AS DOUBLE) AS figure
  FROM app_downloads GROUP BY ALL
  UNION ALL
  SELECT 'visits', company, date_trunc('month', month)::DATE, SUM(visits) FILTER (visits - visits = 0) FROM web_traffic GROUP BY ALL
  UNION ALL
  SELECT 'ratings', brand, date_trunc('month', date)::DATE,
         CAST(SUM(list_sum([one, two, three, four, five])) AS DOUBLE) FROM app_ratings GROUP BY ALL
),
c AS (
  SELECT source, company, MAX(figure) FILTER (month = DATE '2025-11-01') AS figure,
         MEDIAN(figure) FILTER (month BETWEEN DATE '2024-11-01' AND DATE '2025-10-01') AS usual
  FROM f GROUP BY source, company
)
SELECT *, CASE WHEN figure IS NULL THEN 'missing' WHEN figure > 3 * usual THEN 'high' ELSE 'low' END AS reason
FROM c WHERE usual IS NOT NULL AND (figure IS NULL OR figure > 3 * usual OR 3 * figure < usual)
"""
