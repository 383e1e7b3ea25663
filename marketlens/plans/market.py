"""App download market reports: share, rank, movers, growth and market size.

All of them read ``app_downloads`` once.  Filters on ``month`` and
``company_type`` are literal predicates that reach the Parquet scan; the sum
per (country, company) is a partial plus final aggregate, and shares and
ranks are windows over the aggregated rows, partitioned by country, whose
size is bounded by the number of companies, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import periods
from marketlens.operators import metrics
from marketlens.plans.config import CURRENT_RUN, ReportRun
from marketlens.sources.tables import scan_table


def market_share(
    downloads: DataFrame,
    start: str,
    end: str,
    types: tuple[str, ...],
    by: tuple[str, ...] = ("country",),
    focus: str | None = None,
) -> DataFrame:
    """Per ``by`` group, each company's downloads, whole-number share and rank.

    ``start``/``end`` bound the ``yyyy-MM`` month text inclusively.  Ranks
    are computed among all companies before an optional focus company is
    selected.
    """
    rows = (
        downloads.where(F.col("month").between(start, end))
        .transform(metrics.filter_segment, company_type=list(types))
        .where(F.col("country").isNotNull())
    )
    totals = metrics.sum_by(rows, [*by, "company"], "downloads", "tt")
    out = totals.transform(metrics.share_of_total, "tt", list(by)).transform(metrics.rank_within, "tt", list(by))
    if focus is not None:
        out = out.where(F.col("company") == focus)
    return out.select(*by, "company", "tt", "percentage", F.col("rank").cast("int").alias("rank"))


def market_share_rank(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN) -> DataFrame:
    """Per country over the twelve report months: downloads, share and rank."""
    w = run.share_window
    return market_share(scan_table(spark, root, "app_downloads"), w.first_ym, w.last_ym, run.company_types)


def focus_company_share(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN) -> DataFrame:
    """The focus company's row of the market share report in every country."""
    w = run.share_window
    return market_share(
        scan_table(spark, root, "app_downloads"), w.first_ym, w.last_ym, run.company_types, focus=run.focus_company
    )


def top_companies_per_country(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN) -> DataFrame:
    """The leading ``top_n`` companies per country; shares are over all companies."""
    return market_share_rank(spark, root, run).where(F.col("rank") <= run.top_n)


def monthly_market_share(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN) -> DataFrame:
    """Per month and country: each company's downloads, share and rank, all months."""
    rows = (
        scan_table(spark, root, "app_downloads")
        .transform(metrics.filter_segment, company_type=list(run.company_types))
        .where(F.col("country").isNotNull())
    )
    by = ["month", "country"]
    totals = rows.groupBy(*by, "company").agg(F.sum("downloads").alias("tt"))
    out = totals.transform(metrics.share_of_total, "tt", by).transform(metrics.rank_within, "tt", by)
    return out.select("month", "country", "company", "tt", "percentage", F.col("rank").cast("int"))


def share_trend(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN) -> DataFrame:
    """Monthly unrounded share per (country, company) and its change."""
    rows = (
        scan_table(spark, root, "app_downloads")
        .transform(metrics.filter_segment, company_type=list(run.company_types))
        .where(F.col("country").isNotNull())
    )
    totals = rows.groupBy("month", "country", "company").agg(F.sum("downloads").alias("tt"))
    shares = totals.transform(metrics.share_of_total, "tt", ["month", "country"], alias="share", scale=1.0, digits=None)
    trend = shares.transform(metrics.previous_value, "share", ["country", "company"], "month", "prev_share")
    return trend.select(
        "month", "country", "company", "tt", "share", "prev_share",
        (F.col("share") - F.col("prev_share")).alias("share_change"),
    )


def rank_movers(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN) -> DataFrame:
    """Per country, each company's rank in the report month against the month before.

    Both months are aggregated and ranked in one pass and then folded into
    one row per (country, company) by a second aggregation, with no join.
    """
    now = run.share_window.last_ym
    prev = periods.ym(periods.add_months(run.report_month, -1))
    rows = (
        scan_table(spark, root, "app_downloads")
        .where(F.col("month").isin(now, prev))
        .transform(metrics.filter_segment, company_type=list(run.company_types))
        .where(F.col("country").isNotNull())
    )
    ranked = (
        rows.groupBy("month", "country", "company")
        .agg(F.sum("downloads").alias("tt"))
        .transform(metrics.rank_within, "tt", ["month", "country"])
    )
    folded = ranked.groupBy("country", "company").agg(
        F.max(F.when(F.col("month") == now, F.col("rank"))).cast("int").alias("rank_now"),
        F.max(F.when(F.col("month") == prev, F.col("rank"))).cast("int").alias("rank_prev"),
    )
    return folded.where(F.col("rank_now").isNotNull()).select(
        "country", "company", "rank_now", "rank_prev", (F.col("rank_prev") - F.col("rank_now")).alias("rank_change")
    )


def market_size_by_country(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN) -> DataFrame:
    """Total downloads and number of distinct companies per (month, country)."""
    return (
        scan_table(spark, root, "app_downloads")
        .groupBy("month", "country")
        .agg(F.sum("downloads").alias("downloads"), F.countDistinct("company").alias("companies"))
    )


def downloads_growth(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN) -> DataFrame:
    """Monthly downloads per company with growth from the previous observed month."""
    monthly = (
        scan_table(spark, root, "app_downloads")
        .where(F.col("company").isNotNull())
        .transform(metrics.monthly_rollup, ["month", "company"], ["downloads"])
    )
    return monthly.transform(metrics.period_growth, "downloads", ["company"], "month").select(
        "month", "company", F.col("downloads").cast("bigint"), "growth"
    )


def market_concentration(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN) -> DataFrame:
    """Per month and country: competing companies, Herfindahl-Hirschman index and leader share.

    Shares are unrounded fractions of the country's monthly downloads over
    all company types; the index is the sum of squared percentage shares
    (0 to 10,000).  Months whose total is NULL or 0 are left out.
    """
    totals = (
        scan_table(spark, root, "app_downloads")
        .where(F.col("country").isNotNull())
        .groupBy("month", "country", "company")
        .agg(F.sum("downloads").alias("tt"))
        .transform(metrics.share_of_total, "tt", ["month", "country"], alias="share", scale=1.0, digits=None)
    )
    return totals.groupBy("month", "country").agg(
        F.count(F.lit(1)).alias("companies"),
        F.sum(F.col("share") * F.col("share") * 10000).alias("hhi"),
        F.max("share").alias("top_share"),
    ).where(F.col("hhi").isNotNull())


def store_mix(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN) -> DataFrame:
    """Per company and month: downloads on each store and the iOS share.

    One aggregation with conditional sums (a pivot over the two known
    stores), so the split needs no join.  ``ios_share`` is NULL when the
    month's downloads are NULL or 0.
    """
    df = scan_table(spark, root, "app_downloads")
    g = df.groupBy("month", "company").agg(
        F.sum(F.when(F.col("store") == "ios", F.col("downloads"))).alias("ios"),
        F.sum(F.when(F.col("store") == "google-play", F.col("downloads"))).alias("google_play"),
        F.sum("downloads").alias("downloads"),
    )
    return g.select(
        "month", "company", "ios", "google_play", "downloads",
        F.when(F.col("downloads") != 0, F.coalesce(F.col("ios"), F.lit(0)) / F.col("downloads")).alias("ios_share"),
    )


def closest_to_each(totals: DataFrame, count: int = 5) -> DataFrame:
    """Per company, the ``count`` companies whose downloads are most like its own in the same countries.

    ``totals`` has one row per (country, company) with downloads ``tt``; missing
    and negative ones count as 0.  Closeness is twice the downloads two
    companies have in common, country by country, over the sum of both
    companies' downloads: 1 for equal companies, 0 without a common country.
    Only companies that meet in a country are paired, so the work follows the
    number of competitors per country and not that of downloads.
    """
    held = totals.where("tt > 0").select("country", "company", "tt")
    mine = held.select("country", "company", F.col("tt").alias("own"))
    theirs = held.select("country", F.col("company").alias("competitor"), F.col("tt").alias("other"))
    # Either order of a pair gives the same sums, so each pair is summed once.
    pairs = (
        mine.join(theirs, "country").where("company < competitor").groupBy("company", "competitor")
        .agg(F.sum(F.least("own", "other")).alias("common"), F.count("*").cast("int").alias("shared_countries"))
    )
    sizes = held.groupBy("company").agg(F.sum("tt").alias("size"))
    closeness = (2 * F.col("common") / (F.col("size") + F.col("other_size"))).alias("closeness")
    scored = (
        pairs.join(sizes, "company")
        .join(sizes.select(F.col("company").alias("competitor"), F.col("size").alias("other_size")), "competitor")
        .select("company", "competitor", closeness, "shared_countries")
    )
    both = F.array(F.struct("company", "competitor"), F.struct(F.col("competitor").alias("company"), F.col("company").alias("competitor")))
    sides = scored.select(F.explode(both).alias("pair"), "closeness", "shared_countries")
    order = Window.partitionBy("company").orderBy(F.desc("closeness"), "competitor")
    return (
        sides.select("pair.*", "closeness", "shared_countries")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
        .select("company", "rank", "competitor", "closeness", "shared_countries")
    )


def closest_competitors(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN) -> DataFrame:
    """The five companies to compare each competitor with, by downloads over the twelve report months."""
    return closest_to_each(market_share_rank(spark, root, run).select("country", "company", "tt"))


# Reference SQL (DuckDB) ---------------------------------------------------
# Written as a joined grand total and explicit counting of positions, so
# that it checks the window-based plans above independently.

MARKET_SHARE_RANK_SQL = """
WITH t AS (
  SELECT country, company, CAST(SUM(downloads) AS BIGINT) AS tt
  FROM app_downloads
  WHERE month BETWEEN '2024-12' AND '2025-11' AND company_type IN ('Meta', 'OTA') AND country IS NOT NULL
  GROUP BY country, company
), total AS (
  SELECT country, SUM(tt) AS total_tt FROM t GROUP BY country
)
SELECT t.country, t.company, t.tt,
       CASE WHEN total.total_tt IS NULL OR total.total_tt = 0 OR t.tt IS NULL THEN NULL
            ELSE CAST(ROUND(t.tt / total.total_tt * 100) AS DOUBLE) END AS percentage,
       CAST((SELECT COUNT(*) FROM t o WHERE o.country = t.country AND (
             (t.tt IS NULL AND (o.tt IS NOT NULL OR o.company < t.company)) OR
             (t.tt IS NOT NULL AND o.tt IS NOT NULL AND (o.tt > t.tt OR (o.tt = t.tt AND o.company < t.company))))) + 1 AS INTEGER) AS rank
FROM t JOIN total ON t.country = total.country
"""

FOCUS_COMPANY_SHARE_SQL = f"SELECT * FROM ({MARKET_SHARE_RANK_SQL}) WHERE company = 'Wayfarer'"

TOP_COMPANIES_PER_COUNTRY_SQL = f"SELECT * FROM ({MARKET_SHARE_RANK_SQL}) WHERE rank <= 10"

MONTHLY_MARKET_SHARE_SQL = """
WITH t AS (
  SELECT month, country, company, CAST(SUM(downloads) AS BIGINT) AS tt
  FROM app_downloads
  WHERE company_type IN ('Meta', 'OTA') AND country IS NOT NULL
  GROUP BY month, country, company
), total AS (
  SELECT month, country, SUM(tt) AS total_tt FROM t GROUP BY month, country
)
SELECT t.month, t.country, t.company, t.tt,
       CASE WHEN total.total_tt IS NULL OR total.total_tt = 0 OR t.tt IS NULL THEN NULL
            ELSE CAST(ROUND(t.tt / total.total_tt * 100) AS DOUBLE) END AS percentage,
       CAST(ROW_NUMBER() OVER (PARTITION BY t.month, t.country ORDER BY t.tt DESC NULLS LAST, t.company) AS INTEGER) AS rank
FROM t JOIN total ON t.month = total.month AND t.country = total.country
"""

SHARE_TREND_SQL = """
WITH t AS (
  SELECT month, country, company, CAST(SUM(downloads) AS BIGINT) AS tt
  FROM app_downloads
  WHERE company_type IN ('Meta', 'OTA') AND country IS NOT NULL
  GROUP BY month, country, company
), s AS (
  SELECT t.*, CASE WHEN SUM(tt) OVER (PARTITION BY month, country) = 0 THEN NULL
                   ELSE tt / SUM(tt) OVER (PARTITION BY month, country) END AS share
  FROM t
)
SELECT month, country, company, tt, share,
       LAG(share) OVER (PARTITION BY country, company ORDER BY month) AS prev_share,
       share - LAG(share) OVER (PARTITION BY country, company ORDER BY month) AS share_change
FROM s
"""

RANK_MOVERS_SQL = """
WITH t AS (
  SELECT month, country, company, SUM(downloads) AS tt
  FROM app_downloads
  WHERE month IN ('2025-10', '2025-11') AND company_type IN ('Meta', 'OTA') AND country IS NOT NULL
  GROUP BY month, country, company
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY month, country ORDER BY tt DESC NULLS LAST, company) AS rk FROM t
)
SELECT n.country, n.company, CAST(n.rk AS INTEGER) AS rank_now, CAST(p.rk AS INTEGER) AS rank_prev,
       CAST(p.rk - n.rk AS INTEGER) AS rank_change
FROM r n LEFT JOIN r p ON p.month = '2025-10' AND p.country = n.country AND p.company = n.company
WHERE n.month = '2025-11'
"""

MARKET_SIZE_BY_COUNTRY_SQL = """
SELECT month, country, CAST(SUM(downloads) AS BIGINT) AS downloads, COUNT(DISTINCT company) AS companies
FROM app_downloads GROUP BY month, country
"""

DOWNLOADS_GROWTH_SQL = """
WITH m AS (
  SELECT month, company, CAST(COALESCE(SUM(downloads), 0) AS BIGINT) AS downloads
  FROM app_downloads WHERE company IS NOT NULL GROUP BY month, company
), g AS (
  SELECT *, LAG(downloads) OVER (PARTITION BY company ORDER BY month) AS prev FROM m
)
SELECT month, company, downloads,
       CASE WHEN prev IS NULL THEN 0.0
            WHEN prev = 0 THEN CASE WHEN downloads > 0 THEN 'inf'::DOUBLE ELSE 0.0 END
            ELSE downloads / prev - 1 END AS growth
FROM g
"""

MARKET_CONCENTRATION_SQL = """
WITH t AS (
  SELECT month, country, company, SUM(downloads) AS tt FROM app_downloads WHERE country IS NOT NULL GROUP BY ALL
), s AS (
  SELECT t.*, CASE WHEN SUM(tt) OVER (PARTITION BY month, country) = 0 THEN NULL
                   ELSE tt / SUM(tt) OVER (PARTITION BY month, country) END AS share
  FROM t
)
SELECT month, country, COUNT(*) AS companies, SUM(share * share * 10000) AS hhi, MAX(share) AS top_share
FROM s GROUP BY month, country HAVING SUM(share * share * 10000) IS NOT NULL
"""

STORE_MIX_SQL = """
SELECT month, company,
       CAST(SUM(downloads) FILTER (WHERE store = 'ios') AS BIGINT) AS ios,
       CAST(SUM(downloads) FILTER (WHERE store = 'google-play') AS BIGINT) AS google_play,
       CAST(SUM(downloads) AS BIGINT) AS downloads,
       CASE WHEN SUM(downloads) = 0 THEN NULL
            ELSE COALESCE(SUM(downloads) FILTER (WHERE store = 'ios'), 0) / SUM(downloads) END AS ios_share
FROM app_downloads GROUP BY month, company
"""

CLOSEST_COMPETITORS_SQL = f"""
WITH t AS (SELECT country, company, tt FROM ({MARKET_SHARE_RANK_SQL}) WHERE tt > 0),
s AS (SELECT company, SUM(tt) AS size FROM t GROUP BY company),
p AS (
  SELECT a.company, b.company AS competitor, SUM(LEAST(a.tt, b.tt)) AS common, CAST(COUNT(*) AS INTEGER) AS shared_countries
  FROM t a JOIN t b ON a.country = b.country AND a.company <> b.company GROUP BY ALL
),
c AS (
  SELECT p.company, p.competitor, CAST(2 * p.common AS DOUBLE) / CAST(x.size + y.size AS DOUBLE) AS closeness, p.shared_countries
  FROM p JOIN s x ON x.company = p.company JOIN s y ON y.company = p.competitor
)
SELECT company, CAST(ROW_NUMBER() OVER w AS INTEGER) AS rank, competitor, closeness, shared_countries
FROM c WINDOW w AS (PARTITION BY company ORDER BY closeness DESC, competitor)
QUALIFY rank <= 5
"""
