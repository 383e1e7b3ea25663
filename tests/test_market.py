import pytest

from marketlens.plans import market
from tests.helpers import assert_same_rows

CASES = [
    (market.market_share_rank, market.MARKET_SHARE_RANK_SQL),
    (market.focus_company_share, market.FOCUS_COMPANY_SHARE_SQL),
    (market.top_companies_per_country, market.TOP_COMPANIES_PER_COUNTRY_SQL),
    (market.monthly_market_share, market.MONTHLY_MARKET_SHARE_SQL),
    (market.share_trend, market.SHARE_TREND_SQL),
    (market.rank_movers, market.RANK_MOVERS_SQL),
    (market.market_size_by_country, market.MARKET_SIZE_BY_COUNTRY_SQL),
    (market.downloads_growth, market.DOWNLOADS_GROWTH_SQL),
    (market.market_concentration, market.MARKET_CONCENTRATION_SQL),
    (market.store_mix, market.STORE_MIX_SQL),
    (market.closest_competitors, market.CLOSEST_COMPETITORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, duck, job, sql):
    assert_same_rows(job(spark, sf), duck, sql)


def test_single_scan_for_share(spark, sf):
    plan = market.market_share_rank(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "PushedFilters" in plan and "company_type" in plan


def test_closeness_counts_common_downloads(spark):
    rows = [("DE", "a", 10), ("FR", "a", 10), ("DE", "b", 10), ("FR", "b", 10), ("DE", "c", 20), ("IT", "d", 5),
            ("DE", "e", None), ("FR", "e", -3)]
    found = market.closest_to_each(spark.createDataFrame(rows, "country string, company string, tt long")).collect()
    assert sorted(map(tuple, found)) == [
        ("a", 1, "b", 1.0, 2), ("a", 2, "c", 0.5, 1), ("b", 1, "a", 1.0, 2), ("b", 2, "c", 0.5, 1),
        ("c", 1, "a", 0.5, 1), ("c", 2, "b", 0.5, 1),
    ]
