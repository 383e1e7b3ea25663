"""Plan shape of the main reports: one scan, pushed filters, pruned columns, no Python."""

import re

from marketlens.plans import  market


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _scans(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M))


def _python_nodes(plan: str) -> int:
    return sum(plan.count(n) for n in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"))


def test_market_share_reads_once_with_pushed_filters(spark, sf):
    plan = _plan(market.market_share_rank(spark, sf))
    assert _scans(plan) == 1
    assert "In(company_type, [Meta,OTA])" in plan and "IsNotNull(country)" in plan
    assert "ReadSchema: struct<month:string,country:string,company:string,company_type:string,downloads:bigint>" in plan
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
