"""Payload reports compared with reference SQL over the sf0.01 tables."""

import pytest

from marketlens.plans import payload_reports as pr
from tests.helpers import assert_same_rows

CASES = [
    (pr.payload_landing, pr.PAYLOAD_LANDING_SQL),
    (pr.fetch_status_summary, pr.FETCH_STATUS_SUMMARY_SQL),
    (pr.refetch_plan, pr.REFETCH_PLAN_SQL),
    (pr.domain_coverage_audit, pr.DOMAIN_COVERAGE_AUDIT_SQL),
    (pr.series_gap_report, pr.SERIES_GAP_REPORT_SQL),
    (pr.payload_entry_conflicts, pr.PAYLOAD_ENTRY_CONFLICTS_SQL),
    (pr.company_traffic, pr.COMPANY_TRAFFIC_SQL),
    (pr.domain_audience, pr.DOMAIN_AUDIENCE_SQL),
    (pr.audience_and_visits, pr.AUDIENCE_AND_VISITS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, duck, job, sql):
    assert_same_rows(job(spark, sf), duck, sql)
