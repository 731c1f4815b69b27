import pytest

from tabtally.plans import results
from tests.oracle import assert_same, duck

CASES = [
    ("list_saved_results", results.LIST_SAVED_RESULTS_SQL, False),
    ("read_saved_results", results.READ_SAVED_RESULTS_SQL, True),
    ("registry_audit", results.REGISTRY_AUDIT_SQL, False),
    ("drop_lobby_results", results.DROP_LOBBY_RESULTS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_results_job_matches_sql(spark, sf001, name, sql, ordered):
    assert_same(getattr(results, name)(spark, sf001), duck(sf001), sql, ordered=ordered)
