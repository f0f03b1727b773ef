"""Every query with expected-result SQL gives the same multiset of rows as DuckDB."""

import pytest

from compare import assert_same, duck
from peloton.operators import sheets_sql
from peloton.plans import audits_sql, jobs, standings_sql

MODULES = (standings_sql, sheets_sql, audits_sql)
# A module's own statements are the constants that it does not take from another one.
NAMES = sorted({n[:-4].lower(): m for m in reversed(MODULES) for n in dir(m) if n.endswith("_SQL")}.items())


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name,module", NAMES, ids=[n for n, _ in NAMES])
def test_matches_expected_sql(spark, sf001, con, name, module):
    assert_same(getattr(jobs, name)(spark, sf001), con, getattr(module, name.upper() + "_SQL"))


ODD = ["merge_result_corrections", "current_roster", "general_classification", "points_classification",
       "team_classification_daily", "parse_stage_results", "parse_prize_schedule", "parse_prize_forms",
       "resolve_bibs", "stage_positions", "correction_audit", "printed_place_conflicts", "leaders_after_each_stage"]


@pytest.mark.parametrize("name", ODD)
def test_odd_tables(spark, name):
    """The small tables with nulls, repeated rows and repeated keys."""
    from conftest import data_root

    folder = f"{data_root()}/odd"
    assert_same(getattr(jobs, name)(spark, folder), duck(folder), getattr(dict(NAMES)[name], name.upper() + "_SQL"))
