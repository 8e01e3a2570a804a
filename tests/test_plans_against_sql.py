"""Check that every plan with a SQL equivalent returns the same rows as its reference query."""

import pytest

from lendwright.plans.catalogue import PLANS
from lendwright.plans.sql import stated_results
from tests.support import assert_same_rows


@pytest.mark.parametrize("name", [name for name in PLANS if name in stated_results()])
def test_plan_matches_reference_sql(spark, data_dir, sql, name):
    expected = sql[name]
    assert len(expected)
    assert_same_rows(PLANS[name](spark, data_dir), expected)
