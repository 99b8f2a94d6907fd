"""Every job with an SQL statement of its result returns exactly the rows the statement gives."""

import pytest

from sunledger.plans import jobs
from sunledger.plans.expected_sql import statements

from compare import assert_same, duck

STATEMENTS = statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_small_scale(spark, small_dir, name):
    assert_same(getattr(jobs, name)(spark, small_dir), duck(small_dir), STATEMENTS[name])


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_odd_rows(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), duck(odd_dir), STATEMENTS[name])
