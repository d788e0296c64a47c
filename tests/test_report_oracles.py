"""Each warehouse-table report against independent DuckDB SQL, on sample tables and odd rows."""

import pytest

from compare import assert_same
from feedmart.operators.sql import ALL
from feedmart.plans import reports

NAMES = sorted(ALL)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, odd, name):
    job = getattr(reports, name)
    for folder in (sf001, odd):
        assert_same(job(spark, folder), folder, ALL[name])
