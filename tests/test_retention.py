"""Customer retention against reference SQL."""

from __future__ import annotations

import os

import pytest

from shopdeck.operators import retention
from shopdeck.plans import reports
from tests.conftest import data_root
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retention_matches_sql(spark, folder):
    data = os.path.join(data_root(), folder)
    assert assert_matches(reports.customer_retention_report(spark, data), data, retention.CUSTOMER_RETENTION_SQL) > 100
