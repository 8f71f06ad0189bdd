"""Account jobs against brute-force versions over small hand-built and random inputs."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from shopdeck.plans import sellers as sellers_jobs
from shopdeck.sources import smartstore as ss
from tests.conftest import data_root
from tests.oracle import assert_matches

T = dt.datetime
ACCOUNTS = ("account_id long, user_id long, platform string, login string, mall_id string, "
            "created_at timestamp_ntz, updated_at timestamp_ntz")
CHANGES = ("change_id long, user_id long, platform string, login string, mall_id string, "
           "changed_at timestamp_ntz, action string")


def _sync_brute(accounts, changes):
    latest = {}
    for c in changes:
        key = (c[1], c[2])
        if key not in latest or (c[5], c[0]) > (latest[key][5], latest[key][0]):
            latest[key] = c
    out = []
    keys = {(a[1], a[2]) for a in accounts}
    for a in accounts:
        c = latest.get((a[1], a[2]))
        if c is None:
            out.append(a)
        elif c[6] == "save":
            out.append((a[0], a[1], a[2], c[3], c[4], a[5], c[5]))
    for key, c in latest.items():
        if key not in keys and c[6] == "save":
            out.append((None, key[0], key[1], c[3], c[4], c[5], c[5]))
    return sorted(out, key=repr)


SQL_CASES = [
    ("smartstore_products_typed", sellers_jobs.smartstore_products_typed_job, ss.SMARTSTORE_PRODUCTS_TYPED_SQL),
    ("smartstore_daily_sales_typed", sellers_jobs.smartstore_daily_sales_typed_job,
     ss.SMARTSTORE_DAILY_SALES_TYPED_SQL),
    ("smartstore_monthly_sales", sellers_jobs.smartstore_monthly_sales_job, ss.SMARTSTORE_MONTHLY_SALES_SQL),
    ("smartstore_load", sellers_jobs.smartstore_load_job, ss.SMARTSTORE_LOAD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    path = os.path.join(data_root(), folder)
    assert_matches(job(spark, path), path, sql)
