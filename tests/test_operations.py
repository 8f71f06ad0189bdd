"""A day's operations and the order history, against step-by-step versions in Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from shopdeck.plans import extracts, refresh, runs
from shopdeck.sources.tables import read_table
from tests import replays
from tests.conftest import data_root

DAY = dt.date(2026, 7, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def typed(spark, data):
    """Outcomes and typed rows of all account-runs, straight from the saved pages."""
    ably, cafe24 = (make(spark, data, materialize=True) for make in (extracts.ably_extract, extracts.cafe24_extract))
    outcomes = {"ably": ably.outcomes().collect(), "cafe24": cafe24.outcomes().collect()}
    rows = {name: df.collect() for name, df in {**replays.ably_rows(ably), **replays.cafe24_rows(cafe24)}.items()}
    return outcomes, rows


def after_runs(outcomes, owner, state, wanted):
    """Apply runs in order: a seller with no failed account gets that run's accounts."""
    for run in sorted({o["run_date"] for o in outcomes if wanted(o["run_date"])}):
        sellers = defaultdict(list)
        for o in outcomes:
            if o["run_date"] == run and owner.get(o["account_id"]) is not None:
                sellers[owner[o["account_id"]]].append(o)
        for user, found in sellers.items():
            if all(o["outcome"] != "failed" for o in found):
                state[user] = {(o["account_id"], run) for o in found}
    return state


def test_daily_operations_step_by_step(spark, data, typed):
    outcomes, rows = typed
    accounts = read_table(spark, data, "accounts").collect()
    latest = {}
    for c in sorted(read_table(spark, data, "account_changes").collect(), key=lambda c: (c["changed_at"], c["change_id"])):
        latest[c["user_id"], c["platform"]] = c["action"]
    removed = {r["user_id"] for r in read_table(spark, data, "seller_removals").collect()}
    left = [(a["account_id"], a["user_id"], a["platform"]) for a in accounts if latest.get((a["user_id"], a["platform"])) != "delete"]
    present = {(a["user_id"], a["platform"]) for a in accounts}
    left += [(10**15, *key) for key, action in latest.items() if action == "save" and key not in present]
    left = [a for a in left if a[1] not in removed]
    want = Counter(("accounts", user) for _, user, _ in left)
    want.update(("sellers", r["user_id"]) for r in read_table(spark, data, "sellers").collect() if r["user_id"] not in removed)
    for source in ("ably", "cafe24"):
        first = after_runs(outcomes[source], {a["account_id"]: a["user_id"] for a in accounts}, {}, lambda run: run < DAY)
        state = {user: found for user, found in first.items() if source == "cafe24" or user not in removed}
        state = after_runs(outcomes[source], {a: user for a, user, _ in left}, state, lambda run: run == DAY)
        mine = [a for a, user, platform in left if user == refresh.DEFAULT_USER_ID and platform == source]
        fetched = sorted((o["run_date"], o["outcome"]) for o in outcomes[source] if mine and o["account_id"] == min(mine) and o["run_date"] <= DAY)
        if fetched and fetched[-1][1] != "failed":
            state[refresh.DEFAULT_USER_ID] = {(min(mine), fetched[-1][0])}
        for name in runs.TABLES[source]:
            want.update((name, r["user_id"]) for r in rows[name] if (r["account_id"], r["run_date"]) in state.get(r["user_id"], ()))
    for _ in range(2):  # running it again gives the same
        assert {(r[0], r[1]): r[2] for r in refresh.daily_operations_job(spark, data).collect()} == want
    # later readers see all steps
    assert {r["user_id"] for r in refresh.distinct_keys_job(spark, data, "operations").collect()} <= {u for t, u in want if t.startswith("ably")}
    tables = {r["table_name"]: r["rows"] for r in refresh.table_row_counts_job(spark, data, "operations").collect()}
    assert tables == {name: sum(n for (t, _), n in want.items() if t == name) for name in runs.SOURCE_OF}


def test_order_history_keeps_what_snapshots_lose(spark, data, typed):
    outcomes, rows = typed
    failed = {(o["account_id"], o["run_date"]) for found in outcomes.values() for o in found if o["outcome"] == "failed"}
    want = {}
    for source, table, key in (("ably", "ably_sales", "product_order_number"), ("cafe24", "cafe24_orders", "order_id")):
        owner = {o["account_id"]: o["user_id"] for o in outcomes[source]}
        state = after_runs(outcomes[source], owner, {}, lambda run: True)
        held = defaultdict(list)
        for r in rows[table]:
            if r[key] is not None and (r["account_id"], r["run_date"]) not in failed:
                held[source, r["account_id"], r[key]].append(r)
        for order, found in held.items():
            last = min(found, key=lambda r: (-r["run_date"].toordinal(), r["page_no"], r["pos"]))
            if source == "ably":
                status, amount = last["order_status"], last["total"]
            else:
                status = "canceled" if last["canceled"] == "T" else "paid" if last["paid"] == "T" else "unpaid"
                amount = last["payment_amount"]
            dates = [r["run_date"] for r in found]
            listed = any((order[1], run) in state.get(owner[order[1]], ()) for run in dates)
            want[order] = (owner[order[1]], min(dates), max(dates), status, amount, listed)
    got = refresh.order_history_job(spark, data).collect()
    assert len(got) == len(want)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want
    assert not all(r["listed"] for r in got)
