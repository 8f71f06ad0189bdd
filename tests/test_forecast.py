"""Sales forecast: level and damped trend equal a weighted mean and a least-squares
fit over the dense month grid (zeros included), computed here with numpy."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from shopdeck.operators import forecast

AS_OF = "2026-07-01 00:00:00"
ORDERS = "user_id long, product_name string, order_ts timestamp_ntz, sale_amount long, quantity long"


def _brute(rows, history=12, horizon=3, older_weight=0.5):
    first = (2026 * 12 + 6) - history  # months since year 0 of the first month that counts in full
    series = {}
    for user, name, ts, amount, qty in rows:
        m = ts.year * 12 + ts.month - 1
        if m >= 2026 * 12 + 6:
            continue
        ys, qs = series.setdefault((user, name.strip()), ({}, {}))
        ys[m - first] = ys.get(m - first, 0) + (amount or 0)
        qs[m - first] = qs.get(m - first, 0) + (qty or 0)
    out = {}
    t = np.arange(history, dtype=float)

    def damped(months, x):
        grid = range(min(0, *months), history)
        level = np.average([months.get(m, 0) for m in grid], weights=[older_weight ** max(0, -m) for m in grid])
        ys = np.array([float(months.get(m, 0)) for m in range(history)])
        slope, intercept = np.polyfit(t, ys, 1)
        resid = ((ys - (intercept + slope * t)) ** 2).sum() / (history - 2)
        stt = ((t - t.mean()) ** 2).sum()
        if slope == 0:
            weight = 0.0
        elif resid <= 1e-9:
            weight = 1.0
        else:
            weight = max(0.0, 1 - 4 / (slope * slope * stt / resid))
        return max(0.0, level + weight * slope * (x - t.mean()))

    for key, (ys, qs) in series.items():
        for h in range(horizon):
            month = f"2026-{7 + h:02d}"
            x = history + h
            out[(key[0], key[1], month)] = (damped(ys, x), damped(qs, x))
    return out


def test_trend_matches_numpy_least_squares(spark):
    rng = random.Random(11)
    rows = []
    for user in (1, 2, 3):
        for name in ("shirt", " shirt ", "cap"):
            for _ in range(rng.randint(3, 40)):
                ts = dt.datetime(2025, rng.randint(6, 12), rng.randint(1, 28), rng.randint(0, 23))
                if rng.random() < 0.5:
                    ts = dt.datetime(2026, rng.randint(1, 6), rng.randint(1, 28))
                rows.append((user, name, ts, rng.choice([None, rng.randint(0, 90000)]), rng.randint(0, 3)))
    # the as-of month itself does not count; months earlier than a year count less
    rows.append((1, "cap", dt.datetime(2026, 7, 1), 10**6, 1))
    rows.append((1, "cap", dt.datetime(2025, 6, 30, 23, 59), 10**6, 1))
    rows.append((3, "cap", dt.datetime(2024, 2, 3), 50000, 2))
    rows.append((4, "old hat", dt.datetime(2025, 5, 31), 70000, 7))
    got = forecast.sales_forecast(spark.createDataFrame(rows, ORDERS), AS_OF).collect()
    want = _brute(rows)
    assert (4, "old hat", "2026-07") in want
    assert len(got) == len(want)
    for r in got:
        rev, units = want[(r["user_id"], r["product_name"], r["month"])]
        assert abs(r["forecast_revenue"] - rev) < 1e-6 * max(1.0, rev)
        assert abs(r["forecast_units"] - units) < 1e-6 * max(1.0, units)


def test_strong_trend_is_extrapolated_noise_is_not(spark):
    grow = [(1, "tee", dt.datetime(2025 + (m >= 12), m % 12 + 1, 9), 1000 * (m - 5), 1) for m in range(6, 18)]
    noise = [(2, "sock", dt.datetime(2025 + (m >= 12), m % 12 + 1, 9), [900, 100][m % 2] if m != 17 else 300, 1)
             for m in range(6, 18)]
    got = {(r["user_id"], r["month"]): r["forecast_revenue"]
           for r in forecast.sales_forecast(spark.createDataFrame(grow + noise, ORDERS), AS_OF).collect()}
    assert abs(got[(1, "2026-07")] - 13000) < 1e-6
    mean = sum(r[3] for r in noise) / 12
    assert abs(got[(2, "2026-07")] - mean) < 0.2 * mean


def test_steady_series_forecasts_itself(spark):
    rows = [(7, "mug", dt.datetime(2025 + (m >= 12), m % 12 + 1, 5), 1000, 2) for m in range(6, 18)]
    got = forecast.sales_forecast(spark.createDataFrame(rows, ORDERS), AS_OF).collect()
    assert len(got) == 3
    for r in got:
        assert abs(r["forecast_revenue"] - 1000) < 1e-6 and abs(r["forecast_units"] - 2) < 1e-9
        assert r["months_sold"] == 12


def test_backtest_scores_held_out_months(spark):
    # a steady seller: the trend is exact, the naive forecast too; a growing one: the trend wins
    rows = [(1, "mug", dt.datetime(2025 + (m >= 12), m % 12 + 1, 3), 500, 1) for m in range(3, 18)]
    rows += [(2, "hat", dt.datetime(2025 + (m >= 12), m % 12 + 1, 3), 100 * (m - 2), 1) for m in range(3, 18)]
    got = {r["month"]: r for r in forecast.forecast_backtest(
        spark.createDataFrame(rows, ORDERS), "2026-04-01 00:00:00").collect()}
    assert sorted(got) == ["2026-04", "2026-05", "2026-06"]
    for month, r in got.items():
        assert r["series"] == 2
        assert r["trend_mae"] < 1e-6
        assert r["naive_mae"] > 0
