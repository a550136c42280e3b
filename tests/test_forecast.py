"""Learned-normal flags against a brute-force replay, and early champion prediction on held-out months.

All rows here are invented for the tests: account ids, ad ids and amounts are made up.
"""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from decimal import Decimal

from pyspark.sql import types as T

from adlens import schemas as S
from adlens.operators import forecast

ROWS = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("date_start", T.DateType()),
    T.StructField("spend", S.MONEY),
    T.StructField("purchase_value", S.MONEY),
])


def _invented_days():
    """Two steady accounts with a few spikes and drops, plus odd rows: null and zero spend,
    a null account, several ad rows on one day, calendar gaps and a refund."""
    rnd = random.Random(7)
    out = []
    d0 = dt.date(2024, 1, 1)
    for acct, base in (("a1", 500.0), ("a2", 80.0)):
        for i in range(70):
            if i in (20, 21, 22, 40):  # calendar gaps
                continue
            day = d0 + dt.timedelta(days=i)
            spend = base * rnd.uniform(0.9, 1.1)
            value = spend * rnd.uniform(2.5, 3.5)
            if i in (25, 64):
                spend *= 6  # spend spike
            if i == 50:
                value = spend * 20  # ROAS spike
            if i == 57:
                spend, value = base * 0.01, base * 0.03  # spend drop at normal ROAS
            out.append((acct, day, Decimal(f"{spend * 0.6:.2f}"), Decimal(f"{value * 0.6:.2f}")))
            out.append((acct, day, Decimal(f"{spend * 0.4:.2f}"), Decimal(f"{value * 0.4:.2f}")))
    out += [("a1", d0 + dt.timedelta(days=30), None, None),
            ("a2", d0 + dt.timedelta(days=31), Decimal("0.00"), Decimal("0.00")),
            ("a2", d0 + dt.timedelta(days=45), Decimal("-5.00"), Decimal("-40.00")),
            (None, d0 + dt.timedelta(days=3), Decimal("10.00"), Decimal("1.00"))]
    return out


def _brute_force(rows, days=28, min_days=7, z=3.0):
    daily: dict = {}
    for acct, day, s, v in rows:
        t = daily.setdefault((acct, day), [None, None])
        if s is not None:
            t[0] = (t[0] or 0) + s
        if v is not None:
            t[1] = (t[1] or 0) + v
    flags = {}
    for (acct, day), (s, v) in daily.items():
        roas = float(v) / float(s) if s not in (None, 0) and v is not None else None
        past = [(k[1], x) for k, x in daily.items() if k[0] == acct and 1 <= (day - k[1]).days <= days]
        ps = [float(x[0]) for _, x in past if x[0] is not None]
        pr = [float(x[1]) / float(x[0]) for _, x in past if x[0] not in (None, 0) and x[1] is not None]

        def score(val, hist):
            if val is None or len(hist) < 2:
                return None
            sd = statistics.stdev(hist)
            return (val - statistics.fmean(hist)) / sd if sd > 0 else None

        sz, rz = score(float(s) if s is not None else None, ps), score(roas, pr)
        reason = None
        if len(ps) >= min_days and sz is not None and sz > z:
            reason = "spend_high"
        elif len(ps) >= min_days and sz is not None and sz < -z:
            reason = "spend_low"
        elif len(pr) >= min_days and rz is not None and rz > z:
            reason = "roas_high"
        elif len(pr) >= min_days and rz is not None and rz < -z:
            reason = "roas_low"
        if reason:
            flags[(acct, day)] = (reason, len(ps), sz if reason.startswith("spend") else rz)
    return flags


def test_spend_anomalies_match_brute_force(spark):
    rows = _invented_days()
    got = forecast.spend_anomalies(spark.createDataFrame(rows, ROWS)).collect()
    want = _brute_force(rows)
    assert {(r.account_id, r.date_start) for r in got} == set(want)
    assert {want[k][0] for k in want} >= {"spend_high", "spend_low", "roas_high"}
    for r in got:
        reason, n, z = want[(r.account_id, r.date_start)]
        assert r.reason == reason and r.baseline_days == n
        zr = r.spend_z if reason.startswith("spend") else r.roas_z
        assert math.isclose(zr, z, rel_tol=1e-9)


AD_ROWS = T.StructType([
    T.StructField("ad_id", T.StringType()),
    T.StructField("date_start", T.DateType()),
    T.StructField("month_year", T.StringType()),
    T.StructField("impressions", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("spend", S.MONEY),
    T.StructField("purchase_value", S.MONEY),
])


def _invented_ads(months=12, ads=80):
    """Each ad-month follows one of a few invented profiles (daily spend level, ROAS), kept all
    month with daily noise, so the first week carries the signal; some ads start mid-month."""
    rnd = random.Random(11)
    out = []
    for m in range(1, months + 1):
        last = (dt.date(2023 + m // 12, m % 12 + 1, 1) - dt.timedelta(days=1)).day
        for a in range(ads):
            level, roas = rnd.choice([(10.0, 2.0), (10.0, 9.0), (80.0, 2.0), (80.0, 9.0), (45.0, 6.5),
                                      (25.0, 4.5)])
            start = 1 if a % 10 else 12
            for day in range(start, last + 1):
                s = level * rnd.uniform(0.6, 1.4)
                v = s * roas * rnd.uniform(0.7, 1.3)
                imps = int(s * 40)
                out.append((f"ad{a}", dt.date(2023, m, day), f"2023-{m:02d}", imps, imps // 50,
                            Decimal(f"{s:.2f}"), Decimal(f"{v:.2f}")))
    return out


def test_champion_prediction_beats_majority_on_held_out_months(spark):
    rows = _invented_ads()
    df = spark.createDataFrame(rows, AD_ROWS)
    got = forecast.champion_predictions(df).collect()
    # Ads starting mid-month have no first week and are not scored.
    assert len(got) == len({(r.month_year, r.ad_id) for r in got}) == 12 * 72
    assert {r.month_year for r in got if r.split == "test"} == {"2023-10", "2023-11", "2023-12"}
    test = [r for r in got if r.split == "test"]
    # Labels must equal the exact monthly champion rule over all the month's rows.
    totals: dict = {}
    for ad, _d, m, _i, _c, s, v in rows:
        t = totals.setdefault((m, ad), [Decimal(0), Decimal(0)])
        t[0] += s
        t[1] += v
    for r in got:
        s, v = totals[(r.month_year, r.ad_id)]
        assert r.champion == (s > 1000 and v > s * Decimal("5.5"))
    accuracy = sum(r.predicted_champion == r.champion for r in test) / len(test)
    share = sum(r.champion for r in test) / len(test)
    majority = max(share, 1 - share)
    assert accuracy >= 0.85 and accuracy > majority + 0.05, (accuracy, majority)
    assert all(0.0 <= r.probability <= 1.0 for r in got)


def _forecasts_by_hand(past, ahead):
    """``past`` runs from the newest day backwards; the first forecast is the plain one."""
    same = [x for i, x in enumerate(past) if (i + ahead) % 7 == 0]
    return [max(x, 0) for x in (statistics.fmean(same[:4]), statistics.median(same),
                                statistics.fmean(past[:14]), statistics.median(past[:28]))]


def test_account_forecast_against_a_plain_version(spark):
    rnd, as_of = random.Random(11), dt.date(2025, 3, 31)
    rows = []
    for account, base, first in (("steady", 100, 0), ("weekly", 50, 0), ("jump", 20, 0), ("new", 70, 100), ("stopped", 40, 0), ("refunds", -5, 0)):
        for day in range(first, 80 if account == "stopped" else 130):
            if rnd.random() < 0.1:
                continue
            date = as_of - dt.timedelta(days=119 - day)
            value = base * (1 + 3 * (account == "weekly") * (date.weekday() == 5) + 9 * (account == "jump") * (day > 60)) * rnd.uniform(0.8, 1.2)
            rows += [(account, date, Decimal(f"{value / 4:.2f}"), Decimal(f"{value:.2f}"))] * 2
    rows += [(None, as_of, Decimal(1), Decimal(1)), ("empty", as_of, None, None)]
    found = forecast.account_forecast(spark.createDataFrame(rows, ROWS), as_of).collect()

    def series(account, column):
        days = [0.0] * 112
        for r in rows:
            if r[0] == account and 0 <= (as_of - r[1]).days < 112 and r[column] is not None:
                days[(as_of - r[1]).days] += float(r[column])
        return days

    want = {}
    for account in ("steady", "weekly", "jump", "new", "refunds", "empty"):
        chosen = []
        for column in (2, 3):
            days = series(account, column)
            earlier, last = ([sum(abs(_forecasts_by_hand(days[o:o + 56], h)[m] - days[o - h]) for h in range(1, 29)) for m in range(4)]
                             for o in (56, 28))
            best = min(range(4), key=lambda m: earlier[m])
            chosen.append((days, best if last[best] <= last[0] else 0, last))
        (spend, m, _), (value, n, errors) = chosen
        for h in range(1, 29):
            want[account, as_of + dt.timedelta(days=h)] = (
                _forecasts_by_hand(spend[:56], h)[m], _forecasts_by_hand(value[:56], h)[n], errors[0], errors[n])
    assert {(r["account_id"], r["date"]) for r in found} == set(want)
    for r in found:
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in zip(tuple(r)[2:], want[r["account_id"], r["date"]]))
        assert r["own_error"] <= r["plain_error"]
    assert any(r["own_error"] < r["plain_error"] for r in found)
