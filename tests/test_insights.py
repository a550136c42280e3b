"""Learned reports against plain versions: name groups and terms, change points, response curves, fetch alerts."""

from __future__ import annotations

import datetime as dt
import itertools
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.operators import names, response
from adlens.operators.analysis import ad_dimension
from adlens.plans import jobs
from adlens.reports import insights
from adlens.sources.landed import Landed, accepted_ad_rows
from adlens.streaming.fetch_alerts import ALERTS, start_missing_fetch_alerts

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def stored(spark, odd, tmp_path_factory):
    """The daily ad table of a landing, written once."""
    path = str(tmp_path_factory.mktemp("ads") / "ads")
    jobs.ad_table(Landed.open(spark, odd)).write.parquet(path)
    return spark.read.parquet(path)


def words(name):
    text = unicodedata.normalize("NFC", name or "").lower()
    return "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in text).split()


def grouped_by_hand(named):
    """Compares every pair of an account's names; {(account, name): smallest name of its group}."""
    groups = {key: {key} for key in named}
    for a, b in itertools.combinations(named, 2):
        x, y = ({tuple(w[:1])} | set(zip(w, w[1:])) if w else set() for w in (words(a[1]), words(b[1])))
        if a[0] == b[0] and x and y and 3 * len(x & y) >= 2 * len(x | y) and groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for key in groups[b]:
                groups[key] = groups[a]
    return {key: min(name for _, name in group) for key, group in groups.items()}


def test_creative_variants_of_a_landing(spark, odd, stored):
    account = {r["ad_id"]: r["account_id"] for r in ad_dimension(accepted_ad_rows(Landed.open(spark, odd))).collect()}
    totals = defaultdict(lambda: [set(), 0, 0])
    for r in stored.where("ad_name != ''").collect():
        own = totals[account[r["ad_id"]], r["ad_name"]]
        own[0].add(r["ad_id"])
        own[1] += r["spend"]
        own[2] += r["purchase_value"]
    creative = grouped_by_hand(list(totals))
    found = {(r["account_id"], r["ad_name"]): tuple(r)[2:] for r in insights.creative_variants(spark, odd).collect()}
    assert found == {key: (creative[key], len(ads), spend, value) for key, (ads, spend, value) in totals.items()}


def test_creative_variants_in_chains_and_without_words(spark):
    made = ["Reels 07", "REELS 07 🔥", "Reels 07 - Cópia", "Reels 08", "🔥", "🔥🔥", "07"] + [" ".join("abcdefghijklmnop"[i:i + 7]) for i in range(9)]
    rows = [(str(i), name, 1, 1) for i, name in enumerate(made)]
    ads = spark.createDataFrame(rows, "ad_id string, ad_name string, spend int, purchase_value int")
    dimension = ads.select("ad_id", F.when(F.col("ad_id") != "3", "one").alias("account_id"))
    found = {(r["account_id"], r["ad_name"]): r["creative"] for r in names.creative_variants(ads, dimension).collect()}
    assert found == grouped_by_hand([(None if i == 3 else "one", name) for i, name in enumerate(made)])


def test_champion_terms(stored):
    champions = stored.select("ad_id").distinct().where(F.crc32("ad_id") % 3 == 0)
    champion = {r["ad_id"] for r in champions.collect()}
    own = defaultdict(set)
    for r in stored.collect():
        own[r["ad_id"]] |= {w for c in ("ad_name", "adset_name", "campaign_name") for w in words(r[c])}
    ads, hits = Counter(), Counter()
    for ad, found in own.items():
        terms = [(w, None) for w in found] + list(itertools.combinations(sorted(found), 2))
        ads.update(terms)
        hits.update(terms if ad in champion else [])
    want = {term: (n, hits[term], pytest.approx(hits[term] / n / (len(champion) / len(own)))) for term, n in ads.items() if n >= 12}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in names.champion_terms(stored, champions, 12).collect()} == want
    nobody = names.champion_terms(stored, champions.limit(0), 12).collect()
    assert len(nobody) == len(want) and all(r["lift"] is None and r["champion_ads"] == 0 for r in nobody)


def test_change_points_against_every_cut():
    rnd = np.random.default_rng(2)
    for trial in range(60):
        n = int(rnd.integers(12, 26))
        level = np.where(np.arange(n) < rnd.integers(0, n), 2.0, rnd.choice([2.0, 6.0]))
        spend = rnd.uniform(1, 50, n)
        value = spend * np.maximum(0, level + rnd.normal(0, 0.7, n))
        roas = value / spend
        noise = np.mean(np.diff(roas) ** 2 / (1 / spend[1:] + 1 / spend[:-1]))

        def cost(cuts):
            edges = [0, *cuts, n]
            return 3 * noise * np.log(n) * len(cuts) + sum(
                np.sum(spend[a:b] * (roas[a:b] - value[a:b].sum() / spend[a:b].sum()) ** 2) for a, b in zip(edges, edges[1:]))

        cuts = [c for k in range(3) for c in itertools.combinations(range(7, n - 6), k) if all(b - a >= 7 for a, b in zip(c, c[1:]))]
        best = min(cuts, key=lambda c: (round(cost(c), 9), len(c), c)) if n >= 14 else ()
        assert response.best_cut(spend, value) == list(best)
        assert response.best_cut(spend, 2 * value) == list(best)
    assert response.best_cut(np.ones(40), np.ones(40)) == []


def test_planted_shifts_are_found(spark):
    first = dt.date(2024, 1, 1)
    rows = [(c, first + i * DAY, 100.0, 100.0 * (2 + (i >= 30) * 5 + (i * 7 % 5) / 10)) for c in ("one", None) for i in range(60)]
    ads = spark.createDataFrame(rows, "campaign_id string, date_start date, spend double, purchase_value double")
    (change,) = response.roas_change_points(ads).collect()
    assert change["change_date"] == first + 30 * DAY and change["roas_after"] == pytest.approx(change["roas_before"] + 5)


def test_response_curve_is_the_best_of_its_kind():
    """No other curve that never falls or gets steeper comes closer; a fit by many small steps agrees."""
    rnd = np.random.default_rng(5)
    for n in (1, 2, 9, 25):
        spend = np.round(rnd.uniform(1, 90, n), 1)
        value = np.maximum(0, 40 * np.sqrt(spend) + rnd.normal(0, 60, n))
        widths, slopes = response.response_curve(spend, value)
        assert (slopes >= 0).all() and (np.diff(slopes) <= 1e-9).all()
        knots = np.cumsum(widths)
        ramps = np.minimum(spend[:, None], knots[None, :]) / knots
        weights, step = np.zeros(len(knots)), 1 / np.linalg.norm(ramps, 2) ** 2
        for _ in range(60_000):
            weights = np.maximum(0, weights - step * ramps.T @ (ramps @ weights - value))
        fitted = np.interp(spend, np.append(0, knots), np.append(0, np.cumsum(widths * slopes)))
        assert np.sum((fitted - value) ** 2) <= np.sum((ramps @ weights - value) ** 2) * (1 + 1e-6) + 1e-6


def test_budget_goes_where_it_brings_most(spark):
    """Curves made up for the test: one flattens early, one is steep throughout, one brings nothing."""
    days = [dt.date(2025, 5, 1) + i * DAY for i in range(30)]
    rows = [("7", c, d, float(x), f(x)) for c, f in (("flat", lambda x: 9.0 * min(x, 10)), ("steep", lambda x: 5.0 * x), ("none", lambda x: 0.0))
            for d, x in zip(days, range(1, 31))]
    ads = spark.createDataFrame(rows, "account_id string, campaign_id string, date_start date, spend double, purchase_value double")
    budgets = spark.createDataFrame([("act_7", "2025-06", 700), ("act_7", "2025-06", -100), ("act_7", "2025-05", 9), ("act_8", "2025-06", 5)],
                                    "account_id string, month_year string, amount int")
    found = {r["campaign_id"]: r for r in response.spend_response(ads, budgets, "2025-06").collect()}
    assert [round(found[c]["recommended_spend"], 6) for c in ("flat", "steep", "none")] == [10, 10, 0]
    assert sum(r["recommended_value"] for r in found.values()) == pytest.approx(140)
    assert found["flat"]["current_spend"] == pytest.approx(465 / 31) and found["flat"]["current_value"] == pytest.approx(90)


def alerts_by_hand(rows, days):
    today, arrived = max(r["until"] for r in rows), defaultdict(set)
    for r in rows:
        if r["level"] == "ad" and r["status"] == "succeeded":
            arrived[r["account_id"]].add(r["until"])
    return sorted((account, u, u + days * DAY) for account, untils in arrived.items() for u in untils
                  if today > u + days * DAY and not any(u < v <= u + days * DAY for v in untils))


@pytest.mark.parametrize("days", [2, 7])
def test_missing_fetches_alert_once_over_restarts(spark, sf0001, tmp_path, days):
    log = Landed.open(spark, sf0001).fetch_runs
    rows = log.collect()
    untils = sorted({r["until"] for r in rows})
    seen = []
    for part, until in enumerate([untils[len(untils) // 3], untils[len(untils) // 2], untils[-1]]):
        earlier = log.where(F.col("until") <= F.lit(until)) if not part else log.where((F.col("until") > F.lit(last)) & (F.col("until") <= F.lit(until)))
        earlier.coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
        last = until
        stream = spark.readStream.schema(log.schema).parquet(f"{tmp_path}/log")
        start_missing_fetch_alerts(stream, f"{tmp_path}/alerts", f"{tmp_path}/progress", days).awaitTermination()
        seen = sorted(map(tuple, spark.read.schema(ALERTS).parquet(f"{tmp_path}/alerts").collect()))
        assert seen == alerts_by_hand([r for r in rows if r["until"] <= until], days)
    assert seen
