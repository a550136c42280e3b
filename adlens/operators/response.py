"""What spend brings: shifts of a campaign's ROAS, response curves, and budgets split by them."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days with spend that a level of ROAS lasts at least.
MIN_POINTS = 7


def _campaign_days(ads: DataFrame, *by: str) -> DataFrame:
    """Spend and revenue per campaign and date with spend."""
    return ads.groupBy(*by, "date_start").agg(F.sum("spend").cast("double").alias("spend"),
                                              F.sum("purchase_value").cast("double").alias("value")).where("spend > 0")


def best_cut(spend: np.ndarray, value: np.ndarray) -> list[int]:
    """First points of the segments after the first, in the cut of least cost.

    The cost is the spend-weighted squared distance of daily ROAS from its
    segment's, and a penalty per change that grows with the day-to-day noise.
    Ties go to fewer changes, then to earlier ones.
    """
    n, roas = len(spend), value / spend
    if n < 2 * MIN_POINTS:
        return []
    noise = np.mean(np.diff(roas) ** 2 / (1 / spend[1:] + 1 / spend[:-1]))
    if noise == 0:
        return []
    penalty = 3 * noise * np.log(n)
    w, v, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (spend, value, value * roas))
    # From each point on: least cost, number of changes, and where the next segment begins.
    cost, changes, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n], changes[n] = -penalty, -1
    for start in range(n - MIN_POINTS, -1, -1):
        ends = np.arange(start + MIN_POINTS, n + 1)
        inside = squares[ends] - squares[start] - (v[ends] - v[start]) ** 2 / (w[ends] - w[start])
        total = inside + penalty + cost[ends]
        tied = ends[total <= total.min() + 1e-9 * penalty]
        end = tied[np.argmin(changes[tied])]
        cost[start], changes[start], following[start] = total[end - ends[0]], changes[end] + 1, end
    cuts, at = [], following[0]
    while at < n:
        cuts.append(int(at))
        at = following[at]
    return cuts


def roas_change_points(ads: DataFrame) -> DataFrame:
    """Dates on which a campaign's ROAS moved to a new lasting level, with the levels before and after."""
    def changes(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date_start")
        spend, value = days["spend"].to_numpy(), days["value"].to_numpy()
        edges = [0, *best_cut(spend, value), len(days)]
        levels = [value[a:b].sum() / spend[a:b].sum() for a, b in zip(edges, edges[1:])]
        return pd.DataFrame({"campaign_id": days["campaign_id"].iloc[0], "change_date": days["date_start"].iloc[edges[1:-1]],
                             "roas_before": levels[:-1], "roas_after": levels[1:]})

    # A campaign has one row per date, whatever its size.
    return _campaign_days(ads.where("campaign_id is not null"), "campaign_id").groupBy("campaign_id").applyInPandas(
        changes, "campaign_id string, change_date date, roas_before double, roas_after double")


def non_negative_fit(a: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Least-squares weights of the columns of ``a``, none below 0 (the active-set method of Lawson and Hanson)."""
    used, weights = np.zeros(a.shape[1], bool), np.zeros(a.shape[1])
    tolerance = 1e-10 * max(1.0, np.abs(a.T @ y).max())
    while True:
        gain = np.where(used, -np.inf, a.T @ (y - a @ weights))
        if used.all() or gain.max() <= tolerance:
            return weights
        used[new := int(gain.argmax())] = True
        while True:
            trial = np.zeros_like(weights)
            trial[used] = np.linalg.lstsq(a[:, used], y, rcond=None)[0]
            below = used & (trial <= 0)
            if not below.any():
                break
            if below[new] and weights[new] == 0:  # only rounding made it look useful
                used[new] = False
                return weights
            step = np.min(weights[below] / (weights[below] - trial[below]))
            weights += step * (trial - weights)
            used &= weights > tolerance * 1e-3
            weights[~used] = 0
        weights = trial


def response_curve(spend: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Widths and slopes of the pieces of the best-fitting curve from 0 that never falls and never gets steeper."""
    knots = np.unique(spend)
    # Such a curve is a sum of ramps that each stop at one of the amounts.
    ramps = non_negative_fit(np.minimum(spend[:, None], knots[None, :]) / knots, value) / knots
    slopes = np.cumsum(ramps[::-1])[::-1]
    return np.diff(knots, prepend=0.0), slopes


def spend_response(ads: DataFrame, budgets: DataFrame, month: str) -> DataFrame:
    """Each account's budget for ``month`` (yyyy-MM) split over its campaigns of the month before, for the most revenue.

    Curves only get flatter, so money goes to the steepest pieces first. Each
    campaign has one point per date and as many pieces at most.
    """
    first = dt.date.fromisoformat(f"{month}-01")
    before = (first - dt.timedelta(days=1)).replace(day=1)
    after = (first + dt.timedelta(days=31)).replace(day=1)
    key = ["account_id", "campaign_id"]
    days = _campaign_days(ads.where((F.col("date_start") < F.lit(first)) & F.col("account_id").isNotNull() & F.col("campaign_id").isNotNull()), *key)
    daily = budgets.where(F.col("month_year") == month).groupBy(F.regexp_replace("account_id", "^act_", "").alias("account_id")).agg(
        (F.greatest(F.sum("amount"), F.lit(0)).cast("double") / (after - first).days).alias("budget"))

    def pieces(points: pd.DataFrame) -> pd.DataFrame:
        recent = points.loc[points["date_start"] >= before, "spend"]
        widths, slopes = response_curve(points["spend"].to_numpy(), points["value"].to_numpy())
        return pd.DataFrame({**{c: points[c].iloc[0] for c in key}, "current": recent.sum() / (first - before).days,
                             "begin": np.cumsum(widths) - widths, "width": widths, "slope": slopes})

    active = days.where(F.col("date_start") >= F.lit(before)).select(*key).distinct().join(daily.select("account_id"), "account_id", "left_semi")
    curves = days.join(active, key, "left_semi").groupBy(*key).applyInPandas(
        pieces, "account_id string, campaign_id string, current double, begin double, width double, slope double")
    steepest = Window.partitionBy("account_id").orderBy(F.col("slope").desc(), "campaign_id", "begin").rowsBetween(Window.unboundedPreceding, -1)
    spent = F.coalesce(F.sum(F.when(F.col("slope") > 0, F.col("width")).otherwise(0)).over(steepest), F.lit(0.0))
    filled = curves.join(daily, "account_id").withColumn("spent", spent).withColumns({
        "now": F.greatest(F.lit(0.0), F.least("width", F.col("current") - F.col("begin"))),
        "then": F.when(F.col("slope") > 0, F.greatest(F.lit(0.0), F.least("width", F.col("budget") - F.col("spent")))).otherwise(0.0)})
    return filled.groupBy(*key).agg(
        F.first("current").alias("current_spend"), F.sum(F.col("now") * F.col("slope")).alias("current_value"),
        F.sum("then").alias("recommended_spend"), F.sum(F.col("then") * F.col("slope")).alias("recommended_value"))
