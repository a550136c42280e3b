"""Plans of the reports: how often they scan the ad reports, and what the scan skips."""

from __future__ import annotations

import contextlib
import io

import pytest

from adlens.reports import analysis, core


def plan_of(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    return text.getvalue()


def ad_scans(plan: str) -> int:
    return sum("Location:" in line and "/ad_reports.parquet" in line for line in plan.splitlines())


@pytest.mark.parametrize("report", [
    analysis.creator_monthly_performance, analysis.campaign_monthly_performance, analysis.account_monthly_performance,
    analysis.ad_lifetime_totals, analysis.champion_grain_mismatch, analysis.month_over_month_summary,
    analysis.recent_roas_nowcast])
def test_a_rollup_scans_the_ad_reports_once(spark, sf0001, report):
    assert ad_scans(plan_of(report(spark, sf0001))) == 1


@pytest.mark.parametrize("report", [core.top_ads_by_roas, core.summary_for_month])
def test_a_month_is_filtered_in_the_scan(spark, sf0001, report):
    assert "StringStartsWith(date_start,2025-06)" in plan_of(report(spark, sf0001))
