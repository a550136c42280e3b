"""Per-row daily metrics of ad and account reports.

Each function maps a DataFrame of report rows to the stored per-day values
with native column expressions only (narrow, no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.actions import first_action, first_element_value
from adlens.functions.creators import with_creators
from adlens.functions.numbers import count_text, decimal_text, with_rounded

#: Stored column types of the ad measures.
AD_MEASURE_TYPES = {
    "impressions": "bigint", "spend": "decimal(12,2)", "clicks": "bigint", "purchases": "int",
    "purchase_value": "decimal(12,2)", "video_thruplay_watched_actions": "bigint",
    "video_watched_actions": "bigint", "video_view": "bigint", "cvr": "decimal(8,4)",
    "cpa": "decimal(12,2)", "roas": "decimal(8,4)", "hook_rate": "decimal(8,4)",
    "hold_rate": "decimal(8,4)", "cost_per_hook": "decimal(12,2)", "outbound_ctr": "decimal(8,4)",
}


#: Landed fields consumed by the daily metrics (the thruplay list is replaced
#: in place by its count, which keeps the name).
RAW_INPUTS = ["actions", "action_values", "video_30_sec_watched_actions", "outbound_clicks_ctr", "created_time"]


def action_measures(tolerant: bool = False) -> dict[str, Column]:
    """Purchases, purchase value, 3-second views and thruplays, before storage casts.

    Counts truncate toward zero (a fractional 2.9 purchases is 2). With
    ``tolerant`` a count out of range becomes null instead of failing.
    """
    def count(c: Column, t: str) -> Column:
        return c.try_cast(t) if tolerant else c.cast(t)
    views = count(first_action("actions", "video_view", tolerant), "bigint")
    return {
        "purchases": count(first_action("actions", "purchase", tolerant), "int"),
        "purchase_value": first_action("action_values", "purchase", tolerant),
        "video_view": views,
        "video_watched_actions": views,
        "video_thruplay_watched_actions": count(first_action("video_thruplay_watched_actions", "video_view",
                                                             tolerant), "bigint"),
    }


def created_date(c="created_time") -> Column:
    """Creation date from the first 10 characters of the creation time, no zone shift."""
    c = F.col(c) if isinstance(c, str) else c
    return F.to_date(F.substring(F.nullif(c, F.lit("")), 1, 10), "yyyy-MM-dd")


def raw_ad_metrics(df: DataFrame, roster: list[tuple[str, str]], tolerant: bool = False) -> DataFrame:
    """Add the daily measures, ratios and creators as the source computes them (doubles, unstored)."""
    return with_ratios(with_creators(with_measures(df, tolerant), "adset_name", roster))


def with_measures(df: DataFrame, tolerant: bool = False) -> DataFrame:
    """Add the measures that are read from the report's texts and lists, which are dropped."""
    out = df.withColumns({
        "impressions": count_text("impressions", tolerant=tolerant),
        "clicks": count_text("clicks", tolerant=tolerant),
        "spend": decimal_text("spend", tolerant),
        **action_measures(tolerant),
        "outbound_ctr": first_element_value("outbound_clicks_ctr", tolerant),
        "ad_created_time": created_date("created_time"),
    })
    # The lists and raw texts are consumed: drop them before the later stages
    # so each generated function stays small enough to be JIT-compiled.
    return out.drop(*[c for c in RAW_INPUTS if c in df.columns])


def with_ratios(out: DataFrame) -> DataFrame:
    """Add the ratios of the measures.

    They are rounded to 6 places by exact binary value before the x100 of
    the rates, and cost per hook is rounded once to 2 places; each ratio is
    null unless its divisor is positive.
    """
    def quotient(num: str, den: str) -> Column:
        return F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den).cast("double"))

    out = out.withColumns({
        "_q_cvr": quotient("clicks", "impressions"),
        "_q_cpa": quotient("spend", "purchases"),
        "_q_roas": quotient("purchase_value", "spend"),
        "_q_hook": quotient("video_view", "impressions"),
        "_q_hold": quotient("video_thruplay_watched_actions", "impressions"),
        "_q_cph": quotient("spend", "video_view"),
    })
    out = with_rounded(out, {"_r_cvr": ("_q_cvr", 6), "cpa": ("_q_cpa", 6), "roas": ("_q_roas", 6),
                             "_r_hook": ("_q_hook", 6), "_r_hold": ("_q_hold", 6),
                             "cost_per_hook": ("_q_cph", 2)})
    out = out.withColumns({
        "cvr": F.col("_r_cvr") * F.lit(100.0),
        "hook_rate": F.col("_r_hook") * F.lit(100.0),
        "hold_rate": F.col("_r_hold") * F.lit(100.0),
    })
    return out.drop("_q_cvr", "_q_cpa", "_q_roas", "_q_hook", "_q_hold", "_q_cph", "_r_cvr", "_r_hook", "_r_hold")


def stored_ad_metrics(df: DataFrame, roster: list[tuple[str, str]]) -> DataFrame:
    """Daily metrics cast to their stored types (half away from zero; overflow fails)."""
    raw = raw_ad_metrics(df, roster)
    return raw.withColumns({c: F.col(c).cast(t) for c, t in AD_MEASURE_TYPES.items()})


def normalized_account_rows(df: DataFrame) -> DataFrame:
    """Typed account frequency rows; a null account_id falls back to the configured account.

    Expects ``configured_account`` (the fetch's account, ``act_`` prefix kept).
    """
    return df.withColumns({
        "account_id": F.coalesce(F.col("account_id"), F.col("configured_account")),
        "frequency": decimal_text("frequency"),
        "impressions": count_text("impressions"),
        "reach": count_text("reach"),
    })
