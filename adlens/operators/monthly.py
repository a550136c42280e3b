"""Monthly aggregates over the stored daily tables: per ad, per month, champions, summary.

All inputs are additive, so ratios are recomputed from sums (stored daily
ratios are never averaged). Money sums stay decimal; the champion test
compares exact decimals, never doubles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.numbers import decimal_ratio, double_ratio
from adlens.schemas import MONTHLY_AD_GROUP
from adlens.session import workspace

#: Default champion thresholds: monthly ROAS above 5.5 and spend above 1000.
MIN_ROAS = Decimal("5.5")
MIN_SPEND = Decimal("1000")

SUMMED = ["impressions", "spend", "clicks", "purchases", "purchase_value",
          "video_thruplay_watched_actions", "video_watched_actions"]


def _sums() -> list[Column]:
    return [F.sum(c).alias(c) for c in SUMMED] + [
        # A null CTR adds nothing to the numerator but keeps its impressions below.
        F.sum(F.col("outbound_ctr") * F.col("impressions")).alias("_ctr_weighted"),
    ]


def is_champion(spend="spend", value="purchase_value", min_roas: Decimal = MIN_ROAS,
                min_spend: Decimal = MIN_SPEND) -> Column:
    """Strict, exact champion test: spend > min_spend and value > min_roas * spend."""
    spend = F.col(spend) if isinstance(spend, str) else spend
    value = F.col(value) if isinstance(value, str) else value
    return (spend > F.lit(min_spend)) & (value > spend * F.lit(min_roas))


def monthly_ratios(prefix: str = "", swap_video: bool = False) -> dict[str, Column]:
    """Ratio-of-sums metrics as doubles over summed columns.

    Monthly grain defines hook rate from thruplays and hold rate from
    3-second views (the daily grain uses the opposite); ``swap_video``
    applies the daily definitions instead.
    """
    hook_src, hold_src = "video_thruplay_watched_actions", "video_watched_actions"
    if swap_video:
        hook_src, hold_src = hold_src, hook_src
    return {
        f"{prefix}cvr": double_ratio("clicks", "impressions") * F.lit(100.0),
        f"{prefix}cpa": double_ratio("spend", "purchases"),
        f"{prefix}roas": double_ratio("purchase_value", "spend"),
        f"{prefix}hook_rate": double_ratio(hook_src, "impressions") * F.lit(100.0),
        f"{prefix}hold_rate": double_ratio(hold_src, "impressions") * F.lit(100.0),
        f"{prefix}cost_per_hook": double_ratio("spend", hook_src),
        f"{prefix}outbound_ctr": double_ratio(F.col("_ctr_weighted"), "impressions"),
    }


def monthly_by_ad(ads: DataFrame) -> DataFrame:
    """Monthly sums and ratios per ad and its names; a mid-month rename splits the ad."""
    g = ads.groupBy(*MONTHLY_AD_GROUP).agg(*_sums())
    r = monthly_ratios()
    return g.select(*MONTHLY_AD_GROUP, *SUMMED, *[v.alias(k) for k, v in r.items()])


def champion_ads(ads: DataFrame, min_roas: Decimal = MIN_ROAS, min_spend: Decimal = MIN_SPEND) -> DataFrame:
    """Monthly per-ad groups passing the champion test, with their dashboard position.

    position: month_year descending, roas descending, then the remaining
    group columns ascending with nulls first. The set of champions is a
    small fraction of ad-months; the ordering is a global sort of that set.
    """
    champs = monthly_by_ad(ads).filter(is_champion(min_roas=min_roas, min_spend=min_spend))
    order = [F.col("month_year").desc(), F.col("roas").desc()] + \
        [F.col(c).asc_nulls_first() for c in MONTHLY_AD_GROUP[1:]]
    return with_positions(champs, order)


def sorted_ranges(rows: DataFrame, order: list) -> DataFrame:
    """Rows sorted in ranges: ``_range`` numbers the ranges in ``order``, ``_id`` the rows throughout.

    The numbered rows are written out once, since a second sort could draw other ranges.
    """
    path = workspace(rows.sparkSession, "ranges")
    numbered = rows.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    numbered.write.parquet(path)
    # The upper bits of the id are the range, the lower 33 the place within it.
    return rows.sparkSession.read.schema(numbered.schema).parquet(path).withColumn("_range", F.shiftright("_id", 33))


def with_positions(rows: DataFrame, order: list) -> DataFrame:
    """Add ``position``, dense from 1 in ``order``, without bringing the rows into one task.

    Rows are sorted in ranges and numbered within each; a range starts after
    the rows of those before it.
    """
    in_range = sorted_ranges(rows, order)
    sizes = in_range.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_before"))
    position = F.col("_before") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return in_range.join(before, "_range").withColumn("position", position.cast("int")).drop("_range", "_id", "_before")


def ad_month_roas(ads: DataFrame) -> DataFrame:
    """Spend, value and ROAS per ad and month, whatever the names."""
    g = ads.groupBy("month_year", "ad_id").agg(F.sum("spend").alias("spend"),
                                               F.sum("purchase_value").alias("purchase_value"))
    return g.withColumn("roas", double_ratio("purchase_value", "spend"))


def ad_month_totals(ads: DataFrame) -> DataFrame:
    """All additive monthly measures per (month_year, ad_id): one shuffle, reused by rollups."""
    return ads.groupBy("month_year", "ad_id").agg(*_sums())


def champions_per_month(ads: DataFrame, min_roas: Decimal = MIN_ROAS, min_spend: Decimal = MIN_SPEND) -> DataFrame:
    """Number of champion ad-months per month (ad grain, names ignored); months without any absent."""
    return (ad_month_roas(ads).filter(is_champion(min_roas=min_roas, min_spend=min_spend))
            .groupBy("month_year").agg(F.count(F.lit(1)).alias("champion_count")))


def ads_per_month(ads: DataFrame) -> DataFrame:
    """Monthly totals over all ads and ratio-of-sums metrics (unrounded doubles)."""
    g = ads.groupBy("month_year").agg(*_sums())
    r = monthly_ratios(prefix="avg_")
    return g.select(
        "month_year",
        F.col("spend").alias("total_spend"), F.col("impressions").alias("total_impressions"),
        F.col("purchases").alias("total_purchases"), F.col("purchase_value").alias("total_purchase_value"),
        F.col("clicks").alias("total_clicks"),
        F.col("video_thruplay_watched_actions").alias("total_thruplays"),
        F.col("video_watched_actions").alias("total_views_3s"),
        *[r[k].alias(k) for k in ["avg_roas", "avg_cpa", "avg_cvr", "avg_hook_rate", "avg_hold_rate",
                                  "avg_cost_per_hook", "avg_outbound_ctr"]],
        "_ctr_weighted",
    )


def frequency_per_month(freq: DataFrame) -> DataFrame:
    """Unweighted mean of stored daily frequency and summed reach (named avg_reach) per month."""
    return freq.groupBy("month_year").agg(F.avg(F.col("frequency").cast("double")).alias("avg_frequency"),
                                          F.sum("reach").alias("avg_reach"))


def summary_measures(total, swap_video: bool = False) -> dict[str, tuple[Column, str]]:
    """The stored summary measures and their types, from a month's sums; ``total(name)`` gives one sum."""
    hook_src, hold_src = "video_thruplay_watched_actions", "video_watched_actions"
    if swap_video:
        hook_src, hold_src = hold_src, hook_src

    def ratio(num: str, den: str, scale_up: int = 1) -> Column:
        return decimal_ratio(total(num), total(den), scale_up)

    return {
        "total_spend": (total("spend"), "decimal(12,2)"),
        "total_impressions": (total("impressions"), "bigint"),
        "total_purchases": (total("purchases"), "int"),
        "total_purchase_value": (total("purchase_value"), "decimal(12,2)"),
        "total_clicks": (total("clicks"), "bigint"),
        "avg_reach": (F.coalesce(total("reach"), F.lit(0)), "bigint"),
        "avg_roas": (ratio("purchase_value", "spend"), "decimal(8,4)"),
        "avg_cpa": (ratio("spend", "purchases"), "decimal(12,2)"),
        "avg_cvr": (ratio("clicks", "impressions", 100), "decimal(8,4)"),
        "avg_hook_rate": (ratio(hook_src, "impressions", 100), "decimal(8,4)"),
        "avg_hold_rate": (ratio(hold_src, "impressions", 100), "decimal(8,4)"),
        "avg_cost_per_hook": (ratio("spend", hook_src), "decimal(12,2)"),
        "avg_outbound_ctr": (ratio("_ctr_weighted", "impressions"), "decimal(8,4)"),
        # Mean as an exact decimal quotient so the cast to 4 places rounds once.
        "avg_frequency": (F.coalesce(ratio("frequency", "frequency_days"), F.lit(0)), "decimal(8,4)"),
        "champion_ads_count": (total("champions"), "int"),
    }


def summary_rows(ads: DataFrame, freq: DataFrame, min_roas: Decimal = MIN_ROAS,
                 min_spend: Decimal = MIN_SPEND, swap_video: bool = False) -> DataFrame:
    """Monthly summary rows (without id / updated_at), cast to stored types.

    The ad table is read once: its (month, ad) sums give both the month's
    totals and its number of champions. The account side has one row per
    calendar month, so it is broadcast.
    """
    month = ad_month_totals(ads).groupBy("month_year").agg(
        *[F.sum(c).alias(c) for c in [*SUMMED, "_ctr_weighted"]],
        F.count(F.when(is_champion(min_roas=min_roas, min_spend=min_spend), F.lit(1))).alias("champions"))
    accounts = freq.groupBy("month_year").agg(F.sum("frequency").alias("frequency"), F.count("frequency").alias("frequency_days"),
                                              F.sum("reach").alias("reach"))
    joined = month.join(F.broadcast(accounts), "month_year", "left")
    return joined.select("month_year", *[v.cast(t).alias(c) for c, (v, t) in summary_measures(F.col, swap_video).items()])


def video_metrics_daily_formulas(ads: DataFrame) -> DataFrame:
    """Monthly hook rate, hold rate and cost per hook with the daily definitions.

    hook = 3-second views / impressions x 100, hold = thruplays /
    impressions x 100, cost per hook = spend / 3-second views, so the two
    grains mean the same thing. Rounded half away from zero to stored scale.
    """
    g = ads.groupBy("month_year").agg(*[F.sum(c).alias(c) for c in
                                        ["impressions", "spend", "video_watched_actions",
                                         "video_thruplay_watched_actions"]])
    return g.select(
        "month_year",
        decimal_ratio("video_watched_actions", "impressions", 100).cast("decimal(8,4)").alias("avg_hook_rate"),
        decimal_ratio("video_thruplay_watched_actions", "impressions", 100).cast("decimal(8,4)").alias("avg_hold_rate"),
        decimal_ratio("spend", "video_watched_actions").cast("decimal(12,2)").alias("avg_cost_per_hook"),
    )


def _month_champions(ads: DataFrame, as_of, min_roas: Decimal, min_spend: Decimal) -> tuple[DataFrame, list]:
    month = as_of.strftime("%Y-%m")
    # The month filter sits below the aggregate, so it prunes stored partitions.
    champs = (monthly_by_ad(ads.filter(F.col("month_year") == F.lit(month)))
              .filter(is_champion(min_roas=min_roas, min_spend=min_spend)))
    order = [F.col("roas").desc()] + [F.col(c).asc_nulls_first() for c in MONTHLY_AD_GROUP[1:]]
    return champs, order


def champions_for_month(ads: DataFrame, as_of, min_roas: Decimal = MIN_ROAS,
                        min_spend: Decimal = MIN_SPEND) -> DataFrame:
    """Champion groups of the month of ``as_of``, positions renumbered within the month."""
    champs, order = _month_champions(ads, as_of, min_roas, min_spend)
    return with_positions(champs, order)


def top_ads_by_roas(ads: DataFrame, as_of, k: int = 10, min_roas: Decimal = MIN_ROAS,
                    min_spend: Decimal = MIN_SPEND) -> DataFrame:
    """The month's ``k`` best champion groups by ROAS (a top-k, planned as TakeOrderedAndProject)."""
    champs, order = _month_champions(ads, as_of, min_roas, min_spend)
    top = champs.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "ad_name", "campaign_name",
                      "roas", "spend", "cpa", "hook_rate", "hold_rate", "cost_per_hook", "outbound_ctr")
