"""Analyses over the stored daily ad table (A) and account table (F).

Aggregations first reduce to the smallest grain that still carries what the
result needs (usually month x ad), and only then join or roll up, so joins
see pre-aggregated rows instead of daily facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens import schemas as S
from adlens.functions.creators import creator_list
from adlens.functions.numbers import double_ratio, utc_date
from adlens.operators.monthly import ad_month_roas, is_champion


def _ratio(num: str, den: str, scale: float = 1.0) -> Column:
    r = double_ratio(num, den)
    return r * F.lit(scale) if scale != 1.0 else r


def champion_ad_months(ads: DataFrame) -> DataFrame:
    """(month_year, ad_id) pairs that are champions at ad grain."""
    return ad_month_roas(ads).filter(is_champion()).select("month_year", "ad_id", F.lit(True).alias("champion"))


def measure_anomalies(ads: DataFrame) -> DataFrame:
    """Stored ad-days with refunds, purchases without spend, spend without impressions or clicks > impressions."""
    rule = (F.when(F.col("spend") < 0, "negative_spend")
            .when((F.col("purchases") > 0) & (F.col("spend") == 0), "purchases_without_spend")
            .when((F.col("spend") > 0) & (F.col("impressions") == 0), "spend_without_impressions")
            .when(F.col("clicks") > F.col("impressions"), "clicks_above_impressions"))
    return (ads.withColumn("anomaly", rule).filter(F.col("anomaly").isNotNull())
            .select(*S.AD_KEY, "anomaly", "spend", "impressions", "clicks", "purchases"))


def ad_name_changes(ads: DataFrame) -> DataFrame:
    """Ad-months carrying more than one distinct ad_name (null counts as a name)."""
    g = ads.groupBy("month_year", "ad_id").agg(
        F.array_sort(F.collect_set("ad_name")).alias("name_list"),
        F.max(F.col("ad_name").isNull().cast("int")).alias("_has_null"))
    names = (F.size("name_list") + F.col("_has_null")).cast("bigint")
    return g.withColumn("names", names).filter(F.col("names") > 1).select("month_year", "ad_id", "names", "name_list")


def ad_dimension(rows: DataFrame) -> DataFrame:
    """One current row per ad: latest non-empty names and hierarchy, active date range, hierarchies seen."""
    order = F.struct(*[F.col(c) for c in S.DELIVERY_ORDER])
    attrs = ["ad_name", "adset_id", "adset_name", "campaign_id", "campaign_name", "account_id"]

    def latest(c: str) -> Column:
        ok = F.col(c).isNotNull() & (F.col(c) != "")
        return F.max_by(F.when(ok, F.col(c)), F.when(ok, order)).alias(c)

    return rows.groupBy("ad_id").agg(
        *[latest(c) for c in attrs],
        F.min("date_start").alias("first_date"), F.max("date_start").alias("last_date"),
        F.countDistinct("adset_id", "campaign_id", "account_id").alias("hierarchies"))


def unmatched_adset_names(ads: DataFrame, roster: list[tuple[str, str]]) -> DataFrame:
    """Non-empty ad-set names in which no roster token is found."""
    named = ads.filter(F.col("adset_name").isNotNull() & (F.col("adset_name") != ""))
    g = named.groupBy("adset_name").agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("ad_id").alias("ads"))
    return g.filter(F.size(creator_list("adset_name", roster)) == 0)


def _ad_months(ads: DataFrame, dims: list[str], sums: list[str]) -> DataFrame:
    """Sums per (month, ad, dims), each with whether the ad as a whole is a champion of the month.

    The champion test is a window over these few rows per ad, so the daily table is read once.
    """
    per = ads.groupBy("month_year", "ad_id", *dims).agg(*[F.sum(c).alias(c) for c in sums])
    whole = Window.partitionBy("month_year", "ad_id")
    return per.withColumn("_champion", is_champion(F.sum("spend").over(whole), F.sum("purchase_value").over(whole)))


def _group_performance(ad_months: DataFrame, dims: list[str], sums: list[str]) -> DataFrame:
    """Roll up rows of :func:`_ad_months`, one per month, ad and group."""
    return ad_months.groupBy("month_year", *dims).agg(
        F.count(F.lit(1)).alias("ads"),
        *[F.sum(c).cast("decimal(22,2)" if c in ("spend", "purchase_value") else "bigint").alias(c) for c in sums],
        F.count(F.when(F.col("_champion"), F.lit(1))).alias("champion_ads"))


def creator_monthly_performance(ads: DataFrame) -> DataFrame:
    """Monthly spend, revenue, ROAS and champion ads per tagged creator (both tags count)."""
    sums = ["spend", "impressions", "purchases", "purchase_value"]
    tagged = _ad_months(ads, ["creator_1", "creator_2"], sums).withColumn(
        "creator", F.explode(F.array_distinct(F.array_compact(F.array("creator_1", "creator_2")))))
    # An ad whose set was renamed within the month can meet a creator in several rows.
    per_ad = tagged.groupBy("month_year", "ad_id", "creator").agg(*[F.sum(c).alias(c) for c in sums],
                                                                  F.first("_champion").alias("_champion"))
    g = _group_performance(per_ad, ["creator"], sums)
    return g.select("month_year", "creator", "ads", "spend", "impressions",
                    F.col("purchases").cast("bigint").alias("purchases"), "purchase_value",
                    _ratio("purchase_value", "spend").alias("roas"), "champion_ads")


def campaign_monthly_performance(ads: DataFrame) -> DataFrame:
    """Monthly totals, ROAS, CPA and champion ads per campaign (null campaign as one group)."""
    sums = ["spend", "impressions", "clicks", "purchases", "purchase_value"]
    g = _group_performance(_ad_months(ads, ["campaign_id"], sums), ["campaign_id"], sums)
    return g.select("month_year", "campaign_id", "ads", "spend", "impressions", "clicks",
                    F.col("purchases").cast("bigint").alias("purchases"), "purchase_value",
                    _ratio("purchase_value", "spend").alias("roas"), _ratio("spend", "purchases").alias("cpa"),
                    "champion_ads")


def account_monthly_performance(ads: DataFrame, freq: DataFrame) -> DataFrame:
    """Monthly summary per advertiser account, with that account's own frequency and reach."""
    sums = ["spend", "impressions", "clicks", "purchases", "purchase_value"]
    g = _group_performance(_ad_months(ads, ["account_id"], sums), ["account_id"], sums)
    fr = freq.groupBy("month_year", "account_id").agg(F.avg(F.col("frequency").cast("double")).alias("avg_frequency"),
                                                      F.sum("reach").alias("reach"))
    j = g.join(fr, ["month_year", "account_id"], "left")
    return j.select("month_year", "account_id", "spend", "impressions", "clicks",
                    F.col("purchases").cast("bigint").alias("purchases"), "purchase_value",
                    _ratio("purchase_value", "spend").alias("roas"), _ratio("spend", "purchases").alias("cpa"),
                    _ratio("clicks", "impressions", 100.0).alias("cvr"), "avg_frequency", "reach", "champion_ads")


def month_over_month(summary: DataFrame) -> DataFrame:
    """Each summary month beside the previous calendar month's row (when it has one)."""
    # One row per calendar month, so one task holds them all at any size.
    before = Window.orderBy(_month_index("month_year")).rangeBetween(-1, -1)

    def change(c: str, kind: str) -> Column:
        return (F.col(c) - F.first(c).over(before)).cast(kind)

    previous = F.add_months(F.to_date(F.concat("month_year", F.lit("-01"))), -1)
    return summary.select("month_year", F.date_format(previous, "yyyy-MM").alias("prev_month"),
                          "total_spend", change("total_spend", "decimal(13,2)").alias("spend_change"),
                          "avg_roas", change("avg_roas", "decimal(9,4)").alias("roas_change"),
                          "champion_ads_count", change("champion_ads_count", "int").alias("champion_change"))


def _month_index(c: str) -> Column:
    return (F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int"))


def champion_streaks(ads: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar months in which an ad is a champion (gaps and islands)."""
    ch = champion_ad_months(ads).withColumn("_m", _month_index("month_year"))
    w = Window.partitionBy("ad_id").orderBy("_m")
    grp = ch.withColumn("_grp", F.col("_m") - F.row_number().over(w))
    return grp.groupBy("ad_id", "_grp").agg(F.min("month_year").alias("first_month"),
                                            F.max("month_year").alias("last_month"),
                                            F.count(F.lit(1)).cast("int").alias("months")).drop("_grp")


def rolling_7day_roas(ads: DataFrame, days: int = 7) -> DataFrame:
    """Per ad and day, spend / value / ROAS over the trailing ``days`` calendar days."""
    daily = ads.groupBy("ad_id", "date_start").agg(F.sum("spend").alias("_s"), F.sum("purchase_value").alias("_v"))
    w = (Window.partitionBy("ad_id").orderBy(F.unix_date("date_start"))
         .rangeBetween(-(days - 1), Window.currentRow))
    out = daily.select("ad_id", "date_start", F.sum("_s").over(w).cast("decimal(22,2)").alias("spend_7d"),
                       F.sum("_v").over(w).cast("decimal(22,2)").alias("value_7d"))
    return out.withColumn("roas_7d", double_ratio("value_7d", "spend_7d"))


def ad_lifetime_totals(ads: DataFrame) -> DataFrame:
    """Whole-life totals per ad and the number of months it was a champion."""
    months = ads.groupBy("ad_id", "month_year").agg(
        F.min("date_start").alias("first_date"), F.max("date_start").alias("last_date"),
        # At most 31 days each.
        F.size(F.collect_set(F.when(F.col("impressions") > 0, F.col("date_start")))).alias("active_days"),
        *[F.sum(c).alias(c) for c in ("spend", "impressions", "purchases", "purchase_value")])
    life = months.groupBy("ad_id").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.sum("active_days").alias("active_days"), F.sum("spend").cast("decimal(22,2)").alias("spend"),
        F.sum("impressions").alias("impressions"), F.sum("purchases").alias("purchases"),
        F.sum("purchase_value").cast("decimal(22,2)").alias("purchase_value"),
        F.count(F.when(is_champion(), F.lit(1))).alias("champion_months"))
    return life.select("ad_id", "first_date", "last_date", "active_days", "spend", "impressions", "purchases",
                       "purchase_value", double_ratio("purchase_value", "spend").alias("roas"), "champion_months")


def champion_grain_mismatch(ads: DataFrame) -> DataFrame:
    """Ad-months where the champion count, by ad, and the champion list, by ad and its names, disagree."""
    named = ads.groupBy(*S.MONTHLY_AD_GROUP).agg(F.sum("spend").alias("spend"), F.sum("purchase_value").alias("purchase_value"))
    per_ad = named.groupBy("month_year", "ad_id").agg(
        is_champion(F.sum("spend"), F.sum("purchase_value")).alias("counted"),
        F.count(F.when(is_champion(), F.lit(1))).alias("listed_rows"))
    return per_ad.where(F.when(F.col("counted"), F.col("listed_rows") != 1).otherwise(F.col("listed_rows") > 0))


def performance_by_ad_age(ads: DataFrame) -> DataFrame:
    """Results by whole weeks since the ad was created (negative ages kept)."""
    aged = ads.filter(F.col("ad_created_time").isNotNull()).withColumn(
        "age_week", F.floor(F.datediff("date_start", "ad_created_time") / F.lit(7)).cast("int"))
    g = aged.groupBy("age_week").agg(F.count(F.lit(1)).alias("rows"), F.sum("spend").alias("spend"),
                                     F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
                                     F.sum("purchase_value").alias("purchase_value"))
    return g.select("age_week", "rows", "spend", "impressions", "clicks", "purchase_value",
                    double_ratio("purchase_value", "spend").alias("roas"),
                    _ratio("clicks", "impressions", 100.0).alias("ctr"))


def daily_account_kpis(ads: DataFrame, freq: DataFrame) -> DataFrame:
    """Daily spend, revenue, ROAS and CPA per account with the account's own frequency and reach."""
    g = ads.groupBy("account_id", "date_start").agg(*[F.sum(c).alias(c) for c in
                                                      ["spend", "impressions", "clicks", "purchases",
                                                       "purchase_value"]])
    j = g.join(freq.select("account_id", "date_start", "frequency", "reach"), ["account_id", "date_start"], "left")
    return j.select("account_id", "date_start", "spend", "impressions", "clicks",
                    F.col("purchases").cast("bigint").alias("purchases"), "purchase_value",
                    double_ratio("purchase_value", "spend").alias("roas"),
                    double_ratio("spend", "purchases").alias("cpa"), "frequency", "reach")


def account_impression_reconciliation(ads: DataFrame, freq: DataFrame) -> DataFrame:
    """Account-level impressions beside the sum of that account's ad impressions, per day."""
    a = (ads.filter(F.col("account_id").isNotNull()).groupBy("account_id", "date_start")
         .agg(F.sum("impressions").alias("ad_impressions")))
    f = freq.select("account_id", "date_start", F.col("impressions").alias("account_impressions"))
    j = a.join(f, ["account_id", "date_start"], "full_outer")
    return j.select("account_id", "date_start", "ad_impressions", "account_impressions",
                    (F.col("account_impressions") - F.col("ad_impressions")).alias("diff"))


def restatement_deltas(metrics: DataFrame) -> DataFrame:
    """Per ad-day with 2+ deliveries, first versus final delivered values."""
    order = F.struct(*[F.col(c) for c in S.DELIVERY_ORDER])
    vals = F.struct("impressions", "spend", "purchases", "purchase_value")
    g = metrics.groupBy(*S.AD_KEY).agg(F.count(F.lit(1)).alias("deliveries"),
                                       F.min_by(vals, order).alias("_f"), F.max_by(vals, order).alias("_l"))
    return g.filter(F.col("deliveries") >= 2).select(
        *S.AD_KEY, "deliveries",
        *[F.col(f"{p}.{c}").alias(f"{n}_{c}") for c in ("impressions", "spend", "purchases", "purchase_value")
          for p, n in (("_f", "first"), ("_l", "final"))])


def attribution_lag_curve(metrics: DataFrame) -> DataFrame:
    """Share of final purchases already visible at each delivery lag (days after the report day)."""
    order = F.struct(*[F.col(c) for c in S.DELIVERY_ORDER])
    w = Window.partitionBy(*S.AD_KEY)
    rows = metrics.select(
        F.datediff(utc_date("fetched_at"), F.col("date_start")).cast("int").alias("lag"), "purchases",
        F.max_by("purchases", order).over(w).alias("_final"))
    g = rows.groupBy("lag").agg(F.count(F.lit(1)).alias("rows"),
                                F.sum("purchases").cast("bigint").alias("observed_purchases"),
                                F.sum("_final").cast("bigint").alias("final_purchases"))
    return g.withColumn("completeness", double_ratio("observed_purchases", "final_purchases"))


def champion_spend_share(ads: DataFrame) -> DataFrame:
    """Per month and advertiser account: spend, the part spent on champion ads, and its share.

    Spend is first summed per (month, account, ad), combined map-side, so a
    hot account sends partial sums rather than raw days through the shuffle.
    The ad-grain champion test then runs as a window over (month, ad) on that
    small aggregate, with no second pass over the daily table. An ad whose
    rows name several accounts counts its spend under each account, and its
    champion status comes from all of its rows in the month.
    """
    per = ads.groupBy("month_year", "account_id", "ad_id").agg(
        F.sum("spend").alias("spend"), F.sum("purchase_value").alias("_value"))
    w = Window.partitionBy("month_year", "ad_id")
    flagged = per.withColumn("_champ", F.coalesce(is_champion(F.sum("spend").over(w), F.sum("_value").over(w)),
                                                  F.lit(False)))
    g = flagged.groupBy("month_year", "account_id").agg(
        F.count(F.lit(1)).alias("ads"),
        F.count(F.when(F.col("_champ"), F.lit(1))).alias("champion_ads"),
        F.sum("spend").alias("spend"),
        F.sum(F.when(F.col("_champ"), F.col("spend")).otherwise(F.lit(0))).alias("champion_spend"))
    return g.withColumn("champion_spend_share", double_ratio("champion_spend", "spend"))


def budget_pacing(ads: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per budgeted account-month and day: spend so far, projected to the month's end, against the budget.

    ``budgets`` has one row per budget line, its account with the ``act_``
    prefix. Days run up to the latest day in ``ads``; days without ads count.
    """
    lines = (budgets.groupBy(F.regexp_replace("account_id", "^act_", "").alias("account_id"), "month_year")
             .agg(F.sum("amount").cast("decimal(22,2)").alias("budget")))
    first = F.to_date(F.concat("month_year", F.lit("-01")))
    # One row: the latest day of the whole table.
    latest = F.broadcast(ads.agg(F.max("date_start").alias("latest")))
    days = (lines.join(latest).where(first <= F.col("latest"))
            .withColumn("date", F.explode(F.sequence(first, F.least(F.last_day(first), F.col("latest"))))))
    spent = ads.groupBy("account_id", F.col("date_start").alias("date")).agg(F.sum("spend").alias("spend"))
    so_far = Window.partitionBy("account_id", "month_year").orderBy("date")
    total = F.sum(F.coalesce("spend", F.lit(0).cast("decimal(22,2)"))).over(so_far).cast("decimal(22,2)")
    day, length = F.dayofmonth("date"), F.dayofmonth(F.last_day("date"))
    out = days.join(spent, ["account_id", "date"], "left").withColumn("spend_to_date", total)
    projected = F.when(day == length, F.col("spend_to_date").cast("double")).otherwise(
        (F.col("spend_to_date") * length).cast("double") / day)
    return out.select("account_id", "date", "budget", "spend_to_date", projected.alias("projected_spend"),
                      (F.col("spend_to_date") * length > F.col("budget") * day).alias("over_budget"))


def adset_creative_test(ads: DataFrame) -> DataFrame:
    """Two-proportion z-scores of each ad's clicks and purchases per impression against the rest of its ad set."""
    counts = ["impressions", "clicks", "purchases"]
    per_ad = ads.where("adset_id is not null").groupBy("adset_id", "ad_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    rest = per_ad.withColumns({f"_{c}": F.sum(c).over(Window.partitionBy("adset_id")) - F.col(c) for c in counts})
    n1, n2 = F.col("impressions").cast("double"), F.col("_impressions").cast("double")

    def z(hits: str) -> Column:
        k1, k2 = F.col(hits), F.col(f"_{hits}")
        p = (k1 + k2) / (n1 + n2)
        return F.when(p * (1 - p) > 0, F.round((k1 / n1 - k2 / n2) / F.sqrt(p * (1 - p) * (1 / n1 + 1 / n2)), 6))

    return rest.where("impressions > 0 and _impressions > 0").select(
        "adset_id", "ad_id", *counts, z("clicks").alias("click_z"), z("purchases").alias("purchase_z"))
