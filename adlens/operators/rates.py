"""Totals at every level, waiting times and conversion rates of ads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.numbers import double_ratio
from adlens.operators.monthly import is_champion

#: Levels of an account's hierarchy from the top, with the column each adds to those above.
LEVELS = {"all": None, "account": "account_id", "campaign": "campaign_id", "adset": "adset_id", "ad": "ad_id"}


def hierarchy_rollup(ads: DataFrame) -> DataFrame:
    """Monthly totals for all accounts, each account, campaign, ad set and ad, from one scan.

    Ids below a row's level are null. A null id in the data is a group of its
    own; ``level`` tells it from a total.
    """
    ids = [c for c in LEVELS.values() if c]
    sums = ["spend", "impressions", "clicks", "purchases", "purchase_value"]
    leaves = ads.groupBy("month_year", *ids).agg(*(F.sum(c).alias(c) for c in sums)).withColumn("ad", F.col("ad_id"))
    sets = [["month_year", *ids[:n]] for n in range(len(LEVELS))]
    # A bit for each id that a row adds up over.
    level = F.element_at(F.array(*map(F.lit, LEVELS)), F.lit(len(LEVELS)) - F.bit_count(F.grouping_id()))
    rows = leaves.groupingSets(sets, "month_year", *ids).agg(
        level.alias("level"), F.countDistinct("ad").alias("ads"), *(F.sum(c).alias(c) for c in sums))
    return rows.select("month_year", "level", *ids, "ads", F.col("spend").cast("decimal(22,2)").alias("spend"), "impressions", "clicks", "purchases",
                       F.col("purchase_value").cast("decimal(22,2)").alias("purchase_value"),
                       double_ratio("purchase_value", "spend").alias("roas"), double_ratio("spend", "purchases").alias("cpa"))


def time_to_champion(ads: DataFrame) -> DataFrame:
    """Share of ads that still aren't champions after so many days (Kaplan-Meier).

    An ad waits from its first date to the first on which its month so far
    passes the champion test. Ads that never pass count up to their last date.
    """
    days = ads.groupBy("ad_id", "month_year", "date_start").agg(F.sum("spend").alias("spend"), F.sum("purchase_value").alias("value"))
    so_far = Window.partitionBy("ad_id", "month_year").orderBy("date_start")
    passes = is_champion(F.sum("spend").over(so_far), F.sum("value").over(so_far))
    waits = days.withColumn("passed", F.when(passes, F.col("date_start"))).groupBy("ad_id").agg(
        F.datediff(F.coalesce(F.min("passed"), F.max("date_start")), F.min("date_start")).alias("days"), F.min("passed").alias("passed"))
    ends = waits.groupBy("days").agg(F.count(F.lit(1)).alias("ends"), F.count("passed").alias("new_champions"))
    # One row per waiting time, bounded by the calendar.
    risk = ends.withColumn("at_risk", F.sum("ends").over(Window.orderBy(F.col("days").desc()))).where("new_champions > 0")
    left = F.product(1 - F.col("new_champions") / F.col("at_risk")).over(Window.orderBy("days"))
    return risk.select("days", "at_risk", "new_champions", left.alias("not_yet"))


def shrunk_conversion_rates(ads: DataFrame) -> DataFrame:
    """Purchases per click of each ad, drawn towards its ad set's rate where clicks are few.

    How far depends on how much true rates vary within ad sets, estimated over
    the whole table: the differences between ads beyond what chance explains.
    """
    own = ads.where("adset_id is not null").groupBy("adset_id", "ad_id").agg(
        F.sum("clicks").alias("clicks"), F.sum("purchases").alias("purchases")).where("clicks > 0")
    clicks = F.col("clicks").cast("double")
    sets = own.groupBy("adset_id").agg(F.count(F.lit(1)).alias("n"), F.sum(clicks).alias("all"), F.sum(clicks * clicks).alias("squares"),
                                       (F.sum("purchases") / F.sum("clicks")).alias("adset_rate"))
    rated = own.join(sets.select("adset_id", "adset_rate"), "adset_id").withColumn("rate", F.col("purchases") / F.col("clicks"))
    rate = F.col("adset_rate")
    apart = rated.agg(F.sum(clicks * (F.col("rate") - rate) ** 2).alias("apart"))
    chance = sets.agg(F.sum((F.col("n") - 1) * rate).alias("chance"), F.sum(F.col("all") - F.col("squares") / F.col("all")).alias("weight"))
    variance = apart.crossJoin(chance).select(F.greatest(F.lit(0.0), F.coalesce(
        F.when(F.col("weight") != 0, (F.col("apart") - F.col("chance")) / F.col("weight")), F.lit(0.0))).alias("t"))
    divisor = clicks * F.col("t") + rate
    return rated.crossJoin(F.broadcast(variance)).select(
        "adset_id", "ad_id", "clicks", "purchases", "rate", "adset_rate",
        F.when(divisor != 0, (F.col("purchases") * F.col("t") + rate * rate) / divisor).otherwise(rate).alias("shrunk_rate"))
