"""Ads by their names: how long each was valid, copies of one creative, and words that go with champions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.operators.groups import group_of_linked
from adlens.session import workspace


def name_history(ads: DataFrame) -> DataFrame:
    """One row per ad and longest run of its dates under one name, with the money of that time.

    A date without a name belongs to the name before it or, before the first
    name, to the first. An ad has at most one row per date, so its windows are
    bounded by the calendar.
    """
    days = ads.groupBy("ad_id", "date_start").agg(
        F.max_by(F.struct(F.nullif("ad_name", F.lit("")).alias("name")), "date_stop").getField("name").alias("named"),
        F.sum("spend").alias("spend"), F.sum("purchase_value").alias("purchase_value"))
    dates = Window.partitionBy("ad_id").orderBy("date_start")
    whole = dates.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    names = days.withColumn("ad_name", F.coalesce(F.last("named", ignorenulls=True).over(dates), F.first("named", ignorenulls=True).over(whole)))
    starts = names.withColumn("starts", (~F.col("ad_name").eqNullSafe(F.lag("ad_name").over(dates))).cast("int"))
    runs = starts.withColumn("run", F.sum("starts").over(dates)).groupBy("ad_id", "ad_name", "run").agg(
        F.min("date_start").alias("valid_from"), F.sum("spend").cast("decimal(22,2)").alias("spend"),
        F.sum("purchase_value").cast("decimal(22,2)").alias("purchase_value"))
    until = F.date_sub(F.lead("valid_from").over(Window.partitionBy("ad_id").orderBy("valid_from")), 1)
    return runs.select("ad_id", "ad_name", "valid_from", until.alias("valid_to"), "spend", "purchase_value")


@F.pandas_udf(T.ArrayType(T.StringType()))
def words_of(names: pd.Series) -> pd.Series:
    """Lower-cased runs of letters and decimal digits, in order; accents count."""
    def words(name: str | None) -> list[str]:
        text = unicodedata.normalize("NFC", name or "").lower()
        return "".join(c if c.isalpha() or c.isdecimal() else " " for c in text).split()
    return names.map(words)


def champion_terms(ads: DataFrame, champions: DataFrame, min_ads: int = 20) -> DataFrame:
    """Words, and pairs of words, that at least ``min_ads`` ads have in their names, with their lift among champions.

    ``champions`` holds the ``ad_id`` of champion ads. Only words that are
    frequent themselves form pairs.
    """
    kinds = ads.select("ad_id", F.explode(F.array("ad_name", "adset_name", "campaign_name")).alias("name")).distinct()
    words = kinds.groupBy("name").agg(F.lit(0)).select("name", F.explode(words_of("name")).alias("word"))
    owners = ads.select("ad_id").distinct().join(champions.select("ad_id", F.lit(1).alias("champion")).distinct(), "ad_id", "left")
    has = kinds.join(words, "name").select("ad_id", "word").distinct().join(owners, "ad_id")

    def counted(rows: DataFrame) -> DataFrame:
        return rows.groupBy("word_1", "word_2").agg(F.count(F.lit(1)).alias("ads"), F.count("champion").alias("champion_ads")).where(
            F.col("ads") >= min_ads)

    path = workspace(ads.sparkSession, "ad-words")
    has.write.parquet(path)
    has = ads.sparkSession.read.schema(has.schema).parquet(path)
    single = counted(has.select(F.col("word").alias("word_1"), F.lit(None).cast("string").alias("word_2"), "champion"))
    frequent = has.join(single.select(F.col("word_1").alias("word")), "word", "left_semi")
    sets = frequent.groupBy("ad_id", "champion").agg(F.collect_set("word").alias("words"))
    first = sets.select("champion", "words", F.explode("words").alias("word_1"))
    pairs = first.select("champion", "word_1", F.explode(F.filter("words", lambda w: w > F.col("word_1"))).alias("word_2"))
    share = owners.agg((F.count("champion") / F.count(F.lit(1))).alias("share"))
    lift = F.when(F.col("share") > 0, F.col("champion_ads") / F.col("ads") / F.col("share"))
    return single.unionByName(counted(pairs)).crossJoin(F.broadcast(share)).withColumn("lift", lift).drop("share")


def creative_variants(ads: DataFrame, dimension: DataFrame) -> DataFrame:
    """Names of one creative: those alike in an account, directly or through others, share the smallest name.

    A name's parts are its first word and its pairs of neighbouring words. Two
    names are alike when they share two thirds of the parts found in either.
    Names with the same parts are compared once. Of the others, only those meet
    that share one of their rarest parts: with two thirds in common they must.
    ``dimension`` gives each ad's account.
    """
    named = ads.where("ad_name != ''").join(dimension.select("ad_id", F.col("account_id").alias("account")), "ad_id")
    totals = named.groupBy("account", "ad_name", "ad_id").agg(F.sum("spend").alias("spend"), F.sum("purchase_value").alias("purchase_value")).groupBy(
        F.col("account").alias("account_id"), "ad_name").agg(
            F.count(F.lit(1)).alias("ads"), F.sum("spend").cast("decimal(22,2)").alias("spend"),
            F.sum("purchase_value").cast("decimal(22,2)").alias("purchase_value"))
    words = totals.withColumn("words", words_of("ad_name"))
    pairs = F.zip_with(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))), F.slice("words", 2, F.size("words")),
                       lambda a, b: F.concat(a, F.lit(" "), b))
    parts = F.array_sort(F.array_distinct(F.concat(F.slice("words", 1, 1), pairs)))
    # Names without words have only themselves.
    kind = F.when(F.size("words") == 0, F.concat(F.lit("name "), F.sha2("ad_name", 256))).otherwise(F.sha2(F.array_join("parts", "\n"), 256))
    account = F.concat(F.when(F.col("account_id").isNull(), "-").otherwise("+"), F.coalesce("account_id", F.lit("")))
    names = words.withColumn("parts", parts).withColumn("kind", F.concat_ws(" ", account, kind))
    path = workspace(ads.sparkSession, "ad-names")
    names.drop("words").write.parquet(path)
    names = ads.sparkSession.read.schema(names.drop("words").schema).parquet(path)

    kinds = names.where(F.size("parts") > 0).groupBy("kind").agg(F.first("parts").alias("parts"), F.first(account).alias("account"))
    part = kinds.select("kind", "account", "parts", F.explode("parts").alias("part"))
    rank = Window.partitionBy("kind").orderBy("n", "part")
    counts = part.groupBy("account", "part").agg(F.count(F.lit(1)).alias("n"))
    n = F.size("parts")
    rare = part.join(counts, ["account", "part"]).withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= n - F.ceil(n * 2 / 3) + 1)
    other = rare.select("account", "part", F.col("kind").alias("other"), F.col("parts").alias("others"))
    shared, either = F.size(F.array_intersect("parts", "others")), F.size(F.array_union("parts", "others"))
    links = rare.join(other, ["account", "part"]).where((F.col("kind") < F.col("other")) & (3 * shared >= 2 * either)).select("kind", "other").distinct()

    groups = names.join(group_of_linked(links, "kind", "other"), "kind", "left").withColumn("group", F.coalesce("group", "kind"))
    smallest = groups.groupBy("group").agg(F.min("ad_name").alias("creative"))
    return groups.join(smallest, "group").select("account_id", "ad_name", "creative", "ads", "spend", "purchase_value")
