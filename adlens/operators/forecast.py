"""Learned-normal checks and early champion prediction over the stored ad table.

Both first reduce the daily facts to a small grain (account x day, ad x
month) with partially aggregated group-bys, so the hot advertiser account
never funnels raw rows into one task; windows and model fitting then run
on those aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.numbers import double_ratio
from adlens.operators.monthly import is_champion
from adlens.session import checkpoint_root

#: Baseline length in days, minimum baseline days before flagging, z-score threshold.
BASELINE_DAYS = 28
MIN_BASELINE_DAYS = 7
Z_LIMIT = 3.0


def _trailing(col: str, w) -> tuple[Column, Column, Column]:
    n = F.count(F.col(col)).over(w)
    mean = F.avg(F.col(col)).over(w)
    sd = F.stddev_samp(F.col(col)).over(w)
    return n, mean, sd


def spend_anomalies(ads: DataFrame, days: int = BASELINE_DAYS, min_days: int = MIN_BASELINE_DAYS,
                    z_limit: float = Z_LIMIT) -> DataFrame:
    """Account-days whose spend or ROAS is more than ``z_limit`` standard deviations from the
    account's own mean over the previous ``days`` calendar days (the day itself excluded).

    reason is 'spend_high', 'spend_low', 'roas_high' or 'roas_low' (spend checked first).
    """
    daily = (ads.groupBy("account_id", "date_start")
             .agg(F.sum("spend").alias("spend"), F.sum("purchase_value").alias("purchase_value")))
    daily = daily.select("account_id", "date_start", "spend", "purchase_value",
                         F.col("spend").cast("double").alias("_s"),
                         double_ratio("purchase_value", "spend").alias("roas"))
    w = (Window.partitionBy("account_id").orderBy(F.unix_date("date_start"))
         .rangeBetween(-days, -1))
    sn, smean, ssd = _trailing("_s", w)
    rn, rmean, rsd = _trailing("roas", w)
    scored = daily.select(
        "account_id", "date_start", "spend", "roas",
        sn.alias("baseline_days"), smean.alias("expected_spend"), ssd.alias("_ssd"),
        rn.alias("_rn"), rmean.alias("expected_roas"), rsd.alias("_rsd"), "_s")
    spend_z = F.when(F.col("_ssd") > 0, (F.col("_s") - F.col("expected_spend")) / F.col("_ssd"))
    roas_z = F.when(F.col("_rsd") > 0, (F.col("roas") - F.col("expected_roas")) / F.col("_rsd"))
    scored = scored.withColumns({"spend_z": spend_z, "roas_z": roas_z})
    reason = (F.when((F.col("baseline_days") >= min_days) & (F.col("spend_z") > z_limit), "spend_high")
              .when((F.col("baseline_days") >= min_days) & (F.col("spend_z") < -z_limit), "spend_low")
              .when((F.col("_rn") >= min_days) & (F.col("roas_z") > z_limit), "roas_high")
              .when((F.col("_rn") >= min_days) & (F.col("roas_z") < -z_limit), "roas_low"))
    return (scored.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("account_id", "date_start", "spend", "roas", "baseline_days", "expected_spend", "spend_z",
                    "expected_roas", "roas_z", "reason"))


FEATURES = ["log_spend", "log_value", "week_roas", "log_impressions", "week_ctr", "projected_ratio"]


def first_week_features(ads: DataFrame, week_days: int = 7) -> DataFrame:
    """Per ad-month with rows in its first ``week_days`` days: first-week totals, model features,
    and whether the whole month ended a champion.

    First-week sums and month sums come out of one group-by (one shuffle on
    month and ad) rather than two aggregations joined back together.
    """
    early = F.dayofmonth("date_start") <= week_days

    def week(c: str) -> Column:
        return F.sum(F.when(early, F.col(c)))

    g = ads.groupBy("month_year", "ad_id").agg(
        F.count(F.when(early, F.lit(1))).alias("_week_rows"),
        week("spend").alias("week_spend"), week("purchase_value").alias("week_value"),
        week("impressions").alias("week_impressions"), week("clicks").alias("week_clicks"),
        F.sum("spend").alias("_spend"), F.sum("purchase_value").alias("_value"))
    g = g.filter(F.col("_week_rows") > 0).withColumn(
        "label", F.coalesce(is_champion("_spend", "_value"), F.lit(False)).cast("double"))
    days_in_month = F.dayofmonth(F.last_day(F.to_date(F.concat("month_year", F.lit("-01")))))
    spend = F.greatest(F.coalesce(F.col("week_spend").cast("double"), F.lit(0.0)), F.lit(0.0))
    value = F.greatest(F.coalesce(F.col("week_value").cast("double"), F.lit(0.0)), F.lit(0.0))
    impressions = F.greatest(F.coalesce(F.col("week_impressions").cast("double"), F.lit(0.0)), F.lit(0.0))
    return g.select(
        "month_year", "ad_id", "week_spend", "week_value", "label",
        F.log1p(spend).alias("log_spend"),
        F.log1p(value).alias("log_value"),
        F.coalesce(double_ratio("week_value", "week_spend"), F.lit(0.0)).alias("week_roas"),
        F.log1p(impressions).alias("log_impressions"),
        F.coalesce(double_ratio("week_clicks", "week_impressions"), F.lit(0.0)).alias("week_ctr"),
        (spend * days_in_month / F.lit(float(week_days)) / F.lit(1000.0)).alias("projected_ratio"))


def champion_predictions(ads: DataFrame, test_months: int = 3, threshold: float = 0.5) -> DataFrame:
    """Fit a logistic regression on earlier months' ad-months, score every ad-month.

    The last ``test_months`` calendar months with data, but never the first
    month, are held out of the
    fit (split = 'test'); their predictions measure out-of-sample accuracy.
    Ad-months with no rows in their first week have nothing to predict from
    and are left out. The feature table (one row per ad-month) is
    checkpointed once, so the scaler fit, the iterative model fit and the
    scoring pass do not each recompute the aggregation from the daily rows.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    checkpoint_root(ads.sparkSession)
    feats = first_week_features(ads).checkpoint(eager=True)
    months = sorted(r[0] for r in feats.select("month_year").distinct().collect())
    held = months[-min(test_months, len(months) - 1):] if len(months) > 1 else []
    data = feats.withColumn("split", F.when(F.col("month_year").isin(held), "test").otherwise("train"))
    data = VectorAssembler(inputCols=FEATURES, outputCol="_raw").transform(data)
    train = data.filter(F.col("split") == "train")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(train)
    scaled = scaler.transform(data)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                               maxIter=100).fit(scaler.transform(train))
    scored = model.transform(scaled)
    from pyspark.ml.functions import vector_to_array
    prob = vector_to_array("probability")[1]
    return scored.select(
        "month_year", "ad_id", "split", "week_spend", "week_value", prob.alias("probability"),
        (prob >= F.lit(threshold)).alias("predicted_champion"), (F.col("label") == 1.0).alias("champion"))


#: Days that a forecast covers, and days of history that it is made from.
HORIZON, HISTORY = 28, 56


def _forecasts(past: Column, ahead: Column) -> list[Column]:
    """Forecasts of the day ``ahead`` days after the newest of ``past`` (amounts per day, newest first).

    The first is the plain one, the mean of the same weekday over four weeks.
    The others follow the last eight such weekdays, the last fortnight, and the
    middle of the last four weeks.
    """
    def mean(days: Column) -> Column:
        return F.aggregate(days, F.lit(0.0), lambda a, x: a + x) / F.size(days)

    def median(days: Column) -> Column:
        ordered, half = F.array_sort(days), F.floor(F.size(days) / 2).cast("int")
        return (ordered[half - 1] + ordered[half]) / 2

    same_weekday = F.filter(past, lambda _, i: (i + ahead) % 7 == 0)
    return [F.greatest(f, F.lit(0.0)) for f in (
        mean(F.slice(same_weekday, 1, 4)), median(same_weekday), mean(F.slice(past, 1, 14)), median(F.slice(past, 1, 28)))]


def account_forecast(ads: DataFrame, as_of: dt.date) -> DataFrame:
    """Expected spend and revenue per account for each of the four weeks' days after ``as_of``.

    Each account and measure gets the forecast that did best eight to four
    weeks ago, unless the plain one did better in the last four weeks. Then the
    plain one is kept, so ``own_error`` never exceeds ``plain_error``: the
    absolute errors in revenue over those last four weeks, forecast from the
    days before them. Accounts without a row in these weeks are left out.
    """
    days = 2 * HORIZON + HISTORY
    ago = F.datediff(F.lit(as_of), "date_start")
    daily = ads.where(F.col("account_id").isNotNull() & ago.between(0, days - 1)).groupBy("account_id", ago.alias("ago")).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c) for c in ("spend", "purchase_value")))

    def series(measure: str) -> Column:
        known = F.map_from_entries(F.collect_list(F.struct("ago", measure)))
        return F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda d: F.coalesce(F.try_element_at(known, d), F.lit(0.0)))

    # An account has at most one entry for each day of the history.
    accounts = daily.groupBy("account_id").agg(F.min("ago").alias("newest"), *(series(c).alias(c) for c in ("spend", "purchase_value")))
    measures = accounts.where(F.col("newest") < HORIZON).select(
        "account_id", F.explode(F.create_map(F.lit("spend"), "spend", F.lit("purchase_value"), "purchase_value")).alias("measure", "amounts"))
    cases = (measures.withColumn("origin", F.explode(F.array(*(F.lit(n * HORIZON) for n in range(3)))))
             .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(HORIZON)))))
    made = cases.select("account_id", "measure", "origin", "ahead",
                        F.when(F.col("origin") > 0, F.get("amounts", F.col("origin") - F.col("ahead"))).alias("actual"),
                        F.slice("amounts", F.col("origin") + 1, HISTORY).alias("past"))
    forecasts = _forecasts(F.col("past"), F.col("ahead"))
    names = [f"f{i}" for i in range(len(forecasts))]
    made = made.select("account_id", "measure", "origin", "ahead", "actual", *(f.alias(n) for f, n in zip(forecasts, names)))

    def errors(origin: int) -> Column:
        return F.array(*(F.sum(F.when(F.col("origin") == origin, F.abs(F.col(n) - F.col("actual")))) for n in names))

    tried = made.groupBy("account_id", "measure").agg(
        errors(2 * HORIZON).alias("earlier"), errors(HORIZON).alias("last"),
        F.collect_list(F.when(F.col("origin") == 0, F.struct("ahead", F.array(*names).alias("expected")))).alias("next"))
    best = F.array_position("earlier", F.array_min("earlier")).cast("int") - 1
    chosen = tried.withColumn("best", best).withColumn("best", F.when(F.col("last")[F.col("best")] <= F.col("last")[0], F.col("best")).otherwise(0))
    rows = chosen.select("account_id", "measure", "best", "last", F.explode("next").alias("day"))

    def of(measure: str, value: Column) -> Column:
        return F.max(F.when(F.col("measure") == measure, value))

    expected = F.col("day.expected")[F.col("best")]
    return rows.groupBy("account_id", F.date_add(F.lit(as_of), F.col("day.ahead")).alias("date")).agg(
        of("spend", expected).alias("expected_spend"), of("purchase_value", expected).alias("expected_purchase_value"),
        of("purchase_value", F.col("last")[0]).alias("plain_error"), of("purchase_value", F.col("last")[F.col("best")]).alias("own_error"))
