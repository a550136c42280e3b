"""Delivery and data-quality checks over landed reports.

These explain what the loader sees: re-sent pages, ad-days repeated inside
one fetch, late rows, rows outside their fetch's window, stopped fetches and
their reruns, and values the stored columns cannot hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens import schemas as S
from adlens.functions.numbers import DATE_TEXT, DECIMAL_TEXT, INTEGER_TEXT, utc_date

AD_REPORT_COLUMNS = [f.name for f in S.AD_REPORTS.fields]
AD_FIELD_COLUMNS = [f.name for f in S.AD_REPORT_FIELDS]


def _digest(cols: list[str]) -> list[Column]:
    """Two numbers that stand for a row's exact text (lists element by element, nulls distinct from empty, times to the microsecond).

    They are half of the text's SHA-256. As numbers, unlike text, they are compared while rows are
    hashed together, so that no task has to sort whole report rows.
    """
    image = F.to_json(F.struct(*[F.unix_micros(c).alias(c) if c == "fetched_at" else F.col(c) for c in cols]),
                      {"ignoreNullFields": "false"})
    return [F.conv(F.substring(F.sha2(image, 256), start, 16), 16, -10).cast("bigint") for start in (1, 17)]


def _with_digest(rows: DataFrame, keep: list[str], cols: list[str]) -> DataFrame:
    first, second = _digest(cols)
    return rows.select(*keep, first.alias("_d1"), second.alias("_d2"))


def _alike() -> Column:
    """Whether all rows of a group have one digest."""
    return (F.min("_d1") == F.max("_d1")) & (F.min("_d2") == F.max("_d2"))


def duplicate_deliveries(ad_reports: DataFrame) -> DataFrame:
    """(fetch_id, page, pos) delivered more than once, and whether all copies are identical."""
    place = ["fetch_id", "page", "pos"]
    rows = _with_digest(ad_reports, place, [c for c in AD_REPORT_COLUMNS if c not in place])
    return (rows.groupBy(*place).agg(F.count(F.lit(1)).alias("copies"), _alike().alias("identical"))
            .filter(F.col("copies") > 1))


def conflicting_rows_in_fetch(rows: DataFrame) -> DataFrame:
    """Ad-days one fetch delivered more than once; the last by (page, pos) is kept by the load.

    Re-sent copies may be among ``rows``: they count once.
    """
    key = ["fetch_id", *S.AD_KEY]
    placed = _with_digest(rows, [*key, "page", "pos"], AD_FIELD_COLUMNS)
    once = placed.groupBy(*key, "page", "pos").agg(F.min("_d1").alias("_d1"), F.min("_d2").alias("_d2"))
    # Page and position as one number, since a pair of them could only be compared by sorting.
    place = F.shiftleft(F.col("page").cast("bigint"), 32) + F.col("pos")
    last = once.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"), F.max(place).alias("_last"), (~_alike()).alias("differs"))
    return last.filter(F.col("rows") >= 2).select(
        *key, "rows", F.shiftright("_last", 32).cast("int").alias("winner_page"),
        F.col("_last").bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("winner_pos"), "differs")


def late_arrivals(rows_with_days_back: DataFrame, max_days: int = 7) -> DataFrame:
    """Accepted ad rows delivered more than ``max_days`` after their day ended."""
    late = F.datediff(utc_date("fetched_at"), F.col("date_stop"))
    return (rows_with_days_back.withColumn("days_late", late.cast("int"))
            .filter(F.col("days_late") > max_days)
            .select("fetch_id", "page", "pos", "ad_id", "date_start", "days_late", "days_back"))


def _window_check(rows: DataFrame, fetch_runs: DataFrame, level: str, source: str) -> DataFrame:
    f = fetch_runs.select("fetch_id", F.col("level").alias("_level"), "since", "until", F.lit(True).alias("_known"))
    j = rows.select("fetch_id", "page", "pos", "date_start", "date_stop").dropDuplicates(["fetch_id", "page", "pos"]) \
        .join(f, "fetch_id", "left")
    reason = (F.when(F.col("_known").isNull(), "unknown_fetch")
              .when(F.col("_level") != level, "wrong_level")
              .when((F.to_date("date_start", "yyyy-MM-dd") < F.col("since"))
                    | (F.to_date("date_stop", "yyyy-MM-dd") > F.col("until")), "outside_window"))
    return (j.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select(F.lit(source).alias("source"), "fetch_id", "page", "pos", "reason"))


def window_violations(ad_reports: DataFrame, account_reports: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Landed rows outside the window their fetch asked for, with the first failing reason."""
    return (_window_check(ad_reports, fetch_runs, "ad", "ad_reports")
            .unionByName(_window_check(account_reports, fetch_runs, "account", "account_reports")))


def _landed_per_fetch(rows: DataFrame, key: list[str]) -> DataFrame:
    """Rows, pages, distinct keys and date range of each fetch; re-sent copies count once.

    Places and keys are made distinct by themselves, so nothing but short rows is hashed together.
    """
    pages = rows.select("fetch_id", "page", "pos").distinct().groupBy("fetch_id", "page").agg(F.count(F.lit(1)).alias("rows"))
    placed = pages.groupBy("fetch_id").agg(F.sum("rows").alias("rows"), F.count("page").alias("pages"))
    day = F.to_date("date_start", "yyyy-MM-dd")
    keyed = rows.select("fetch_id", *key).distinct().groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("keys"), F.min(day).alias("min_date"), F.max(day).alias("max_date"))
    return placed.join(keyed, "fetch_id")


def fetch_run_summary(fetch_runs: DataFrame, ad_reports: DataFrame, account_reports: DataFrame) -> DataFrame:
    """Per fetch: rows, pages, distinct report keys, date range and duration."""
    ad = _landed_per_fetch(ad_reports, S.AD_KEY).withColumn("_level", F.lit("ad"))
    acc = _landed_per_fetch(account_reports, S.ACCOUNT_KEY).withColumn("_level", F.lit("account"))
    landed = ad.unionByName(acc)
    j = fetch_runs.join(landed, (fetch_runs.fetch_id == landed.fetch_id) & (fetch_runs.level == landed._level), "left")
    secs = F.floor((F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000)).cast("bigint")
    return j.select(
        fetch_runs.fetch_id, "level", "status",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "pages", "keys")],
        "min_date", "max_date", secs.alias("seconds"))


def recover_failed_fetches(fetch_runs: DataFrame, ad_reports: DataFrame, account_reports: DataFrame) -> DataFrame:
    """Each failed fetch, its first succeeded rerun, and whether the rerun covered what it landed."""
    failed = fetch_runs.filter(F.col("status") == "failed").select("fetch_id", "level", "account_id")
    retries = (fetch_runs.filter((F.col("status") == "succeeded") & F.col("retry_of").isNotNull())
               .groupBy(F.col("retry_of").alias("fetch_id")).agg(F.min("fetch_id").alias("retry_fetch_id")))
    pairs = failed.join(retries, "fetch_id", "left")

    def per_level(reports: DataFrame, key: list[str], level: str) -> DataFrame:
        mine = pairs.filter(F.col("level") == level)
        # Only failed fetches and their reruns matter: the rest of the reports is dropped in the scan's stage.
        asked = mine.select(F.explode(F.array("fetch_id", "retry_fetch_id")).alias("fetch_id"))
        reports = reports.select("fetch_id", "page", "pos", *key).join(asked, "fetch_id", "left_semi")
        counts = reports.select("fetch_id", "page", "pos").distinct().groupBy("fetch_id") \
            .agg(F.count(F.lit(1)).alias("n"))
        # Struct keys compare null fields as equal, so a null id is a value of its own.
        keys = reports.select("fetch_id", F.struct(*key).alias("_key")).distinct()
        lost = (mine.join(keys, "fetch_id").select("fetch_id", "retry_fetch_id", "_key")
                .join(keys.select(F.col("fetch_id").alias("retry_fetch_id"), "_key"),
                      ["retry_fetch_id", "_key"], "left_anti")
                .groupBy("fetch_id").agg(F.count(F.lit(1)).alias("uncovered_keys")))
        return (mine.join(counts.withColumnRenamed("n", "landed_rows"), "fetch_id", "left")
                .join(counts.select(F.col("fetch_id").alias("retry_fetch_id"), F.col("n").alias("retry_rows")),
                      "retry_fetch_id", "left")
                .join(lost, "fetch_id", "left"))

    out = per_level(ad_reports, S.AD_KEY, "ad").unionByName(
        per_level(account_reports, S.ACCOUNT_KEY, "account"))
    return out.select(
        "fetch_id", "level", "account_id", "retry_fetch_id",
        F.coalesce("landed_rows", F.lit(0)).cast("bigint").alias("landed_rows"),
        F.coalesce("retry_rows", F.lit(0)).cast("bigint").alias("retry_rows"),
        F.coalesce("uncovered_keys", F.lit(0)).cast("bigint").alias("uncovered_keys"),
        (F.col("retry_fetch_id").isNotNull() & (F.coalesce("uncovered_keys", F.lit(0)) == 0)).alias("recovered"))


#: Stored column limits checked by the overflow rule: (column, decimal type or 'int').
STORED_LIMITS = [("spend", "decimal(12,2)"), ("purchase_value", "decimal(12,2)"), ("cpa", "decimal(12,2)"),
                 ("cost_per_hook", "decimal(12,2)"), ("cvr", "decimal(8,4)"), ("roas", "decimal(8,4)"),
                 ("hook_rate", "decimal(8,4)"), ("hold_rate", "decimal(8,4)"), ("outbound_ctr", "decimal(8,4)")]
RULES = ["null_key", "bad_date", "bad_integer", "bad_decimal", "overflow"]


def conform_rules(df: DataFrame, identity: list[str] | None = None) -> DataFrame:
    """Count accepted rows breaking each storage rule; all five rules always listed.

    ``df`` holds, per accepted row, ``ad_id``, the landed text of the dates
    and counters as ``t_date_start``, ``t_date_stop``, ``t_impressions``,
    ``t_clicks``, ``t_spend``, and the tolerant (null-on-failure), unrounded
    daily metrics as ``m_<column>``. With ``identity``, rows sharing those
    columns are verbatim copies and count once: the copies are dropped after
    the per-row checks, so the shuffle carries the identity and five flags
    rather than the whole landed row.
    """
    def bad_text(c: str, pattern: str) -> Column:
        v = F.col(c)
        return v.isNotNull() & (v != "") & ~v.rlike(pattern)

    def bad_date(c: str) -> Column:
        v = F.col(c)
        return v.isNotNull() & (~v.rlike(DATE_TEXT) | F.try_to_date(v, "yyyy-MM-dd").isNull())

    overflow = F.col("m_purchases").isNull()
    for c, t in STORED_LIMITS:
        overflow = overflow | (F.col(f"m_{c}").isNotNull() & F.col(f"m_{c}").try_cast(t).isNull())
    flags = df.select(
        (F.col("ad_id").isNull() | F.col("t_date_start").isNull() | F.col("t_date_stop").isNull()).alias("null_key"),
        (bad_date("t_date_start") | bad_date("t_date_stop")).alias("bad_date"),
        (bad_text("t_impressions", INTEGER_TEXT) | bad_text("t_clicks", INTEGER_TEXT)).alias("bad_integer"),
        bad_text("t_spend", DECIMAL_TEXT).alias("bad_decimal"),
        overflow.alias("overflow"), *(identity or []))
    if identity:
        flags = flags.dropDuplicates(identity)
    counts = flags.agg(*[F.sum(F.col(r).cast("bigint")).alias(r) for r in RULES])
    stack = ", ".join(f"'{r}', coalesce({r}, 0L)" for r in RULES)
    return counts.selectExpr(f"stack({len(RULES)}, {stack}) as (rule, violating_rows)")
