"""DuckDB reference SQL for reports whose result SQL can state exactly.

Each statement reads the landed tables as views named after them
(``fetch_runs``, ``ad_reports``, ``account_reports``, ``creator_roster``)
and is written independently of the Spark code, as a cross-check: row
winners by window ranking instead of aggregates, decimal rounding on
scaled integers instead of decimal division, and so on.
"""

from __future__ import annotations


def _r(q: str, places: int) -> str:
    """Round double ``q`` to ``places`` decimals by its exact binary value, ties to even."""
    k = f"{10 ** places}.0"
    p = f"(({q}) * {k})"
    hi = f"((134217729.0 * ({q})) - ((134217729.0 * ({q})) - ({q})))"
    err = f"(({hi} * {k} - {p}) + (({q}) - {hi}) * {k})"
    return (f"(CASE WHEN {p} - floor({p}) = 0.5 AND {err} > 0 THEN floor({p}) + 1 "
            f"WHEN {p} - floor({p}) = 0.5 AND {err} < 0 THEN floor({p}) "
            f"ELSE round_even({p}, 0) END / {k})")


def _store(x: str, t: str) -> str:
    """Double to a stored decimal through its shortest text, half away from zero."""
    return f"CAST(CAST({x} AS VARCHAR) AS {t})"


def _first(lst: str, t: str) -> str:
    return f"COALESCE(CAST(list_filter({lst}, lambda x: x.action_type = '{t}')[1].value AS DOUBLE), 0)"


def _half_up(n: str, d: str, t: str, scale: int) -> str:
    """Exact n / d rounded half away from zero to ``scale`` places (n, d integers); null when d = 0."""
    s = 10 ** scale
    return (f"CASE WHEN ({d}) = 0 THEN NULL ELSE CAST(sign({n}) * sign({d}) * "
            f"((2 * abs(CAST({n} AS HUGEINT)) * {s} + abs(CAST({d} AS HUGEINT))) // (2 * abs(CAST({d} AS HUGEINT))))"
            f" AS DECIMAL(38,0)) / {s} END")


def _uuid(expr: str) -> str:
    h = f"md5({expr})"
    return (f"concat_ws('-', substr({h}, 1, 8), substr({h}, 9, 4), substr({h}, 13, 4), "
            f"substr({h}, 17, 4), substr({h}, 21, 12))")


def _key_text(*cols: str) -> str:
    parts = []
    for c in cols:
        s = f"CAST({c} AS VARCHAR)"
        parts.append(f"CAST(COALESCE(length({s}), -1) AS VARCHAR) || ':' || COALESCE({s}, '') || '|'")
    return " || ".join(parts)


#: Accepted rows (committed fetches, re-sent copies once) and their stored daily values.
BASE = f"""
ok AS (SELECT * FROM fetch_runs WHERE status = 'succeeded'),
ad_acc AS (
  SELECT * EXCLUDE (_c) FROM (
    SELECT r.*, row_number() OVER (PARTITION BY r.fetch_id, r.page, r.pos) AS _c
    FROM ad_reports r WHERE r.fetch_id IN (SELECT fetch_id FROM ok)) WHERE _c = 1),
ad_m0 AS (
  SELECT r.fetch_id, r.page, r.pos, r.fetched_at, r.ad_id, r.ad_name, r.adset_id, r.adset_name, r.campaign_id,
         r.campaign_name, r.account_id, CAST(r.date_start AS DATE) AS date_start,
         CAST(r.date_stop AS DATE) AS date_stop,
         CAST(COALESCE(NULLIF(r.impressions, ''), '0') AS BIGINT) AS impressions,
         CAST(COALESCE(NULLIF(r.clicks, ''), '0') AS BIGINT) AS clicks,
         CAST(COALESCE(NULLIF(r.spend, ''), '0') AS DOUBLE) AS spend_d,
         CAST(trunc({_first('r.actions', 'purchase')}) AS INTEGER) AS purchases,
         {_first('r.action_values', 'purchase')} AS pv_d,
         CAST(trunc({_first('r.actions', 'video_view')}) AS BIGINT) AS views,
         CAST(trunc({_first('r.video_thruplay_watched_actions', 'video_view')}) AS BIGINT) AS thru,
         CASE WHEN len(r.outbound_clicks_ctr) > 0
              THEN COALESCE(CAST(r.outbound_clicks_ctr[1].value AS DOUBLE), 0) END AS ctr_d,
         (SELECT list(creator ORDER BY p) FROM (
            SELECT creator, min(roster_pos) AS p FROM creator_roster
            WHERE contains(upper(r.adset_name), upper(token)) GROUP BY creator)) AS creators,
         CAST(left(NULLIF(r.created_time, ''), 10) AS DATE) AS ad_created_time
  FROM ad_acc r),
ad_m AS (
  SELECT fetch_id, page, pos, fetched_at, ad_id, ad_name, adset_id, adset_name, campaign_id, campaign_name,
         account_id, date_start, date_stop, strftime(date_start, '%Y-%m') AS month_year,
         impressions, {_store('spend_d', 'DECIMAL(12,2)')} AS spend, clicks, purchases,
         {_store('pv_d', 'DECIMAL(12,2)')} AS purchase_value,
         thru AS video_thruplay_watched_actions, views AS video_watched_actions, views AS video_view,
         {_store(f"CASE WHEN impressions > 0 THEN {_r('clicks / impressions', 6)} * 100 END", 'DECIMAL(8,4)')} AS cvr,
         {_store(f"CASE WHEN purchases > 0 THEN {_r('spend_d / purchases', 6)} END", 'DECIMAL(12,2)')} AS cpa,
         {_store(f"CASE WHEN spend_d > 0 THEN {_r('pv_d / spend_d', 6)} END", 'DECIMAL(8,4)')} AS roas,
         {_store(f"CASE WHEN impressions > 0 THEN {_r('views / impressions', 6)} * 100 END", 'DECIMAL(8,4)')}
           AS hook_rate,
         {_store(f"CASE WHEN impressions > 0 THEN {_r('thru / impressions', 6)} * 100 END", 'DECIMAL(8,4)')}
           AS hold_rate,
         {_store(f"CASE WHEN views > 0 THEN {_r('spend_d / views', 2)} END", 'DECIMAL(12,2)')} AS cost_per_hook,
         {_store('ctr_d', 'DECIMAL(8,4)')} AS outbound_ctr,
         creators[1] AS creator_1, creators[2] AS creator_2, ad_created_time
  FROM ad_m0),
ad_tbl AS (
  SELECT * EXCLUDE (_r) FROM (
    SELECT m.*, min(fetched_at) OVER (PARTITION BY ad_id, date_start, date_stop) AS created_at,
           row_number() OVER (PARTITION BY ad_id, date_start, date_stop
                              ORDER BY fetched_at DESC, fetch_id DESC, page DESC, pos DESC) AS _r
    FROM ad_m m) WHERE _r = 1),
acc_acc AS (
  SELECT * EXCLUDE (_c) FROM (
    SELECT r.*, o.account_id AS configured_account,
           row_number() OVER (PARTITION BY r.fetch_id, r.page, r.pos) AS _c
    FROM account_reports r JOIN ok o USING (fetch_id)) WHERE _c = 1),
acc_m AS (
  SELECT fetch_id, page, pos, fetched_at, COALESCE(account_id, configured_account) AS account_id,
         CAST(date_start AS DATE) AS date_start, CAST(date_stop AS DATE) AS date_stop,
         CAST(COALESCE(NULLIF(frequency, ''), '0') AS DOUBLE) AS frequency_d,
         CAST(COALESCE(NULLIF(impressions, ''), '0') AS BIGINT) AS impressions,
         CAST(COALESCE(NULLIF(reach, ''), '0') AS BIGINT) AS reach
  FROM acc_acc),
acc_tbl AS (
  SELECT * EXCLUDE (_r) FROM (
    SELECT m.*, {_store('frequency_d', 'DECIMAL(8,4)')} AS frequency,
           strftime(date_start, '%Y-%m') AS month_year,
           row_number() OVER (PARTITION BY account_id, date_start
                              ORDER BY fetched_at DESC, fetch_id DESC, page DESC, pos DESC) AS _r
    FROM acc_m m) WHERE _r = 1),
am AS (
  SELECT month_year, ad_id, sum(spend) AS spend, sum(purchase_value) AS purchase_value
  FROM ad_tbl GROUP BY month_year, ad_id),
champ AS (SELECT month_year, ad_id FROM am WHERE spend > 1000 AND purchase_value > 5.5 * spend)
"""

AD_COLUMNS = """ad_id, ad_name, adset_id, adset_name, campaign_id, campaign_name, account_id, date_start, date_stop,
  month_year, impressions, spend, clicks, purchases, purchase_value, video_thruplay_watched_actions,
  video_watched_actions, video_view, cvr, cpa, roas, hook_rate, hold_rate, cost_per_hook, outbound_ctr,
  creator_1, creator_2, ad_created_time"""

GROUP = "month_year, ad_id, ad_name, adset_id, adset_name, campaign_id, campaign_name, account_id"


def _with(body: str) -> str:
    return f"WITH {BASE.strip()}\n{body.strip()}"


def _monthly_by_ad() -> str:
    return f"""
SELECT {GROUP},
  CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(spend) AS DECIMAL(22,2)) AS spend,
  CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(purchases) AS BIGINT) AS purchases,
  CAST(sum(purchase_value) AS DECIMAL(22,2)) AS purchase_value,
  CAST(sum(video_thruplay_watched_actions) AS BIGINT) AS video_thruplay_watched_actions,
  CAST(sum(video_watched_actions) AS BIGINT) AS video_watched_actions,
  CAST(sum(clicks) AS DOUBLE) / NULLIF(sum(impressions), 0) * 100 AS cvr,
  CAST(sum(spend) AS DOUBLE) / NULLIF(sum(purchases), 0) AS cpa,
  CAST(sum(purchase_value) AS DOUBLE) / NULLIF(CAST(sum(spend) AS DOUBLE), 0) AS roas,
  CAST(sum(video_thruplay_watched_actions) AS DOUBLE) / NULLIF(sum(impressions), 0) * 100 AS hook_rate,
  CAST(sum(video_watched_actions) AS DOUBLE) / NULLIF(sum(impressions), 0) * 100 AS hold_rate,
  CAST(sum(spend) AS DOUBLE) / NULLIF(sum(video_thruplay_watched_actions), 0) AS cost_per_hook,
  CAST(sum(outbound_ctr * impressions) AS DOUBLE) / NULLIF(sum(impressions), 0) AS outbound_ctr
FROM ad_tbl GROUP BY {GROUP}"""


def _summary(clock: str) -> str:
    """Monthly summary rows with their refresh clock expression."""
    return f"""
m AS (
  SELECT month_year, sum(spend) AS spend, sum(impressions) AS impressions, sum(purchases) AS purchases,
         sum(purchase_value) AS pv, sum(clicks) AS clicks, sum(video_thruplay_watched_actions) AS thru,
         sum(video_watched_actions) AS views, sum(CAST(outbound_ctr * 10000 AS BIGINT) * impressions) AS ctr_w
  FROM ad_tbl GROUP BY month_year),
f AS (SELECT month_year, sum(CAST(frequency * 10000 AS BIGINT)) AS fq, count(*) AS n, sum(reach) AS reach
      FROM acc_tbl GROUP BY month_year),
c AS (SELECT month_year, count(*) AS champion_count FROM champ GROUP BY month_year)
SELECT {_uuid(_key_text('m.month_year'))} AS id, m.month_year,
  CAST(m.spend AS DECIMAL(12,2)) AS total_spend, CAST(m.impressions AS BIGINT) AS total_impressions,
  CAST(m.purchases AS INTEGER) AS total_purchases, CAST(m.pv AS DECIMAL(12,2)) AS total_purchase_value,
  CAST(m.clicks AS BIGINT) AS total_clicks, CAST(COALESCE(f.reach, 0) AS BIGINT) AS avg_reach,
  CAST({_half_up('m.pv * 100', 'm.spend * 100', 'x', 4)} AS DECIMAL(8,4)) AS avg_roas,
  CAST({_half_up('m.spend * 100', 'm.purchases * 100', 'x', 2)} AS DECIMAL(12,2)) AS avg_cpa,
  CAST({_half_up('m.clicks * 100', 'm.impressions', 'x', 4)} AS DECIMAL(8,4)) AS avg_cvr,
  CAST({_half_up('m.thru * 100', 'm.impressions', 'x', 4)} AS DECIMAL(8,4)) AS avg_hook_rate,
  CAST({_half_up('m.views * 100', 'm.impressions', 'x', 4)} AS DECIMAL(8,4)) AS avg_hold_rate,
  CAST({_half_up('m.spend * 100', 'm.thru * 100', 'x', 2)} AS DECIMAL(12,2)) AS avg_cost_per_hook,
  CAST({_half_up('m.ctr_w', 'm.impressions * 10000', 'x', 4)} AS DECIMAL(8,4)) AS avg_outbound_ctr,
  CAST(COALESCE({_half_up('f.fq', 'f.n * 10000', 'x', 4)}, 0) AS DECIMAL(8,4)) AS avg_frequency,
  CAST(COALESCE(c.champion_count, 0) AS INTEGER) AS champion_ads_count,
  {clock} AS updated_at
FROM m LEFT JOIN f USING (month_year) LEFT JOIN c USING (month_year)"""


_CLOCK = ("(SELECT max(t) FROM (SELECT max(fetched_at) AS t FROM ad_acc "
          "UNION ALL SELECT max(fetched_at) FROM acc_acc))")

DAILY_AD_METRICS_SQL = _with("""
SELECT fetch_id, page, pos, ad_id, date_start, impressions, spend, clicks, purchases, purchase_value,
  video_thruplay_watched_actions, video_watched_actions, video_view, cvr, cpa, roas, hook_rate, hold_rate,
  cost_per_hook, outbound_ctr, creator_1, creator_2, ad_created_time FROM ad_m""")

ACTION_MEASURES_SQL = _with("""
SELECT fetch_id, page, pos, purchases, purchase_value, video_view, video_watched_actions,
  video_thruplay_watched_actions FROM ad_m""")

OUTBOUND_CTR_DAILY_SQL = _with("SELECT fetch_id, page, pos, outbound_ctr FROM ad_m")

LOAD_AD_INSIGHTS_SQL = _with(f"""
SELECT {_uuid(_key_text('ad_id', 'date_start', 'date_stop'))} AS id, {AD_COLUMNS},
  created_at, fetched_at AS updated_at FROM ad_tbl""")

LOAD_ACCOUNT_FREQUENCY_SQL = _with(f"""
SELECT {_uuid(_key_text('account_id', 'date_start'))} AS id, account_id, date_start, date_stop, month_year,
  frequency, impressions, reach, fetched_at AS updated_at FROM acc_tbl""")

NORMALIZE_ACCOUNT_ROWS_SQL = _with("""
SELECT fetch_id, page, pos, account_id, date_start, date_stop, frequency_d AS frequency, impressions, reach
FROM acc_m""")

SCAN_AD_REPORTS_SQL = _with("""
SELECT a.fetch_id, a.page, a.pos, a.fetched_at, a.ad_id, a.account_id, CAST(a.date_start AS DATE) AS date_start,
  CAST(a.date_stop AS DATE) AS date_stop, o.level FROM ad_acc a JOIN ok o USING (fetch_id)""")

SCAN_ACCOUNT_REPORTS_SQL = _with("""
SELECT fetch_id, page, pos, fetched_at, account_id, configured_account, CAST(date_start AS DATE) AS date_start,
  CAST(date_stop AS DATE) AS date_stop FROM acc_acc""")

AUDIT_COLUMNS_SQL = _with("""
SELECT ad_id, date_start, date_stop, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
  count(*) AS writes FROM ad_m GROUP BY ad_id, date_start, date_stop""")

CREATOR_TAGS_SQL = """
SELECT n.adset_name, c[1] AS creator_1, c[2] AS creator_2 FROM (
  SELECT adset_name, (SELECT list(creator ORDER BY p) FROM (
      SELECT creator, min(roster_pos) AS p FROM creator_roster
      WHERE contains(upper(d.adset_name), upper(token)) GROUP BY creator)) AS c
  FROM (SELECT DISTINCT adset_name FROM ad_reports) d) n"""

AD_CREATED_DATE_SQL = """
SELECT created_time, CAST(left(NULLIF(created_time, ''), 10) AS DATE) AS ad_created_time
FROM (SELECT DISTINCT created_time FROM ad_reports WHERE created_time IS NOT NULL)"""

MONTHLY_BY_AD_SQL = _with(_monthly_by_ad())

CHAMPION_ADS_SQL = _with(f"""
SELECT *, CAST(row_number() OVER (ORDER BY month_year DESC, roas DESC, ad_id ASC NULLS FIRST,
  ad_name ASC NULLS FIRST, adset_id ASC NULLS FIRST, adset_name ASC NULLS FIRST, campaign_id ASC NULLS FIRST,
  campaign_name ASC NULLS FIRST, account_id ASC NULLS FIRST) AS INTEGER) AS position
FROM ({_monthly_by_ad()}) g WHERE spend > 1000 AND purchase_value > 5.5 * spend""")

AD_MONTH_ROAS_SQL = _with("""
SELECT month_year, ad_id, CAST(spend AS DECIMAL(22,2)) AS spend, CAST(purchase_value AS DECIMAL(22,2))
  AS purchase_value, CAST(purchase_value AS DOUBLE) / NULLIF(CAST(spend AS DOUBLE), 0) AS roas FROM am""")

CHAMPIONS_PER_MONTH_SQL = _with("""
SELECT month_year, count(*) AS champion_count FROM champ GROUP BY month_year""")

FREQUENCY_PER_MONTH_SQL = _with("""
SELECT month_year, avg(CAST(frequency AS DOUBLE)) AS avg_frequency, CAST(sum(reach) AS BIGINT) AS avg_reach
FROM acc_tbl GROUP BY month_year""")

ADS_PER_MONTH_SQL = _with("""
SELECT month_year, CAST(sum(spend) AS DECIMAL(22,2)) AS total_spend,
  CAST(sum(impressions) AS BIGINT) AS total_impressions, CAST(sum(purchases) AS BIGINT) AS total_purchases,
  CAST(sum(purchase_value) AS DECIMAL(22,2)) AS total_purchase_value, CAST(sum(clicks) AS BIGINT) AS total_clicks,
  CAST(sum(video_thruplay_watched_actions) AS BIGINT) AS total_thruplays,
  CAST(sum(video_watched_actions) AS BIGINT) AS total_views_3s,
  CAST(sum(purchase_value) AS DOUBLE) / NULLIF(CAST(sum(spend) AS DOUBLE), 0) AS avg_roas,
  CAST(sum(spend) AS DOUBLE) / NULLIF(sum(purchases), 0) AS avg_cpa,
  CAST(sum(clicks) AS DOUBLE) / NULLIF(sum(impressions), 0) * 100 AS avg_cvr,
  CAST(sum(video_thruplay_watched_actions) AS DOUBLE) / NULLIF(sum(impressions), 0) * 100 AS avg_hook_rate,
  CAST(sum(video_watched_actions) AS DOUBLE) / NULLIF(sum(impressions), 0) * 100 AS avg_hold_rate,
  CAST(sum(spend) AS DOUBLE) / NULLIF(sum(video_thruplay_watched_actions), 0) AS avg_cost_per_hook,
  CAST(sum(outbound_ctr * impressions) AS DOUBLE) / NULLIF(sum(impressions), 0) AS avg_outbound_ctr
FROM ad_tbl GROUP BY month_year""")

REFRESH_MONTHLY_SUMMARY_SQL = f"WITH {BASE.strip()},\n{_summary(_CLOCK).strip()}"

MONTHLY_SUMMARY_DAILY_FORMULAS_SQL = _with(f"""
SELECT month_year,
  CAST({_half_up('sum(video_watched_actions) * 100', 'sum(impressions)', 'x', 4)} AS DECIMAL(8,4)) AS avg_hook_rate,
  CAST({_half_up('sum(video_thruplay_watched_actions) * 100', 'sum(impressions)', 'x', 4)} AS DECIMAL(8,4))
    AS avg_hold_rate,
  CAST({_half_up('sum(spend) * 100', 'sum(video_watched_actions) * 100', 'x', 2)} AS DECIMAL(12,2))
    AS avg_cost_per_hook
FROM ad_tbl GROUP BY month_year""")

DUPLICATE_DELIVERIES_SQL = """
SELECT fetch_id, page, pos, count(*) AS copies, count(DISTINCT to_json(r) ) = 1 AS identical
FROM (SELECT fetch_id, page, pos, struct_pack(fetched_at, ad_id, ad_name, adset_id, adset_name, campaign_id,
        campaign_name, account_id, date_start, date_stop, impressions, spend, clicks, actions, action_values,
        video_thruplay_watched_actions, video_30_sec_watched_actions, outbound_clicks_ctr, created_time) AS r
      FROM ad_reports)
GROUP BY fetch_id, page, pos HAVING count(*) > 1"""

CONFLICTING_ROWS_IN_FETCH_SQL = _with("""
SELECT fetch_id, ad_id, CAST(date_start AS DATE) AS date_start, CAST(date_stop AS DATE) AS date_stop,
  count(*) AS rows, CAST(arg_max(page, page * 1000000 + pos) AS INTEGER) AS winner_page,
  CAST(arg_max(pos, page * 1000000 + pos) AS INTEGER) AS winner_pos,
  count(DISTINCT to_json(struct_pack(ad_name, adset_id, adset_name, campaign_id, campaign_name, account_id,
     impressions, spend, clicks, actions, action_values, video_thruplay_watched_actions,
     video_30_sec_watched_actions, outbound_clicks_ctr, created_time))) > 1 AS differs
FROM ad_acc GROUP BY fetch_id, ad_id, date_start, date_stop HAVING count(*) >= 2""")

LATE_ARRIVALS_SQL = _with("""
SELECT a.fetch_id, a.page, a.pos, a.ad_id, CAST(a.date_start AS DATE) AS date_start,
  CAST(CAST(timezone('UTC', a.fetched_at) AS DATE) - CAST(a.date_stop AS DATE) AS INTEGER) AS days_late,
  o.days_back
FROM ad_acc a JOIN ok o USING (fetch_id)
WHERE CAST(timezone('UTC', a.fetched_at) AS DATE) - CAST(a.date_stop AS DATE) > 7""")

MEASURE_ANOMALIES_SQL = _with("""
SELECT * FROM (SELECT ad_id, date_start, date_stop,
  CASE WHEN spend < 0 THEN 'negative_spend'
       WHEN purchases > 0 AND spend = 0 THEN 'purchases_without_spend'
       WHEN spend > 0 AND impressions = 0 THEN 'spend_without_impressions'
       WHEN clicks > impressions THEN 'clicks_above_impressions' END AS anomaly,
  spend, impressions, clicks, purchases FROM ad_tbl) WHERE anomaly IS NOT NULL""")

AD_LIFETIME_TOTALS_SQL = _with("""
SELECT t.ad_id, min(date_start) AS first_date, max(date_start) AS last_date,
  count(DISTINCT CASE WHEN impressions > 0 THEN date_start END) AS active_days,
  CAST(sum(spend) AS DECIMAL(22,2)) AS spend, CAST(sum(impressions) AS BIGINT) AS impressions,
  CAST(sum(purchases) AS BIGINT) AS purchases, CAST(sum(purchase_value) AS DECIMAL(22,2)) AS purchase_value,
  CAST(sum(purchase_value) AS DOUBLE) / NULLIF(CAST(sum(spend) AS DOUBLE), 0) AS roas,
  CAST(COALESCE(max(c.n), 0) AS BIGINT) AS champion_months
FROM ad_tbl t LEFT JOIN (SELECT ad_id, count(*) AS n FROM champ GROUP BY ad_id) c USING (ad_id)
GROUP BY t.ad_id""")

PERFORMANCE_BY_AD_AGE_SQL = _with("""
SELECT CAST(floor((date_start - ad_created_time) / 7) AS INTEGER) AS age_week, count(*) AS rows,
  CAST(sum(spend) AS DECIMAL(22,2)) AS spend, CAST(sum(impressions) AS BIGINT) AS impressions,
  CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(purchase_value) AS DECIMAL(22,2)) AS purchase_value,
  CAST(sum(purchase_value) AS DOUBLE) / NULLIF(CAST(sum(spend) AS DOUBLE), 0) AS roas,
  CAST(sum(clicks) AS DOUBLE) / NULLIF(sum(impressions), 0) * 100 AS ctr
FROM ad_tbl WHERE ad_created_time IS NOT NULL GROUP BY 1""")

FETCH_SCHEDULE_GAPS_SQL = """
WITH ad AS (SELECT * FROM fetch_runs WHERE level = 'ad'),
span AS (SELECT account_id, min(since) AS lo, max(until) AS hi FROM ad GROUP BY account_id),
days AS (SELECT account_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
cov AS (SELECT DISTINCT account_id, CAST(unnest(generate_series(since, until, INTERVAL 1 DAY)) AS DATE) AS date
        FROM ad WHERE status = 'succeeded')
SELECT account_id, date FROM days EXCEPT SELECT account_id, date FROM cov"""

ROLLING_7DAY_ROAS_SQL = _with("""
SELECT ad_id, date_start, CAST(spend_7d AS DECIMAL(22,2)) AS spend_7d, CAST(value_7d AS DECIMAL(22,2)) AS value_7d,
  CAST(value_7d AS DOUBLE) / NULLIF(CAST(spend_7d AS DOUBLE), 0) AS roas_7d FROM (
  SELECT a.ad_id, a.date_start, sum(b.s) AS spend_7d, sum(b.v) AS value_7d
  FROM (SELECT ad_id, date_start FROM ad_tbl GROUP BY ALL) a
  JOIN (SELECT ad_id, date_start, sum(spend) AS s, sum(purchase_value) AS v FROM ad_tbl GROUP BY ALL) b
    ON a.ad_id = b.ad_id AND b.date_start BETWEEN a.date_start - 6 AND a.date_start
  GROUP BY a.ad_id, a.date_start)""")

CHAMPION_SPEND_SHARE_SQL = _with("""
SELECT p.month_year, p.account_id, count(*) AS ads,
       count(*) FILTER (WHERE c.ad_id IS NOT NULL) AS champion_ads,
       sum(p.spend) AS spend,
       sum(CASE WHEN c.ad_id IS NOT NULL THEN p.spend ELSE 0 END) AS champion_spend,
       CAST(sum(CASE WHEN c.ad_id IS NOT NULL THEN p.spend ELSE 0 END) AS DOUBLE)
         / NULLIF(CAST(sum(p.spend) AS DOUBLE), 0) AS champion_spend_share
FROM (SELECT month_year, account_id, ad_id, sum(spend) AS spend FROM ad_tbl GROUP BY ALL) p
LEFT JOIN champ c ON c.month_year = p.month_year AND c.ad_id = p.ad_id
GROUP BY p.month_year, p.account_id""")

_MONEY = "CAST(sum(spend) AS DECIMAL(22,2)) AS spend"
_VALUE = "CAST(sum(purchase_value) AS DECIMAL(22,2)) AS purchase_value"
_ROAS = "CAST(sum(purchase_value) AS DOUBLE) / NULLIF(CAST(sum(spend) AS DOUBLE), 0) AS roas"
_CPA = "CAST(sum(spend) AS DOUBLE) / NULLIF(sum(purchases), 0) AS cpa"
_CHAMPION_ADS = "count(DISTINCT CASE WHEN is_champ THEN ad_id END) AS champion_ads"
_FLAGGED = "(SELECT t.*, c.ad_id IS NOT NULL AS is_champ FROM ad_tbl t LEFT JOIN champ c USING (month_year, ad_id))"


def _total(*names: str) -> str:
    return ", ".join(f"CAST(sum({n}) AS BIGINT) AS {n}" for n in names)


CREATOR_MONTHLY_PERFORMANCE_SQL = _with(f"""
SELECT month_year, creator, count(DISTINCT ad_id) AS ads, {_MONEY}, {_total('impressions', 'purchases')}, {_VALUE}, {_ROAS}, {_CHAMPION_ADS}
FROM (SELECT *, creator_1 AS creator FROM {_FLAGGED} UNION ALL SELECT *, creator_2 FROM {_FLAGGED})
WHERE creator IS NOT NULL GROUP BY month_year, creator""")

CAMPAIGN_MONTHLY_PERFORMANCE_SQL = _with(f"""
SELECT month_year, campaign_id, count(DISTINCT ad_id) AS ads, {_MONEY}, {_total('impressions', 'clicks', 'purchases')}, {_VALUE},
  {_ROAS}, {_CPA}, {_CHAMPION_ADS}
FROM {_FLAGGED} GROUP BY month_year, campaign_id""")

ACCOUNT_MONTHLY_PERFORMANCE_SQL = _with(f"""
SELECT a.month_year, a.account_id, spend, impressions, clicks, purchases, purchase_value, roas, cpa, cvr, avg_frequency, reach, champion_ads
FROM (SELECT month_year, account_id, {_MONEY}, {_total('impressions', 'clicks', 'purchases')}, {_VALUE}, {_ROAS}, {_CPA},
        CAST(sum(clicks) AS DOUBLE) / NULLIF(sum(impressions), 0) * 100 AS cvr, {_CHAMPION_ADS}
      FROM {_FLAGGED} GROUP BY month_year, account_id) a
LEFT JOIN (SELECT month_year, account_id, avg(CAST(frequency AS DOUBLE)) AS avg_frequency, {_total('reach')}
           FROM acc_tbl GROUP BY ALL) f ON a.month_year = f.month_year AND a.account_id = f.account_id""")

CHAMPION_GRAIN_MISMATCH_SQL = _with(f"""
, listed AS (SELECT month_year, ad_id, count(*) AS n FROM (
    SELECT month_year, ad_id FROM ad_tbl GROUP BY {GROUP}
    HAVING sum(spend) > 1000 AND sum(purchase_value) > 5.5 * sum(spend)) GROUP BY ALL)
SELECT month_year, ad_id, champ.ad_id IS NOT NULL AS counted, COALESCE(n, 0) AS listed_rows
FROM champ FULL JOIN listed USING (month_year, ad_id) WHERE champ.ad_id IS NULL OR n IS DISTINCT FROM 1""")

CHAMPION_STREAKS_SQL = _with("""
SELECT ad_id, min(month_year) AS first_month, max(month_year) AS last_month, CAST(count(*) AS INTEGER) AS months FROM (
  SELECT ad_id, month_year, CAST(month_year || '-01' AS DATE)
    - to_months(CAST(row_number() OVER (PARTITION BY ad_id ORDER BY month_year) AS INTEGER)) AS run FROM champ)
GROUP BY ad_id, run""")

MONTH_OVER_MONTH_SUMMARY_SQL = _with(f"""
, s AS (WITH {_summary('NULL')}),
b AS (SELECT *, strftime(CAST(month_year || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') AS prev_month FROM s)
SELECT b.month_year, b.prev_month, b.total_spend, b.total_spend - p.total_spend AS spend_change, b.avg_roas,
  b.avg_roas - p.avg_roas AS roas_change, b.champion_ads_count, b.champion_ads_count - p.champion_ads_count AS champion_change
FROM b LEFT JOIN s p ON p.month_year = b.prev_month""")

_IN_ORDER = "ORDER BY fetched_at, fetch_id, page, pos"
RESTATEMENT_DELTAS_SQL = _with("SELECT ad_id, date_start, date_stop, count(*) AS deliveries, " + ", ".join(
    f"{pick}({c} {_IN_ORDER}) AS {name}_{c}" for c in ("impressions", "spend", "purchases", "purchase_value")
    for pick, name in (("first", "first"), ("last", "final"))) + " FROM ad_m GROUP BY ad_id, date_start, date_stop HAVING count(*) > 1")

ATTRIBUTION_LAG_CURVE_SQL = _with("""
SELECT CAST(CAST(timezone('UTC', m.fetched_at) AS DATE) - m.date_start AS INTEGER) AS lag, count(*) AS rows,
  CAST(sum(m.purchases) AS BIGINT) AS observed_purchases, CAST(sum(t.purchases) AS BIGINT) AS final_purchases,
  CAST(sum(m.purchases) AS DOUBLE) / NULLIF(sum(t.purchases), 0) AS completeness
FROM ad_m m JOIN ad_tbl t USING (ad_id, date_start, date_stop) GROUP BY 1""")

AD_NAME_CHANGES_SQL = _with("""
SELECT month_year, ad_id, count(DISTINCT ad_name) + max(CAST(ad_name IS NULL AS BIGINT)) AS names,
  COALESCE(list_sort(list(DISTINCT ad_name) FILTER (WHERE ad_name IS NOT NULL)), []) AS name_list
FROM ad_tbl GROUP BY month_year, ad_id HAVING names > 1""")

AD_DIMENSION_SQL = _with("SELECT ad_id, " + ", ".join(
    f"last({c} {_IN_ORDER}) FILTER (WHERE {c} <> '') AS {c}"
    for c in ("ad_name", "adset_id", "adset_name", "campaign_id", "campaign_name", "account_id")) + """,
  min(date_start) AS first_date, max(date_start) AS last_date,
  count(DISTINCT CASE WHEN adset_id IS NOT NULL AND campaign_id IS NOT NULL AND account_id IS NOT NULL
                      THEN {'s': adset_id, 'c': campaign_id, 'a': account_id} END) AS hierarchies
FROM ad_m GROUP BY ad_id""")

UNMATCHED_ADSET_NAMES_SQL = _with("""
SELECT adset_name, count(*) AS rows, count(DISTINCT ad_id) AS ads FROM ad_tbl
WHERE adset_name <> '' AND creator_1 IS NULL GROUP BY adset_name""")

DAILY_ACCOUNT_KPIS_SQL = _with(f"""
SELECT a.*, f.frequency, f.reach FROM (
  SELECT account_id, date_start, {_MONEY}, {_total('impressions', 'clicks', 'purchases')}, {_VALUE}, {_ROAS}, {_CPA}
  FROM ad_tbl GROUP BY account_id, date_start) a LEFT JOIN acc_tbl f ON a.account_id = f.account_id AND a.date_start = f.date_start""")

ACCOUNT_IMPRESSION_RECONCILIATION_SQL = _with("""
SELECT account_id, date_start, a.n AS ad_impressions, f.impressions AS account_impressions, f.impressions - a.n AS diff
FROM (SELECT account_id, date_start, CAST(sum(impressions) AS BIGINT) AS n FROM ad_tbl WHERE account_id IS NOT NULL GROUP BY ALL) a
FULL JOIN acc_tbl f USING (account_id, date_start)""")

_LANDED = """
WITH landed AS (
  SELECT DISTINCT 'ad' AS level, fetch_id, page, pos, {'a': ad_id, 'b': date_start, 'c': date_stop} AS key, date_start, date_stop FROM ad_reports
  UNION ALL
  SELECT DISTINCT 'account', fetch_id, page, pos, {'a': account_id, 'b': date_start, 'c': NULL}, date_start, date_stop FROM account_reports)"""

FETCH_RUN_SUMMARY_SQL = _LANDED + """
SELECT f.fetch_id, f.level, any_value(f.status) AS status, count(l.page) AS rows, count(DISTINCT l.page) AS pages,
  count(DISTINCT CASE WHEN l.page IS NOT NULL THEN l.key END) AS keys, CAST(min(l.date_start) AS DATE) AS min_date,
  CAST(max(l.date_start) AS DATE) AS max_date, any_value(CAST(trunc(epoch(f.finished_at - f.started_at)) AS BIGINT)) AS seconds
FROM fetch_runs f LEFT JOIN landed l USING (fetch_id, level) GROUP BY f.fetch_id, f.level"""

WINDOW_VIOLATIONS_SQL = _LANDED + """
SELECT source, fetch_id, page, pos, reason FROM (
  SELECT l.level || '_reports' AS source, l.fetch_id, page, pos,
    CASE WHEN f.fetch_id IS NULL THEN 'unknown_fetch' WHEN f.level <> l.level THEN 'wrong_level'
         WHEN CAST(l.date_start AS DATE) < f.since OR CAST(l.date_stop AS DATE) > f.until THEN 'outside_window' END AS reason
  FROM landed l LEFT JOIN fetch_runs f USING (fetch_id)) WHERE reason IS NOT NULL"""

RECOVER_FAILED_FETCHES_SQL = _LANDED + """,
pair AS (SELECT f.fetch_id, f.level, f.account_id, (SELECT min(r.fetch_id) FROM fetch_runs r
           WHERE r.retry_of = f.fetch_id AND r.status = 'succeeded') AS retry_fetch_id FROM fetch_runs f WHERE f.status = 'failed'),
size AS (SELECT level, fetch_id, count(*) AS n FROM landed GROUP BY ALL),
lost AS (SELECT p.fetch_id, count(DISTINCT l.key) AS n FROM pair p JOIN landed l USING (fetch_id, level)
         LEFT JOIN (SELECT DISTINCT level, fetch_id, key FROM landed) r
           ON r.fetch_id = p.retry_fetch_id AND r.level = p.level AND r.key = l.key
         WHERE r.fetch_id IS NULL GROUP BY ALL)
SELECT p.fetch_id, p.level, p.account_id, p.retry_fetch_id, COALESCE(a.n, 0) AS landed_rows, COALESCE(b.n, 0) AS retry_rows,
  COALESCE(lost.n, 0) AS uncovered_keys, p.retry_fetch_id IS NOT NULL AND COALESCE(lost.n, 0) = 0 AS recovered
FROM pair p LEFT JOIN size a ON a.fetch_id = p.fetch_id AND a.level = p.level
LEFT JOIN size b ON b.fetch_id = p.retry_fetch_id AND b.level = p.level LEFT JOIN lost ON lost.fetch_id = p.fetch_id"""

LOOKBACK_WINDOW_SQL = _with("""
SELECT ad_id, date_start, date_stop, count(*) AS deliveries FROM ad_m
WHERE date_start BETWEEN (SELECT max(until) FROM ok) - 7 AND (SELECT max(until) FROM ok) GROUP BY ALL""")

CREATIVE_FATIGUE_SQL = _with(f"""
, day AS (SELECT ad_id, date_start, sum(impressions) AS n FROM ad_tbl GROUP BY ALL),
banded AS (SELECT d.ad_id, d.date_start, CAST(COALESCE(sum(e.n), 0) // 10000 AS BIGINT) AS band
           FROM day d LEFT JOIN day e ON e.ad_id = d.ad_id AND e.date_start < d.date_start GROUP BY ALL),
g AS (SELECT ad_id, band, min(date_start) AS first_date, max(date_start) AS last_date, {_MONEY}, {_total('impressions', 'clicks')}, {_VALUE},
        CAST(sum(clicks) AS DOUBLE) / NULLIF(sum(impressions), 0) * 100 AS ctr, {_ROAS}
      FROM ad_tbl JOIN banded USING (ad_id, date_start) GROUP BY ad_id, band)
SELECT g.*, g.ctr / NULLIF(f.ctr, 0) AS ctr_kept, g.roas / NULLIF(f.roas, 0) AS roas_kept FROM g JOIN g f ON f.ad_id = g.ad_id AND f.band = 0""")

RECENT_ROAS_NOWCAST_SQL = _with("""
, d AS (SELECT *, CAST(timezone('UTC', fetched_at) AS DATE) - date_start AS lag FROM ad_m
        WHERE CAST(timezone('UTC', fetched_at) AS DATE) <= DATE '2025-06-30'),
t AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY ad_id, date_start, date_stop
        ORDER BY fetched_at DESC, fetch_id DESC, page DESC, pos DESC) = 1),
share AS (SELECT d.lag, CAST(sum(d.spend) AS DOUBLE) / NULLIF(CAST(sum(t.spend) AS DOUBLE), 0) AS s,
            CAST(sum(d.purchase_value) AS DOUBLE) / NULLIF(CAST(sum(t.purchase_value) AS DOUBLE), 0) AS v
          FROM d JOIN t USING (ad_id, date_start, date_stop) WHERE d.date_start < DATE '2025-06-23' GROUP BY d.lag)
SELECT *, expected_purchase_value / NULLIF(expected_spend, 0) AS expected_roas FROM (
  SELECT account_id, date_start, CAST(sum(spend) AS DECIMAL(22,2)) AS spend, CAST(sum(purchase_value) AS DECIMAL(22,2)) AS purchase_value,
    sum(CAST(spend AS DOUBLE) / COALESCE(NULLIF(s, 0), 1)) AS expected_spend,
    sum(CAST(purchase_value AS DOUBLE) / COALESCE(NULLIF(v, 0), 1)) AS expected_purchase_value
  FROM t LEFT JOIN share USING (lag) WHERE date_start BETWEEN DATE '2025-06-23' AND DATE '2025-06-30' GROUP BY ALL)""")


#: Reference statement per report name.
AD_NAME_HISTORY_SQL = _with("""
, named AS (SELECT ad_id, date_start, sum(spend) AS spend, sum(purchase_value) AS value,
  NULLIF(first(ad_name ORDER BY date_stop DESC), '') AS name FROM ad_tbl GROUP BY ALL),
known AS (SELECT *, COALESCE(last_value(name IGNORE NULLS) OVER (PARTITION BY ad_id ORDER BY date_start),
  first_value(name IGNORE NULLS) OVER (PARTITION BY ad_id ORDER BY date_start ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS ad_name FROM named),
steps AS (SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY date_start)
  - row_number() OVER (PARTITION BY ad_id, ad_name ORDER BY date_start) AS island FROM known)
SELECT ad_id, ad_name, min(date_start) AS valid_from,
  CAST(lead(min(date_start)) OVER (PARTITION BY ad_id ORDER BY min(date_start)) - INTERVAL 1 DAY AS DATE) AS valid_to,
  CAST(sum(spend) AS DECIMAL(22,2)) AS spend, CAST(sum(value) AS DECIMAL(22,2)) AS purchase_value
FROM steps GROUP BY ad_id, ad_name, island""")

HIERARCHY_ROLLUP_SQL = _with(" UNION ALL ".join(f"""
SELECT month_year, '{level}' AS level, {", ".join(
    c if i < n else f"CAST(NULL AS VARCHAR) AS {c}" for i, c in enumerate(("account_id", "campaign_id", "adset_id", "ad_id")))},
  count(DISTINCT ad_tbl.ad_id) AS ads, CAST(sum(spend) AS DECIMAL(22,2)) AS spend, CAST(sum(impressions) AS BIGINT) AS impressions,
  CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(purchases) AS BIGINT) AS purchases, CAST(sum(purchase_value) AS DECIMAL(22,2)) AS purchase_value,
  CAST(sum(purchase_value) AS DOUBLE) / NULLIF(CAST(sum(spend) AS DOUBLE), 0) AS roas,
  CAST(sum(spend) AS DOUBLE) / NULLIF(CAST(sum(purchases) AS DOUBLE), 0) AS cpa
FROM ad_tbl GROUP BY {", ".join(("month_year", "ad_tbl.account_id", "ad_tbl.campaign_id", "ad_tbl.adset_id", "ad_tbl.ad_id")[:n + 1])}"""
    for n, level in enumerate(("all", "account", "campaign", "adset", "ad"))))

TIME_TO_CHAMPION_SQL = _with("""
, passed AS (SELECT DISTINCT a.ad_id, a.date_start FROM ad_tbl a JOIN ad_tbl b ON a.ad_id = b.ad_id AND a.month_year = b.month_year
  AND b.date_start <= a.date_start GROUP BY a.ad_id, a.date_start, a.date_stop HAVING sum(b.spend) > 1000 AND sum(b.purchase_value) > 5.5 * sum(b.spend)),
waits AS (SELECT t.ad_id, COALESCE((SELECT min(date_start) FROM passed p WHERE p.ad_id = t.ad_id), max(t.date_start)) - min(t.date_start) AS days,
  t.ad_id IN (SELECT ad_id FROM passed) AS made FROM ad_tbl t GROUP BY t.ad_id),
steps AS (SELECT d.days, (SELECT count(*) FROM waits w WHERE w.days >= d.days) AS at_risk,
  (SELECT count(*) FROM waits w WHERE w.days = d.days AND made) AS new_champions FROM (SELECT DISTINCT days FROM waits WHERE made) d)
SELECT CAST(days AS INTEGER) AS days, at_risk, new_champions,
  (SELECT product(1 - s.new_champions / s.at_risk) FROM steps s WHERE s.days <= steps.days) AS not_yet FROM steps""")

SHRUNK_CONVERSION_RATES_SQL = _with("""
, own AS (SELECT adset_id, ad_id, CAST(sum(clicks) AS DOUBLE) AS c, CAST(sum(purchases) AS DOUBLE) AS p
  FROM ad_tbl WHERE adset_id IS NOT NULL GROUP BY ALL HAVING sum(clicks) > 0),
sets AS (SELECT *, sum(p) OVER s / sum(c) OVER s AS m FROM own WINDOW s AS (PARTITION BY adset_id)),
parts AS (SELECT sum(c * (p / c - m) * (p / c - m)) AS apart, (count(*) - 1) * any_value(m) AS chance, sum(c) - sum(c * c) / sum(c) AS weight
  FROM sets GROUP BY adset_id),
vary AS (SELECT greatest(0, COALESCE((sum(apart) - sum(chance)) / NULLIF(sum(weight), 0), 0)) AS t FROM parts)
SELECT adset_id, ad_id, CAST(c AS BIGINT) AS clicks, CAST(p AS BIGINT) AS purchases, p / c AS rate, m AS adset_rate,
  COALESCE((p * t + m * m) / NULLIF(c * t + m, 0), m) AS shrunk_rate FROM sets, vary""")

QUERIES: dict[str, str] = {
    "champion_spend_share": CHAMPION_SPEND_SHARE_SQL,
    "daily_ad_metrics": DAILY_AD_METRICS_SQL,
    "action_measures": ACTION_MEASURES_SQL,
    "outbound_ctr_daily": OUTBOUND_CTR_DAILY_SQL,
    "load_ad_insights": LOAD_AD_INSIGHTS_SQL,
    "load_account_frequency": LOAD_ACCOUNT_FREQUENCY_SQL,
    "normalize_account_rows": NORMALIZE_ACCOUNT_ROWS_SQL,
    "scan_ad_reports": SCAN_AD_REPORTS_SQL,
    "scan_account_reports": SCAN_ACCOUNT_REPORTS_SQL,
    "audit_columns": AUDIT_COLUMNS_SQL,
    "creator_tags": CREATOR_TAGS_SQL,
    "ad_created_date": AD_CREATED_DATE_SQL,
    "monthly_by_ad": MONTHLY_BY_AD_SQL,
    "champion_ads": CHAMPION_ADS_SQL,
    "ad_month_roas": AD_MONTH_ROAS_SQL,
    "champions_per_month": CHAMPIONS_PER_MONTH_SQL,
    "frequency_per_month": FREQUENCY_PER_MONTH_SQL,
    "ads_per_month": ADS_PER_MONTH_SQL,
    "refresh_monthly_summary": REFRESH_MONTHLY_SUMMARY_SQL,
    "monthly_summary_daily_formulas": MONTHLY_SUMMARY_DAILY_FORMULAS_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "conflicting_rows_in_fetch": CONFLICTING_ROWS_IN_FETCH_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "measure_anomalies": MEASURE_ANOMALIES_SQL,
    "ad_lifetime_totals": AD_LIFETIME_TOTALS_SQL,
    "performance_by_ad_age": PERFORMANCE_BY_AD_AGE_SQL,
    "rolling_7day_roas": ROLLING_7DAY_ROAS_SQL,
    "creator_monthly_performance": CREATOR_MONTHLY_PERFORMANCE_SQL,
    "campaign_monthly_performance": CAMPAIGN_MONTHLY_PERFORMANCE_SQL,
    "account_monthly_performance": ACCOUNT_MONTHLY_PERFORMANCE_SQL,
    "champion_grain_mismatch": CHAMPION_GRAIN_MISMATCH_SQL,
    "champion_streaks": CHAMPION_STREAKS_SQL,
    "month_over_month_summary": MONTH_OVER_MONTH_SUMMARY_SQL,
    "restatement_deltas": RESTATEMENT_DELTAS_SQL,
    "attribution_lag_curve": ATTRIBUTION_LAG_CURVE_SQL,
    "ad_name_changes": AD_NAME_CHANGES_SQL,
    "ad_dimension": AD_DIMENSION_SQL,
    "unmatched_adset_names": UNMATCHED_ADSET_NAMES_SQL,
    "daily_account_kpis": DAILY_ACCOUNT_KPIS_SQL,
    "account_impression_reconciliation": ACCOUNT_IMPRESSION_RECONCILIATION_SQL,
    "fetch_run_summary": FETCH_RUN_SUMMARY_SQL,
    "window_violations": WINDOW_VIOLATIONS_SQL,
    "recover_failed_fetches": RECOVER_FAILED_FETCHES_SQL,
    "lookback_window": LOOKBACK_WINDOW_SQL,
    "creative_fatigue": CREATIVE_FATIGUE_SQL,
    "recent_roas_nowcast": RECENT_ROAS_NOWCAST_SQL,
    "ad_name_history": AD_NAME_HISTORY_SQL,
    "hierarchy_rollup": HIERARCHY_ROLLUP_SQL,
    "time_to_champion": TIME_TO_CHAMPION_SQL,
    "shrunk_conversion_rates": SHRUNK_CONVERSION_RATES_SQL,
}
