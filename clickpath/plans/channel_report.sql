-- Daily totals per final channel over the joined session rows.
WITH base AS (
  SELECT
    event_date, user_pseudo_id, user_id, platform, ep_ga_session_id AS sid, event_name, event_timestamp,
    event_timestamp_seconds AS secs,
    CASE WHEN treated_manual_source = 'Data Not Available' THEN NULL ELSE treated_manual_source END AS ms,
    CASE WHEN treated_manual_medium = 'Data Not Available' THEN NULL ELSE treated_manual_medium END AS mm,
    session_traffic_source_source AS vs,
    session_traffic_source_medium AS vm,
    CASE
      WHEN ep_page_location IS NULL THEN NULL
      WHEN regexp_matches(ep_page_location, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') THEN ep_page_location
      ELSE coalesce(try(url_decode(ep_page_location)), ep_page_location)
    END AS url
  FROM events_treated
  WHERE event_date BETWEEN DATE '2025-11-01' AND DATE '2025-12-31' AND platform = 'WEB' AND user_pseudo_id IS NOT NULL
),
tagged AS (
  SELECT
    *,
    CASE WHEN ms IS NULL AND mm IS NOT NULL THEN '(not set)' ELSE ms END AS fs,
    CASE WHEN mm IS NULL AND ms IS NOT NULL THEN '(not set)' ELSE mm END AS fm,
    CASE WHEN strpos(url, 'utm_source=') > 0 THEN split_part(substr(url, strpos(url, 'utm_source=') + 11), '&', 1) END AS us,
    CASE WHEN strpos(url, 'utm_medium=') > 0 THEN split_part(substr(url, strpos(url, 'utm_medium=') + 11), '&', 1) END AS um
  FROM base
),
touched AS (
  SELECT
    *,
    coalesce(fs || ' / ' || fm, us || ' / ' || um) AS channel,
    vs || ' / ' || vm AS vendor,
    (min(CASE WHEN sid IS NOT NULL THEN struct_pack(t := event_timestamp, id := sid) END) OVER (
      PARTITION BY user_pseudo_id, event_date ORDER BY event_timestamp
      RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)).id AS next_id
  FROM tagged
),
keyed AS (
  SELECT
    *,
    coalesce(sid, CASE WHEN next_id - secs <= 1800 THEN next_id END, secs) AS num,
    user_pseudo_id || CAST(coalesce(sid, CASE WHEN next_id - secs <= 1800 THEN next_id END, secs) AS VARCHAR) AS session_id
  FROM touched
),
sessions AS (
  SELECT
    user_pseudo_id,
    num,
    any_value(session_id) AS session_id,
    (min(struct_pack(t := event_timestamp, d := event_date))).d AS event_date,
    min(secs) AS start_s,
    (min(struct_pack(t := event_timestamp, n := channel IS NULL, c := channel))).c AS first_touch,
    (max(CASE WHEN channel IS NOT NULL THEN struct_pack(t := event_timestamp, c := channel) END)).c AS last_touch
  FROM keyed
  GROUP BY user_pseudo_id, num
),
session_rows AS (
  SELECT s.*, v.vendor
  FROM sessions s
  JOIN (SELECT DISTINCT user_pseudo_id, num, vendor FROM keyed) v USING (user_pseudo_id, num)
),
credited AS (
  SELECT
    *,
    CASE WHEN first_touch IS NOT NULL THEN first_touch ELSE (max(CASE WHEN last_touch IS NOT NULL THEN struct_pack(s := start_s, c := last_touch) END) OVER (
          PARTITION BY user_pseudo_id ORDER BY start_s
          RANGE BETWEEN 2592000 PRECEDING AND 1 PRECEDING)).c END AS raw_attribution,
    CASE WHEN first_touch IS NOT NULL THEN start_s ELSE (max(CASE WHEN last_touch IS NOT NULL THEN struct_pack(s := start_s, c := last_touch) END) OVER (
          PARTITION BY user_pseudo_id ORDER BY start_s
          RANGE BETWEEN 2592000 PRECEDING AND 1 PRECEDING)).s END AS attribution_second
  FROM session_rows
),
defaulted AS (
  SELECT *, coalesce(raw_attribution, '(direct) / (none)') AS session_attribution FROM credited
),
metrics AS (
  SELECT
    user_pseudo_id || CAST(ep_ga_session_id AS VARCHAR) AS session_id,
    user_pseudo_id,
    CAST(count_if(event_name = 'purchase') AS BIGINT) AS purchases,
    sum(CASE WHEN event_name = 'purchase' THEN ep_shipping ELSE 0 END) AS shipping,
    sum(ec_purchase_revenue) AS total_revenue
  FROM events_treated
  WHERE event_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31' AND platform = 'WEB'
    AND user_pseudo_id IS NOT NULL
    AND ep_ga_session_id IS NOT NULL
  GROUP BY user_pseudo_id, ep_ga_session_id
),
dated AS (
  SELECT * FROM defaulted WHERE event_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
),
joined AS (
  SELECT
    d.event_date,
    m.session_id,
    m.user_pseudo_id,
    d.session_attribution,
    CASE
      WHEN d.vendor IN ('(not set) / (not set)', 'google / organic', '(direct) / (none)') THEN d.session_attribution
      WHEN d.vendor LIKE '%safeframe.googlesyndication%' THEN d.session_attribution
      WHEN d.session_attribution LIKE '%safeframe.googlesyndication%' THEN 'google / cpc'
      WHEN d.vendor IS NULL THEN d.session_attribution
      ELSE d.vendor
    END AS final_session_attribution,
    m.purchases,
    m.total_revenue,
    m.shipping
  FROM metrics m
  JOIN dated d USING (session_id)
)
SELECT
  event_date,
  final_session_attribution,
  sum(total_revenue) AS total_revenue,
  sum(shipping) AS shipping,
  count(DISTINCT session_id) AS sessions,
  CAST(sum(purchases) AS BIGINT) AS purchases,
  count(DISTINCT user_pseudo_id) AS users
FROM joined
GROUP BY event_date, final_session_attribution
