-- Device or user attribution chosen by recency.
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
  WHERE user_pseudo_id IS NOT NULL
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
    (max(CASE WHEN channel IS NOT NULL THEN struct_pack(t := event_timestamp, c := channel) END)).c AS last_touch,
    (min(CASE WHEN user_id IS NOT NULL THEN struct_pack(t := event_timestamp, u := user_id) END)).u AS user_id
  FROM keyed
  GROUP BY user_pseudo_id, num
),
session_rows AS (
  SELECT s.*, v.vendor, v.platform
  FROM sessions s
  JOIN (SELECT DISTINCT user_pseudo_id, num, vendor, platform FROM keyed) v USING (user_pseudo_id, num)
),
credited AS (
  SELECT
    *,
    CASE WHEN first_touch IS NOT NULL THEN first_touch ELSE (max(CASE WHEN last_touch IS NOT NULL THEN struct_pack(s := start_s, c := last_touch) END) OVER (
          PARTITION BY user_pseudo_id ORDER BY start_s
          RANGE BETWEEN 2592000 PRECEDING AND 1 PRECEDING)).c END AS d_raw,
    CASE WHEN first_touch IS NOT NULL THEN start_s ELSE (max(CASE WHEN last_touch IS NOT NULL THEN struct_pack(s := start_s, c := last_touch) END) OVER (
          PARTITION BY user_pseudo_id ORDER BY start_s
          RANGE BETWEEN 2592000 PRECEDING AND 1 PRECEDING)).s END AS ds,
    CASE WHEN first_touch IS NOT NULL THEN first_touch WHEN user_id IS NULL THEN NULL ELSE (max(CASE WHEN last_touch IS NOT NULL THEN struct_pack(s := start_s, c := last_touch) END) OVER (
          PARTITION BY user_id ORDER BY start_s
          RANGE BETWEEN 2592000 PRECEDING AND 1 PRECEDING)).c END AS u_raw,
    CASE WHEN first_touch IS NOT NULL THEN start_s WHEN user_id IS NULL THEN NULL ELSE (max(CASE WHEN last_touch IS NOT NULL THEN struct_pack(s := start_s, c := last_touch) END) OVER (
          PARTITION BY user_id ORDER BY start_s
          RANGE BETWEEN 2592000 PRECEDING AND 1 PRECEDING)).s END AS us_
  FROM session_rows
),
defaulted AS (
  SELECT
    *,
    coalesce(string_split((CAST(ds AS VARCHAR) || '-' || d_raw), '-')[2], '(direct) / (none)') AS session_attribution,
    coalesce(string_split((CAST(us_ AS VARCHAR) || '-' || u_raw), '-')[2], '(direct) / (none)') AS session_attribution_user_id
  FROM credited
),
blended AS (
  SELECT
    *,
    CASE WHEN ds > coalesce(us_, 0) AND session_attribution <> '(direct) / (none)'
      THEN session_attribution ELSE session_attribution_user_id END AS attr_w_user_id
  FROM defaulted
)
SELECT session_id, vendor AS ga_session_attr, platform, session_attribution, session_attribution_user_id, attr_w_user_id FROM blended
