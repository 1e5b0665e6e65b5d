-- Session id repair with a 1,800-second tolerance and the device-plus-session key.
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
  WHERE platform = 'WEB' AND user_pseudo_id IS NOT NULL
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
)
SELECT event_timestamp, user_pseudo_id, event_name, num AS session_number, session_id FROM keyed
