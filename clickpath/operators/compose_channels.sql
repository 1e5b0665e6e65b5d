-- Manual, vendor and UTM channel strings.
WITH t AS (
  SELECT event_timestamp, user_pseudo_id, event_name,
    treated_manual_source, treated_manual_medium,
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
),
f AS (
  SELECT *,
    CASE WHEN ms IS NULL AND mm IS NOT NULL THEN '(not set)' ELSE ms END AS fs,
    CASE WHEN mm IS NULL AND ms IS NOT NULL THEN '(not set)' ELSE mm END AS fm,
    CASE WHEN treated_manual_source IS NULL AND treated_manual_medium IS NOT NULL THEN '(not set)' ELSE treated_manual_source END AS ps,
    CASE WHEN treated_manual_medium IS NULL AND treated_manual_source IS NOT NULL THEN '(not set)' ELSE treated_manual_medium END AS pm,
    CASE WHEN strpos(url, 'utm_source=') > 0 THEN split_part(substr(url, strpos(url, 'utm_source=') + 11), '&', 1) END AS us,
    CASE WHEN strpos(url, 'utm_medium=') > 0 THEN split_part(substr(url, strpos(url, 'utm_medium=') + 11), '&', 1) END AS um
  FROM t
)
SELECT event_timestamp, user_pseudo_id, event_name, fs || ' / ' || fm AS manual_traffic_source, vs || ' / ' || vm AS ga_session_attr, us || ' / ' || um AS utm_traffic_source
FROM f
