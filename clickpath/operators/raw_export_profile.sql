-- Per-shard health of the raw export.
SELECT table_suffix, count(*) AS events, count(DISTINCT user_pseudo_id) AS devices,
  count(*) FILTER (WHERE user_pseudo_id IS NULL) AS no_device,
  count(*) FILTER (WHERE NOT coalesce(len(list_filter(event_params, lambda p: p.key = 'ga_session_id' AND p.value.int_value IS NOT NULL)) > 0, false)) AS no_session_id,
  count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
  count(*) FILTER (WHERE event_params IS NULL OR len(event_params) = 0) AS empty_params
FROM (SELECT * FROM ga_events UNION ALL SELECT * FROM ga_events_intraday) AS shards
GROUP BY table_suffix
