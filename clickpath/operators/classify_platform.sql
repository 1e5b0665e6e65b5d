-- web or app per raw event.
SELECT event_timestamp, user_pseudo_id, event_name,
  platform,
  CASE WHEN lower(platform) = 'web' THEN 'web' ELSE 'app' END AS origem_dados
FROM ga_events
