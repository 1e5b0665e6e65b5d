-- Rows and platforms per shard and lateness band.
SELECT table_suffix,
  CASE WHEN event_server_timestamp_offset IS NULL THEN 'unknown'
       WHEN event_server_timestamp_offset < 60000000 THEN 'under_1m'
       WHEN event_server_timestamp_offset < 3600000000 THEN '1m_1h'
       WHEN event_server_timestamp_offset < 86400000000 THEN '1h_1d'
       ELSE 'over_1d' END AS band,
  count(*) AS events, count(DISTINCT platform) AS platforms
FROM (SELECT * FROM ga_events UNION ALL SELECT * FROM ga_events_intraday) AS shards
GROUP BY ALL
