-- Parsed export date and floored epoch seconds of every raw event.
SELECT event_timestamp, user_pseudo_id, event_name,
  CAST(strptime(event_date, '%Y%m%d') AS DATE) AS event_date,
  CAST(floor(event_timestamp / 1000000.0) AS BIGINT) AS event_timestamp_seconds
FROM ga_events
