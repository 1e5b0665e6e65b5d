-- Quarantined raw rows of both tables, one row per failed check.
WITH rows_ AS (
  SELECT *, list_transform(event_params, lambda p: p.key) AS keys FROM (SELECT * FROM ga_events UNION ALL SELECT * FROM ga_events_intraday) AS shards
),
checked AS (
  SELECT *,
    NOT coalesce(regexp_full_match(event_date, '[0-9]{8}') AND try_strptime(event_date, '%Y%m%d') IS NOT NULL, false) AS bad_date,
    regexp_replace(table_suffix, '^intraday_', '') IS DISTINCT FROM event_date AS mismatch,
    list_filter(keys, lambda k, i: i > 1 AND list_contains(keys[1:i - 1], k)) AS repeats
  FROM rows_
)
SELECT table_suffix, event_timestamp, user_pseudo_id, event_name, 'bad_date' AS reason, NULL::VARCHAR AS repeated_key FROM checked WHERE bad_date
UNION ALL
SELECT table_suffix, event_timestamp, user_pseudo_id, event_name, 'suffix_mismatch', NULL FROM checked WHERE mismatch
UNION ALL
SELECT table_suffix, event_timestamp, user_pseudo_id, event_name, 'repeated_param_key', repeats[1] FROM checked WHERE len(repeats) > 0
