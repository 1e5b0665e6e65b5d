-- Raw rows of the daily shards 20251222 .. 20260104; intraday suffixes never match.
SELECT * FROM (SELECT * FROM ga_events UNION ALL SELECT * FROM ga_events_intraday) AS shards
WHERE regexp_full_match(table_suffix, '[0-9]{8}') AND table_suffix BETWEEN '20251222' AND '20260104'
