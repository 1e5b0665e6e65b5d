-- Intraday rows against daily rows per intraday day.
SELECT i.event_date, i.intraday_rows, coalesce(d.daily_rows, 0) AS daily_rows, coalesce(d.daily_rows, 0) > 0 AS in_daily
FROM (SELECT event_date, count(*) AS intraday_rows FROM ga_events_intraday GROUP BY event_date) i
LEFT JOIN (SELECT event_date, count(*) AS daily_rows FROM ga_events GROUP BY event_date) d USING (event_date)
