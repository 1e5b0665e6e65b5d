-- Distinct rows of the intraday export.
SELECT DISTINCT * FROM ga_events_intraday
