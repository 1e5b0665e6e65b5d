-- Kaplan-Meier estimate of the time from a device's first visit to its first purchase, per acquiring channel.
WITH acquired AS (
  SELECT user_pseudo_id, min({'t': event_timestamp, 'd': event_date,
    'c': coalesce(first_user_source || ' / ' || first_user_medium, '(direct) / (none)')}) AS v
  FROM events_treated
  WHERE user_pseudo_id IS NOT NULL AND event_name IN ('first_visit', 'first_open')
  GROUP BY ALL
), bought AS (
  SELECT a.user_pseudo_id, min(p.event_timestamp) AS t
  FROM acquired a JOIN events_treated p ON p.user_pseudo_id = a.user_pseudo_id
    AND p.event_name = 'purchase' AND p.event_timestamp >= a.v.t
  GROUP BY ALL
), ended AS (
  SELECT v.c AS channel, b.t AS bought,
    (coalesce(b.t, (SELECT max(event_timestamp) FROM events_treated)) - v.t) // 86400000000 AS day
  FROM acquired LEFT JOIN bought b USING (user_pseudo_id)
), days AS (
  SELECT DISTINCT channel, day FROM ended WHERE bought IS NOT NULL
  UNION SELECT channel, 0 FROM ended
), counted AS (
  SELECT channel, day,
    (SELECT count(*) FROM ended e WHERE e.channel = d.channel AND e.day >= d.day) AS at_risk,
    (SELECT count(*) FROM ended e WHERE e.channel = d.channel AND e.day = d.day AND e.bought IS NOT NULL) AS buyers
  FROM days d
)
SELECT channel, CAST(day AS BIGINT) AS day, at_risk, buyers,
  1 - (SELECT product(1 - c.buyers / c.at_risk) FROM counted c WHERE c.channel = d.channel AND c.day <= d.day) AS bought_share
FROM counted d
