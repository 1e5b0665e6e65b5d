-- Purchase events per stored web session key in 2025-12.
SELECT user_pseudo_id || CAST(ep_ga_session_id AS VARCHAR) AS session_id, user_pseudo_id,
  CAST(count_if(event_name = 'purchase') AS BIGINT) AS purchases
FROM events_treated
WHERE event_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31' AND platform = 'WEB'
  AND user_pseudo_id IS NOT NULL AND ep_ga_session_id IS NOT NULL
GROUP BY user_pseudo_id, ep_ga_session_id
