-- Real transaction ids on two or more purchase events.
SELECT ec_transaction_id, count(*) AS purchase_events, count(DISTINCT user_pseudo_id) AS devices,
  sum(ec_purchase_revenue) AS revenue, min(event_timestamp) AS first_ts, max(event_timestamp) AS last_ts
FROM events_treated
WHERE event_name = 'purchase' AND ec_transaction_id IS NOT NULL
  AND NOT (ec_transaction_id LIKE '%nao_aplicavel%' OR ec_transaction_id LIKE '%(not set)%')
GROUP BY ec_transaction_id
HAVING count(*) >= 2
