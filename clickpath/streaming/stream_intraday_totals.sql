-- Totals per local day and platform over the intraday export.
SELECT CAST(strptime(event_date, '%Y%m%d') AS DATE) AS event_date, platform,
  count(*) AS events,
  count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
  sum(ecommerce.purchase_revenue) AS revenue,
  count(DISTINCT user_pseudo_id) AS devices
FROM ga_events_intraday
GROUP BY ALL
