-- Web events of 2025-12 that count toward the report metrics.
SELECT event_date, user_pseudo_id, user_id, event_name, event_timestamp, platform, session_traffic_source_source, session_traffic_source_medium, treated_manual_source, treated_manual_medium, ep_page_location, ep_ga_session_id, ep_shipping, ec_transaction_id, ec_purchase_revenue
FROM events_treated
WHERE event_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31' AND platform = 'WEB'
