-- The stored table written and read back: every row of events_treated.
SELECT event_date, user_pseudo_id, user_id, event_name, event_timestamp, event_timestamp_seconds, platform, origem_dados, session_traffic_source_source, session_traffic_source_medium, CONTEUDO_ANUNCIO, KEYWORD, treated_manual_source, treated_manual_medium, treated_manual_campaign_name, canal_dispositivo, ep_page_location, ep_ga_session_id, ep_shipping, ep_value, ep_transaction_id, ec_transaction_id, ec_purchase_revenue FROM events_treated
