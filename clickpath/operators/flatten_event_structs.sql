-- Nested records of every raw event lifted to columns.
SELECT event_timestamp, user_pseudo_id, event_name,
  privacy_info.analytics_storage AS privacy_info_analytics_storage,
  privacy_info.ads_storage AS privacy_info_ads_storage,
  privacy_info.uses_transient_token AS privacy_info_uses_transient_token,
  geo.region AS state,
  geo.city AS city,
  device.category AS device_category,
  device.operating_system AS operating_system,
  device.browser AS browser,
  traffic_source.name AS first_user_campaign_name,
  traffic_source.medium AS first_user_medium,
  traffic_source.source AS first_user_source,
  session_traffic_source_last_click.manual_campaign.campaign_id AS session_traffic_source_campaign_id,
  session_traffic_source_last_click.manual_campaign.campaign_name AS session_traffic_source_campaign_name,
  session_traffic_source_last_click.manual_campaign.source AS session_traffic_source_source,
  session_traffic_source_last_click.manual_campaign.medium AS session_traffic_source_medium,
  session_traffic_source_last_click.manual_campaign.term AS session_traffic_source_term,
  session_traffic_source_last_click.manual_campaign.content AS session_traffic_source_content,
  collected_traffic_source.manual_source AS collected_traffic_source_manual_source,
  collected_traffic_source.manual_medium AS collected_traffic_source_manual_medium,
  collected_traffic_source.manual_campaign_name AS collected_traffic_source_manual_campaign_name,
  collected_traffic_source.manual_content AS CONTEUDO_ANUNCIO,
  collected_traffic_source.manual_term AS KEYWORD,
  collected_traffic_source.gclid AS gclid,
  ecommerce.total_item_quantity AS ec_total_item_quantity,
  ecommerce.tax_value AS ec_tax_value,
  ecommerce.unique_items AS ec_unique_items,
  ecommerce.transaction_id AS ec_transaction_id,
  ecommerce.purchase_revenue AS ec_purchase_revenue
FROM ga_events
