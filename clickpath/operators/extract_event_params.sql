-- The 32 known parameters of every raw event, first entry per key.
SELECT event_timestamp, user_pseudo_id, event_name,
  list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS ep_page_location,
  list_filter(event_params, lambda p: p.key = 'page_referrer')[1].value.string_value AS ep_page_referrer,
  list_filter(event_params, lambda p: p.key = 'page_title')[1].value.string_value AS ep_page_title,
  list_filter(event_params, lambda p: p.key = 'application')[1].value.string_value AS ep_application,
  list_filter(event_params, lambda p: p.key = 'engaged_session_event')[1].value.int_value AS ep_engaged_session_event,
  list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ep_ga_session_id,
  list_filter(event_params, lambda p: p.key = 'ga_session_number')[1].value.int_value AS ep_ga_session_number,
  list_filter(event_params, lambda p: p.key = 'content_type')[1].value.string_value AS ep_content_type,
  list_filter(event_params, lambda p: p.key = 'search_term')[1].value.string_value AS ep_search_term,
  list_filter(event_params, lambda p: p.key = 'payment_type')[1].value.string_value AS ep_payment_type,
  list_filter(event_params, lambda p: p.key = 'shipping_tier')[1].value.string_value AS ep_shipping_tier,
  list_filter(event_params, lambda p: p.key = 'session_engaged')[1].value.int_value AS ep_int_session_engaged,
  list_filter(event_params, lambda p: p.key = 'session_engaged')[1].value.string_value AS ep_string_session_engaged,
  list_filter(event_params, lambda p: p.key = 'firebase_screen')[1].value.string_value AS ep_firebase_screen,
  list_filter(event_params, lambda p: p.key = 'firebase_screen_class')[1].value.string_value AS ep_firebase_screen_class,
  list_filter(event_params, lambda p: p.key = 'method')[1].value.string_value AS ep_method,
  list_filter(event_params, lambda p: p.key = 'coupon')[1].value.string_value AS ep_coupon,
  list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS ep_engagement_time_msec,
  list_filter(event_params, lambda p: p.key = 'shipping')[1].value.double_value AS ep_shipping,
  list_filter(event_params, lambda p: p.key = 'tax')[1].value.double_value AS ep_tax,
  list_filter(event_params, lambda p: p.key = 'item_list')[1].value.string_value AS ep_item_list,
  list_filter(event_params, lambda p: p.key = 'item_list_id')[1].value.string_value AS ep_item_list_id,
  list_filter(event_params, lambda p: p.key = 'item_list_name')[1].value.string_value AS ep_item_list_name,
  list_filter(event_params, lambda p: p.key = 'item_id')[1].value.string_value AS ep_item_id,
  list_filter(event_params, lambda p: p.key = 'content_group')[1].value.string_value AS ep_content_group,
  list_filter(event_params, lambda p: p.key = 'creative_name')[1].value.string_value AS ep_creative_name,
  list_filter(event_params, lambda p: p.key = 'creative_slot')[1].value.string_value AS ep_creative_slot,
  list_filter(event_params, lambda p: p.key = 'promotion_id')[1].value.string_value AS ep_promotion_id,
  list_filter(event_params, lambda p: p.key = 'promotion_name')[1].value.string_value AS ep_promotion_name,
  list_filter(event_params, lambda p: p.key = 'currency')[1].value.string_value AS ep_currency,
  list_filter(event_params, lambda p: p.key = 'value')[1].value.double_value AS ep_value,
  list_filter(event_params, lambda p: p.key = 'transaction_id')[1].value.string_value AS ep_transaction_id
FROM ga_events
