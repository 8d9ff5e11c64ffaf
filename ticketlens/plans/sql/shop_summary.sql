SELECT region_schema, id, event_id, ticket_type_id, under_shop_id, ticket_name, ticket_category, ticket_event_day,
       shop_category, ticket_count, ticket_volume
FROM shop_summary_named
