SELECT region_schema, event_id, shop_id, ticket_type_id, volume, 'partneraccess' AS ticket_shop_category,
       true AS active
FROM allocations
