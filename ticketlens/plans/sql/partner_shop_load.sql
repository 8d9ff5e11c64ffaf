SELECT region_schema, event_id, shop_id, shop_name, 'partneraccess' AS shop_category, true AS active FROM shops
