SELECT region_schema, id, event_id, transaction_id, ticket_type_id, ticket_name, status, created_at, updated_at,
       personalized, expired, is_under_shop, CASE WHEN is_under_shop THEN raw_shop_id END AS under_shop_id,
       trim(list_filter(addOns, lambda x: trim(x.name) <> '')[1].name) AS addons,
       barcode, customer_id, currency, city, country
FROM tickets
