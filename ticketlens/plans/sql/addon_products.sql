SELECT region_schema, a.name AS addon_name, a.productId AS product_id, count(*)::BIGINT AS total_count
FROM (SELECT region_schema, unnest(addOns) AS a FROM tickets)
WHERE a.name IS NOT NULL AND a.productId IS NOT NULL
GROUP BY ALL
