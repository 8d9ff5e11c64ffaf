SELECT region_schema, created_at::DATE AS sale_date, count(*)::BIGINT AS count
FROM tickets WHERE created_at >= TIMESTAMP '2024-05-01 00:00:00' - INTERVAL 7 DAY
GROUP BY ALL
