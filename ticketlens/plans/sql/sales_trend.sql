WITH d AS (
    SELECT region_schema, created_at::DATE AS sale_date, count(*)::BIGINT AS count
    FROM tickets WHERE created_at >= TIMESTAMP '2024-05-01 00:00:00' - INTERVAL 7 DAY GROUP BY ALL
)
SELECT region_schema, sale_date, count,
       CASE WHEN lag(count) OVER w IS NULL THEN NULL
            WHEN count > lag(count) OVER w THEN 'up'
            WHEN count < lag(count) OVER w THEN 'down' ELSE 'flat' END AS trend
FROM d WINDOW w AS (PARTITION BY region_schema ORDER BY sale_date)
