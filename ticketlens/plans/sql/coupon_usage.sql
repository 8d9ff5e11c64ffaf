WITH g AS (
    SELECT region_schema, name, count(*)::BIGINT AS total, (count(*) FILTER (WHERE is_used))::BIGINT AS used
    FROM coupons WHERE is_tracked GROUP BY ALL
),
p AS (
    SELECT *, total - used AS unused, round(used::DECIMAL(20, 0) * 100 / total, 2)::DECIMAL(5, 2) AS usage_pct FROM g
)
SELECT region_schema, name, total, used, unused, usage_pct, printf('%.2f', usage_pct) || '%' AS usage_text,
       row_number() OVER (PARTITION BY region_schema ORDER BY usage_pct DESC, name COLLATE "C")::INT AS rank
FROM p
