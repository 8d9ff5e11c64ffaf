WITH sold AS (
    SELECT region_schema,
           CASE WHEN ticket_category = 'spectator' THEN 'Spectator' ELSE capacity_group END AS category,
           sum(total_count) AS total
    FROM grouped WHERE ticket_category <> 'extra'
    GROUP BY ALL
)
SELECT s.region_schema, s.category, s.total::BIGINT AS total, c.capacity,
       CASE WHEN c.capacity IS NOT NULL THEN s.total || ' / ' || c.capacity ELSE s.total::VARCHAR END
           AS formatted_total,
       CASE WHEN c.capacity > 0 THEN round(s.total::DECIMAL(20, 0) * 100 / c.capacity, 2)::DECIMAL(10, 2) END
           AS percentage_total,
       c.sort_order::INT AS sort_order
FROM sold s
LEFT JOIN capacity c ON c.region_schema = s.region_schema AND c.ticket_group = s.category AND c.event_day = 'ALL'
WHERE s.category IS NOT NULL
