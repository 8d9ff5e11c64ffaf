WITH rows AS (
    SELECT a.region_schema, a.division, a.day, a.age_range, a.count
    FROM age_groups a JOIN flags f ON f.region_schema = a.region_schema WHERE f.by_day
    UNION ALL
    SELECT a.region_schema, a.division, 'ALL', a.age_range, sum(a.count)::BIGINT
    FROM age_groups a LEFT JOIN flags f ON f.region_schema = a.region_schema
    WHERE NOT coalesce(f.by_day, false)
    GROUP BY a.region_schema, a.division, a.ticket_category, a.age_range
)
SELECT r.*,
       CASE WHEN coalesce(max(CASE WHEN age_range = 'Total' THEN count END)
                          OVER (PARTITION BY region_schema, division, day), 0) = 0 THEN 0.0
            ELSE count / max(CASE WHEN age_range = 'Total' THEN count END)
                         OVER (PARTITION BY region_schema, division, day) END AS share
FROM rows r
