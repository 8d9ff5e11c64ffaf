WITH labelled AS (
    SELECT g.region_schema, g.total_count,
           CASE WHEN capacity_group = 'SPECTATOR' AND n LIKE '%3 days%' THEN 'SPECTATOR | 3 DAYS'
                WHEN capacity_group = 'SPECTATOR' AND n LIKE '%2 days%' THEN 'SPECTATOR | 2 DAYS'
                WHEN f.excl_sunday AND upper(ticket_event_day) = 'SUNDAY'
                     AND capacity_group = 'RACE MEN with Adaptive' THEN 'RACE MEN'
                WHEN f.excl_sunday AND upper(ticket_event_day) = 'SUNDAY'
                     AND capacity_group = 'RACE WOMEN with Adaptive' THEN 'RACE WOMEN'
                ELSE capacity_group END AS grp,
           CASE WHEN capacity_group = 'SPECTATOR' AND (n LIKE '%2 days%' OR n LIKE '%3 days%') THEN 'MULTI_DAY'
                ELSE upper(ticket_event_day) END AS event_day
    FROM grouped g LEFT JOIN flags f ON f.region_schema = g.region_schema
),
sold AS (
    SELECT region_schema, grp, event_day, sum(total_count) AS total FROM labelled WHERE grp IS NOT NULL GROUP BY ALL
)
SELECT s.region_schema,
       s.grp || ' | ' || s.event_day AS category,
       s.event_day, s.total::BIGINT AS total, coalesce(c.capacity, 0) AS capacity,
       s.total || coalesce(' / ' || c.capacity, '') AS formatted_total,
       CASE WHEN c.capacity > 0 THEN round(s.total::DECIMAL(20, 0) * 100 / c.capacity, 2)::DECIMAL(10, 2) END
           AS percentage_total
FROM sold s
LEFT JOIN capacity c ON c.region_schema = s.region_schema AND c.ticket_group = s.grp AND c.event_day = s.event_day
