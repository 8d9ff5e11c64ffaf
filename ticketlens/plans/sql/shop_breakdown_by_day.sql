WITH l AS (
    SELECT g.region_schema, g.shop_category, upper(g.ticket_event_day) AS event_day, g.ticket_count, g.ticket_volume,
           CASE WHEN coalesce(f.excl_sunday, false) AND upper(g.ticket_event_day) = 'SUNDAY'
                     AND g.grp = 'RACE MEN with Adaptive' THEN 'RACE MEN'
                WHEN coalesce(f.excl_sunday, false) AND upper(g.ticket_event_day) = 'SUNDAY'
                     AND g.grp = 'RACE WOMEN with Adaptive' THEN 'RACE WOMEN'
                ELSE g.grp END AS grp
    FROM shop_grouped g LEFT JOIN flags f ON f.region_schema = g.region_schema
    WHERE g.grp IS NOT NULL
)
SELECT l.region_schema, l.shop_category, l.grp || ' | ' || l.event_day AS category, l.event_day,
       sum(ticket_count)::BIGINT AS sold, sum(ticket_volume)::BIGINT AS allocated,
       sum(ticket_count) || ' / ' || sum(ticket_volume) AS formatted,
       (SELECT min(c.sort_order) FROM capacity c WHERE c.region_schema = l.region_schema AND c.ticket_group = l.grp
                                                   AND c.event_day = l.event_day)::INT AS sort_order
FROM l GROUP BY l.region_schema, l.shop_category, l.grp, l.event_day
