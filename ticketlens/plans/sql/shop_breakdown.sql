SELECT g.region_schema, g.shop_category, g.grp AS category, sum(ticket_count)::BIGINT AS sold,
       sum(ticket_volume)::BIGINT AS allocated, sum(ticket_count) || ' / ' || sum(ticket_volume) AS formatted,
       (SELECT min(c.sort_order) FROM capacity c WHERE c.region_schema = g.region_schema
                                                   AND c.ticket_group = g.grp)::INT AS sort_order
FROM shop_grouped g WHERE grp IS NOT NULL
GROUP BY g.region_schema, g.shop_category, g.grp
