SELECT region_schema, pass,
       CASE WHEN pass IN ('2_DAYS', '3_DAYS') THEN 'SPECTATOR | MULTI DAYS' ELSE 'SPECTATOR | ' || pass END AS label,
       total
FROM (
    SELECT region_schema,
           CASE WHEN lower(ticket_name) LIKE '%2 days%' THEN '2_DAYS'
                WHEN lower(ticket_name) LIKE '%3 days%' THEN '3_DAYS'
                ELSE upper(ticket_event_day) END AS pass,
           sum(total_count)::BIGINT AS total
    FROM summary WHERE ticket_category = 'spectator' GROUP BY ALL)
