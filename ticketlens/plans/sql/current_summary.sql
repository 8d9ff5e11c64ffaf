WITH latest AS (
    SELECT region_schema, ticket_group, arg_max_null(total_count, created_at) AS total_count, max(created_at) AS created_at
    FROM group_snapshots GROUP BY ALL
),
trig AS (
    SELECT s.value AS region_schema, max(CASE WHEN o.param = 'price_trigger' THEN o.value END) AS price_trigger
    FROM cfg_ok s LEFT JOIN cfg_ok o ON o.region = s.region
    WHERE s.param = 'schema_name' AND s.value <> '' GROUP BY s.value
)
SELECT l.region_schema, l.ticket_group, l.total_count, l.created_at,
       CASE WHEN l.ticket_group = 'Total_athletes'
            THEN coalesce(l.total_count, 0) || ' / ' || CASE WHEN coalesce(t.price_trigger, '') = '' THEN '0'
                                                            ELSE t.price_trigger END
            ELSE l.total_count::VARCHAR END AS display
FROM latest l LEFT JOIN trig t ON t.region_schema = l.region_schema
