SELECT region_schema,
       CASE ticket_category WHEN 'single' THEN 'All_singles' WHEN 'double' THEN 'All_doubles'
                            WHEN 'relay' THEN 'All_relays' ELSE 'spectators' END AS ticket_group,
       sum(total_count)::BIGINT AS total_count,
       list(ticket_type_id ORDER BY ticket_type_id, ticket_name) AS ticket_type_ids,
       list(ticket_name ORDER BY ticket_type_id, ticket_name) AS ticket_names,
       TIMESTAMP '2024-05-01 00:00:00' AS created_at
FROM summary WHERE ticket_category IN ('single', 'double', 'relay', 'spectator')
GROUP BY ALL
UNION ALL
SELECT e.region_schema, 'Total_athletes' AS ticket_group, sum(total_count)::BIGINT,
       list(ticket_type_id ORDER BY ticket_type_id, ticket_name) FILTER (WHERE ticket_category IS NOT NULL),
       list(ticket_name ORDER BY ticket_type_id, ticket_name) FILTER (WHERE ticket_category IS NOT NULL),
       TIMESTAMP '2024-05-01 00:00:00'
FROM (SELECT region_schema FROM ev UNION SELECT region_schema FROM summary) e
LEFT JOIN (SELECT * FROM summary WHERE ticket_category IN ('single', 'double', 'relay')) s
       ON s.region_schema = e.region_schema
GROUP BY e.region_schema
