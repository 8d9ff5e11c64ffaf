SELECT region_schema, ticket_event_day, ticket_name, 'detail' AS level, sum(total_count)::BIGINT AS count
FROM summary WHERE ticket_category = 'double' GROUP BY ALL
UNION ALL
SELECT region_schema, ticket_event_day, NULL, 'day', sum(total_count)::BIGINT
FROM summary WHERE ticket_category = 'double' GROUP BY ALL
UNION ALL
SELECT region_schema, NULL, NULL, 'total', sum(total_count)::BIGINT
FROM summary WHERE ticket_category = 'double' GROUP BY ALL
