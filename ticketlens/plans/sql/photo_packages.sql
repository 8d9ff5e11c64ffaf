SELECT region_schema, ticket_type_id, ticket_name, total_count::BIGINT AS total_count
FROM summary WHERE ticket_name LIKE '%Sportograf%'
