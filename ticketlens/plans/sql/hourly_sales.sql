SELECT region_schema, hour(created_at)::INT AS hour, count(*)::BIGINT AS count
FROM tickets WHERE created_at IS NOT NULL GROUP BY ALL
