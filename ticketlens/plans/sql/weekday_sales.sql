SELECT region_schema, dayofweek(created_at)::INT AS weekday, count(*)::BIGINT AS count
FROM tickets WHERE created_at IS NOT NULL GROUP BY ALL
