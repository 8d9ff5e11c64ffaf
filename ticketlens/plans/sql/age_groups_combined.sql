SELECT region_schema, division, ticket_category, age_range, sum(count)::BIGINT AS count FROM age_groups GROUP BY ALL
