SELECT region_schema, ticket_category, tickets, types,
       row_number() OVER (PARTITION BY region_schema ORDER BY tickets DESC, ticket_category)::INT AS rank
FROM (SELECT region_schema, ticket_category, sum(total_count)::BIGINT AS tickets,
             count(DISTINCT ticket_type_id)::BIGINT AS types
      FROM summary GROUP BY ALL)
