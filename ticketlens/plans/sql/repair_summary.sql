WITH c AS (
    SELECT region_schema, id, form['gender'] AS cur,
           CASE WHEN regexp_matches(lower(split_part(ticket_name, ' | ', 1)), '\b(women|woman)\b') THEN 'Female'
                WHEN regexp_matches(lower(split_part(ticket_name, ' | ', 1)), '\b(men|man)\b') THEN 'Male' END AS det
    FROM tickets
    WHERE starts_with(ticket_name, 'RACE') AND contains(lower(ticket_name), 'saturday')
      AND NOT (lower(ticket_name) LIKE '%friend%' OR lower(ticket_name) LIKE '%sportograf%'
               OR lower(ticket_name) LIKE '%transfer%' OR lower(ticket_name) LIKE '%complimentary%')
      AND (lower(ticket_name) LIKE '%double%' OR lower(ticket_name) LIKE '%relay%'
           OR lower(ticket_name) NOT LIKE '%spectator%')
),
n AS (SELECT *, cur IS NULL OR cur IS DISTINCT FROM det AS fix FROM c)
SELECT region_schema, count(*)::BIGINT AS analysed, (count(*) FILTER (WHERE fix))::BIGINT AS to_fix,
       (count(*) FILTER (WHERE fix AND det = 'Female'))::BIGINT AS female,
       (count(*) FILTER (WHERE fix AND det = 'Male'))::BIGINT AS male,
       (count(*) FILTER (WHERE fix AND det IS NULL))::BIGINT AS unknown,
       coalesce(list_slice(list(id ORDER BY id) FILTER (WHERE fix), 1, 10), []) AS samples
FROM n GROUP BY ALL
