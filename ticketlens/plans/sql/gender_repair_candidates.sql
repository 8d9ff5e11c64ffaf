SELECT region_schema, id, ticket_name, form['gender'] AS current_gender,
       CASE WHEN regexp_matches(lower(split_part(ticket_name, ' | ', 1)), '\b(women|woman)\b') THEN 'Female'
            WHEN regexp_matches(lower(split_part(ticket_name, ' | ', 1)), '\b(men|man)\b') THEN 'Male' END
           AS determined_gender,
       form['gender'] IS NULL OR form['gender'] IS DISTINCT FROM
           (CASE WHEN regexp_matches(lower(split_part(ticket_name, ' | ', 1)), '\b(women|woman)\b') THEN 'Female'
                 WHEN regexp_matches(lower(split_part(ticket_name, ' | ', 1)), '\b(men|man)\b') THEN 'Male' END)
           AS needs_update
FROM tickets
WHERE starts_with(ticket_name, 'RACE') AND contains(lower(ticket_name), 'saturday')
  AND NOT (lower(ticket_name) LIKE '%friend%' OR lower(ticket_name) LIKE '%sportograf%'
           OR lower(ticket_name) LIKE '%transfer%' OR lower(ticket_name) LIKE '%complimentary%')
  AND (lower(ticket_name) LIKE '%double%' OR lower(ticket_name) LIKE '%relay%'
       OR lower(ticket_name) NOT LIKE '%spectator%')
