WITH c AS (
    SELECT region_schema, id, ticket_name, form, form['gender'] AS cur,
           CASE WHEN regexp_matches(lower(split_part(ticket_name, ' | ', 1)), '\b(women|woman)\b') THEN 'Female'
                WHEN regexp_matches(lower(split_part(ticket_name, ' | ', 1)), '\b(men|man)\b') THEN 'Male' END AS det
    FROM tickets
    WHERE starts_with(ticket_name, 'RACE') AND contains(lower(ticket_name), 'saturday')
      AND NOT (lower(ticket_name) LIKE '%friend%' OR lower(ticket_name) LIKE '%sportograf%'
               OR lower(ticket_name) LIKE '%transfer%' OR lower(ticket_name) LIKE '%complimentary%')
      AND (lower(ticket_name) LIKE '%double%' OR lower(ticket_name) LIKE '%relay%'
           OR lower(ticket_name) NOT LIKE '%spectator%')
)
SELECT region_schema, id AS ticket_id, ticket_name, cur AS current_gender, det AS determined_gender,
       form AS original_extra_fields,
       map_concat(map_from_entries(list_filter(map_entries(coalesce(form, MAP {})), lambda e: e.key <> 'gender')),
                  MAP {'gender': det}) AS updated_extra_fields
FROM c WHERE (cur IS NULL OR cur IS DISTINCT FROM det) AND det IS NOT NULL
