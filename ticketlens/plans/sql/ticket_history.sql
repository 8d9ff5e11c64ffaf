SELECT region_schema, id, row_number() OVER t::INT AS period, status, ticket_type_id,
       make_timestamp(changed) AS valid_from, make_timestamp(lead(changed) OVER t) AS valid_to
FROM (
    SELECT *, lag(changed) OVER w IS NULL OR lag(status) OVER w IS DISTINCT FROM status
              OR lag(ticket_type_id) OVER w IS DISTINCT FROM ticket_type_id AS starts
    FROM (
        SELECT region_schema, _id AS id, u_key AS changed, status, ticketTypeId AS ticket_type_id
        FROM feed_keyed
        WHERE NOT regexp_matches(_id, '^\s*$') AND try_cast(updatedAt AS TIMESTAMPTZ) IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY region_schema, _id, u_key
                                   ORDER BY received_at DESC, status DESC NULLS LAST, ticketTypeId DESC NULLS LAST) = 1)
    WINDOW w AS (PARTITION BY region_schema, id ORDER BY changed))
WHERE starts
WINDOW t AS (PARTITION BY region_schema, id ORDER BY changed)
