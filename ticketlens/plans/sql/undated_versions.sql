SELECT region_schema, _id AS id, updatedAt AS updated_at, status, ticketTypeId AS ticket_type_id,
       CASE WHEN _id IS NULL OR regexp_matches(_id, '^\s*$') THEN 'missing_id' ELSE 'unreadable_time' END AS reason, count(*) AS versions
FROM ticket_feed
WHERE _id IS NULL OR regexp_matches(_id, '^\s*$') OR try_cast(updatedAt AS TIMESTAMPTZ) IS NULL
GROUP BY ALL
