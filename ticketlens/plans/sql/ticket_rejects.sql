SELECT region_schema, _id AS id, reason, status, eventId AS event_id, ticketName AS ticket_name
FROM verdict WHERE reason IS NOT NULL
UNION ALL
SELECT region_schema, NULL AS id, 'missing_id' AS reason, status, eventId AS event_id, ticketName AS ticket_name
FROM (SELECT DISTINCT * EXCLUDE (u_key) FROM feed_keyed WHERE _id IS NULL)
