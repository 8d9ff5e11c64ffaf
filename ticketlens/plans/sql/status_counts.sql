SELECT t.region_schema, t.status, count(*)::BIGINT AS count
FROM tickets t JOIN summary s ON s.region_schema = t.region_schema AND s.event_id = t.event_id
                              AND s.ticket_type_id = t.ticket_type_id
WHERE s.ticket_category IN ('single', 'double', 'relay')
GROUP BY ALL
