SELECT s.region_schema, s.event_id, e.name AS event_name, s.ticket_type_id, s.ticket_name,
       s.total_count::BIGINT AS total_count,
       row_number() OVER (ORDER BY e.name COLLATE "C" NULLS LAST, s.ticket_name COLLATE "C" NULLS LAST,
                          s.ticket_type_id COLLATE "C", s.region_schema, s.event_id)::INT AS rank
FROM summary s JOIN ev e ON e.region_schema = s.region_schema AND e._id = s.event_id
