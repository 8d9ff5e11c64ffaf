SELECT region_schema, id, event_id, event_name, ticket_type_id, ticket_name, ticket_category, ticket_event_day,
       total_count::BIGINT AS total_count
FROM summary
