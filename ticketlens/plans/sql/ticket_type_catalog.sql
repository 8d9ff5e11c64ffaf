SELECT s.region_schema, s.event_id, s.ticket_type_id, s.ticket_name,
       CASE WHEN lower(ticket_name) LIKE '%friend%' OR lower(ticket_name) LIKE '%sportograf%'
                 OR lower(ticket_name) LIKE '%transfer%' OR lower(ticket_name) LIKE '%complimentary%' THEN 'extra'
            WHEN lower(ticket_name) LIKE '%double%' THEN 'double'
            WHEN lower(ticket_name) LIKE '%relay%' THEN 'relay'
            WHEN lower(ticket_name) LIKE '%spectator%' THEN 'spectator'
            ELSE 'single' END AS ticket_category,
       CASE WHEN lower(ticket_name) LIKE '%sunday%' THEN 'sunday'
            WHEN lower(ticket_name) LIKE '%saturday%' THEN 'saturday'
            WHEN lower(ticket_name) LIKE '%friday%' THEN 'friday'
            WHEN lower(ticket_name) LIKE '%thursday%' THEN 'thursday'
            ELSE 'saturday' END AS ticket_event_day
FROM catalog s
