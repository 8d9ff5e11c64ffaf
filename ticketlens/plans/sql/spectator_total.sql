SELECT e.region_schema,
       coalesce((SELECT sum(total_count) FROM summary s
                 WHERE s.region_schema = e.region_schema AND s.ticket_category = 'spectator'), 0)::BIGINT AS total
FROM (SELECT DISTINCT region_schema FROM ev) e
