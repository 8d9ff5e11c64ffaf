WITH flagged AS (
    SELECT f.region_schema, f.page_no,
           (f._id IS NULL OR regexp_matches(f._id, '^\s*$')
            OR c.configured_event_id IS NULL OR f.eventId IS NULL OR f.eventId <> c.configured_event_id
            OR f.ticketName IS NULL OR regexp_matches(f.ticketName, '^\s*$')
            OR f.status IS NULL OR f.status NOT IN ('VALID', 'DETAILSREQUIRED')) AS failed
    FROM ticket_feed f LEFT JOIN ev_cfg c ON f.region_schema = c.region_schema
)
SELECT region_schema, page_no, count(*)::BIGINT AS processed, sum(failed::INT)::BIGINT AS failed,
       (count(*) - sum(failed::INT))::BIGINT AS ok
FROM flagged GROUP BY GROUPING SETS ((region_schema, page_no), (region_schema))
