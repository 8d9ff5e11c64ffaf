WITH t AS (
    SELECT *, upper(ticket_name) AS u,
           (upper(ticket_name) LIKE '%ATHLETE 2%' OR upper(ticket_name) LIKE '%ATHLETE2%'
            OR upper(ticket_name) LIKE '%MEMBER%') AS is_member,
           trim(replace(replace(replace(split_part(upper(ticket_name), ' | ', 1), 'ATHLETE 2', ''), 'ATHLETE2', ''),
                        'MEMBER', '')) AS base
    FROM summary WHERE ticket_category IN ('double', 'relay')
)
SELECT m.region_schema, m.ticket_type_id, m.ticket_name, m.total_count::BIGINT AS main_count,
       coalesce((SELECT sum(x.total_count) FROM t x
                 WHERE x.is_member AND x.region_schema = m.region_schema AND x.event_id = m.event_id
                   AND x.ticket_event_day = m.ticket_event_day AND contains(x.base, m.base)), 0)::BIGINT
           AS member_count,
       m.ticket_category, m.ticket_event_day,
       CASE WHEN coalesce((SELECT sum(x.total_count) FROM t x
                           WHERE x.is_member AND x.region_schema = m.region_schema AND x.event_id = m.event_id
                             AND x.ticket_event_day = m.ticket_event_day AND contains(x.base, m.base)), 0)
                 = m.total_count * CASE WHEN m.ticket_category = 'double' THEN 1 ELSE 3 END
            THEN 'OK' ELSE 'MISMATCH' END AS status
FROM t m WHERE NOT m.is_member AND m.u NOT LIKE '%CHAMPIONSHIP%'
