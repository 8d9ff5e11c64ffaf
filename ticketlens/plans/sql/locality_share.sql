WITH aud AS (
    SELECT p.region_schema,
           CASE WHEN s.ticket_category IN ('single', 'double', 'relay') THEN 'athletes' ELSE 'spectators' END
               AS audience,
           coalesce(p.country = coalesce(f.locality, 'HK'), false) AS is_local
    FROM profile p
    JOIN summary s ON s.region_schema = p.region_schema AND s.event_id = p.event_id
                   AND s.ticket_type_id = p.ticket_type_id
    LEFT JOIN flags f ON f.region_schema = p.region_schema
    WHERE s.ticket_category IN ('single', 'double', 'relay', 'spectator')
      AND (p.nationality IS NOT NULL OR p.country IS NOT NULL)
),
g AS (SELECT region_schema, audience, (count(*) FILTER (WHERE is_local))::BIGINT AS local, count(*)::BIGINT AS total FROM aud GROUP BY ALL)
SELECT region_schema, audience, local, total - local AS international,
       round_even(local::DECIMAL(20, 0) * 100 / total, 0)::INT AS local_pct,
       round_even((total - local)::DECIMAL(20, 0) * 100 / total, 0)::INT AS international_pct
FROM g
