WITH aud AS (
    SELECT p.region_schema, p.country,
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
names AS (SELECT upper(code) AS ucode, arg_min(country, code) AS cname FROM countries GROUP BY ALL),
per AS (
    SELECT a.region_schema, a.audience, a.is_local, coalesce(n.cname, a.country) AS label, count(*) AS n
    FROM aud a LEFT JOIN names n ON n.ucode = upper(a.country)
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY region_schema, audience ORDER BY n DESC, label COLLATE "C") AS r
    FROM per WHERE NOT is_local AND label IS NOT NULL
)
SELECT region_schema, audience, 0 AS rank, label AS country, n::BIGINT AS count FROM per WHERE is_local
UNION ALL
SELECT region_schema, audience, r::INT, label, n::BIGINT FROM ranked WHERE r <= 10
UNION ALL
SELECT x.region_schema, y.audience, 11, 'Other Countries',
       (coalesce((SELECT sum(n) FROM ranked k WHERE k.region_schema = x.region_schema AND k.audience = y.audience
                                                AND k.r > 10), 0)
        + coalesce((SELECT sum(n) FROM per q WHERE q.region_schema = x.region_schema AND q.audience = y.audience
                                               AND q.label IS NULL), 0))::BIGINT
FROM (SELECT DISTINCT region_schema FROM profile) x, (VALUES ('athletes'), ('spectators')) y(audience)
