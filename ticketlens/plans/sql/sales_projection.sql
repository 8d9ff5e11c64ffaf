WITH ends AS (SELECT region_schema, max(created_at) AS e FROM group_snapshots GROUP BY ALL),
w AS (
    SELECT g.* FROM group_snapshots g JOIN ends USING (region_schema)
    WHERE g.created_at BETWEEN ends.e - INTERVAL 1440 MINUTE AND ends.e
),
b AS (
    SELECT region_schema, min(created_at) AS f, max(created_at) AS l, count(DISTINCT created_at) AS k
    FROM w GROUP BY ALL HAVING count(DISTINCT created_at) >= 2
),
p AS (
    SELECT w.region_schema, w.ticket_group, b.k, epoch(b.l) - epoch(b.f) AS secs,
           max(CASE WHEN w.created_at = b.f THEN total_count END) AS first_count,
           max(CASE WHEN w.created_at = b.l THEN total_count END) AS last_count
    FROM w JOIN b USING (region_schema) GROUP BY ALL
),
r AS (
    SELECT *, CASE WHEN k >= 3 THEN pow(last_count / first_count, 60.0 / secs) - 1
                   ELSE (last_count - first_count) / first_count END AS rate
    FROM p WHERE first_count > 0 AND last_count IS NOT NULL
)
SELECT region_schema, ticket_group, i::INT AS minute, last_count * pow(1 + rate, i) AS value
FROM r, range(1, 4) t(i)
