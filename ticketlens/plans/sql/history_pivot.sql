WITH ends AS (SELECT region_schema, max(created_at) AS e FROM group_snapshots GROUP BY ALL),
w AS (
    SELECT g.* FROM group_snapshots g JOIN ends USING (region_schema)
    WHERE g.created_at BETWEEN ends.e - INTERVAL 3 MINUTE AND ends.e
)
SELECT region_schema, created_at,
       max(CASE WHEN ticket_group = 'All_singles' THEN total_count END) AS all_singles,
       max(CASE WHEN ticket_group = 'All_doubles' THEN total_count END) AS all_doubles,
       max(CASE WHEN ticket_group = 'All_relays' THEN total_count END) AS all_relays,
       max(CASE WHEN ticket_group = 'spectators' THEN total_count END) AS spectators,
       max(CASE WHEN ticket_group = 'Total_athletes' THEN total_count END) AS total_athletes
FROM w GROUP BY ALL
