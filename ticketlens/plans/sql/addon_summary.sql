WITH a AS (
    SELECT region_schema, event_id, trim(list_filter(addOns, lambda x: trim(x.name) <> '')[1].name) AS addon_name
    FROM tickets
),
g AS (SELECT region_schema, event_id, addon_name, count(*) AS total_count FROM a WHERE addon_name IS NOT NULL GROUP BY ALL)
SELECT region_schema, md5(event_id || '_' || addon_name) AS id, event_id, addon_name, total_count::BIGINT AS total_count,
       row_number() OVER (PARTITION BY region_schema ORDER BY total_count DESC, addon_name COLLATE "C", event_id)::INT
           AS rank
FROM g
