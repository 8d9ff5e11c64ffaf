WITH ranks(division, r) AS (
    VALUES ('RACE MEN', 1), ('RACE WOMEN', 2), ('RACE PRO MEN', 3), ('RACE PRO WOMEN', 4), ('RACE ADAPTIVE MEN', 5),
           ('RACE ADAPTIVE WOMEN', 6), ('RACE DOUBLES MEN', 10), ('RACE DOUBLES WOMEN', 11),
           ('RACE DOUBLES MIXED', 12), ('RACE PRO DOUBLES MEN', 13), ('RACE PRO DOUBLES WOMEN', 14),
           ('RACE MENS RELAY', 20), ('RACE WOMENS RELAY', 21), ('RACE MIXED RELAY', 22),
           ('RACE MENS CORPORATE RELAY', 23), ('RACE WOMENS CORPORATE RELAY', 24), ('RACE MIXED CORPORATE RELAY', 25)
),
all_bands AS (
    SELECT category, age_range, band_rank FROM bands
    UNION ALL SELECT DISTINCT category, 'Incomplete', CASE category WHEN 'single' THEN 12 WHEN 'double' THEN 7 ELSE 3 END
    FROM bands
    UNION ALL SELECT DISTINCT category, 'Total', CASE category WHEN 'single' THEN 13 WHEN 'double' THEN 8 ELSE 4 END
    FROM bands
)
SELECT a.region_schema,
       CASE WHEN coalesce(f.by_day, false) THEN a.division || ' | ' || a.day ELSE a.division END AS label,
       a.division, a.day, a.age_range, a.ticket_category, a.count,
       coalesce((SELECT min(c.sort_order) FROM capacity c WHERE c.region_schema = a.region_schema
                                                           AND lower(c.ticket_group) = lower(a.division)),
                (SELECT r FROM ranks WHERE ranks.division = a.division), 99)::INT AS group_rank,
       b.band_rank::INT AS band_rank
FROM age_groups a
LEFT JOIN flags f ON f.region_schema = a.region_schema
LEFT JOIN all_bands b ON b.category = a.ticket_category AND b.age_range = a.age_range
