SELECT p.region_schema, p.region_of_residence, coalesce(c.country, p.region_of_residence) AS label,
       count(*)::BIGINT AS count
FROM profile p LEFT JOIN countries c ON c.code = p.region_of_residence
WHERE p.region_of_residence IS NOT NULL GROUP BY ALL
