SELECT s.value AS region_schema,
       max(CASE WHEN o.param = 'max_capacity' THEN o.value END) AS max_capacity,
       max(CASE WHEN o.param = 'start_wave' THEN o.value END) AS start_wave,
       max(CASE WHEN o.param = 'price_tier' THEN o.value END) AS price_tier,
       max(CASE WHEN o.param = 'price_trigger' THEN o.value END) AS price_trigger
FROM cfg_ok s LEFT JOIN cfg_ok o ON o.region = s.region
WHERE s.param = 'schema_name' AND s.value <> ''
GROUP BY s.value
