SELECT region_schema, division,
       CASE WHEN division_category = 'corporate_relay' THEN 'relay' ELSE division_category END AS category,
       avg(age) AS mean_age, count(*)::BIGINT AS athletes
FROM athletes WHERE division IS NOT NULL AND age > 0 GROUP BY ALL
