SELECT region_schema, (count(*) FILTER (WHERE is_returning_athlete))::BIGINT AS returning,
       (count(*) FILTER (WHERE is_returning_athlete_to_city))::BIGINT AS returning_to_city
FROM profile GROUP BY ALL
