SELECT region_schema, name, timezone('UTC', try_cast("start" AS TIMESTAMPTZ)) AS start_date,
       timezone('UTC', try_cast("end" AS TIMESTAMPTZ)) AS end_date, locationName AS location_name, timezone
FROM ev
