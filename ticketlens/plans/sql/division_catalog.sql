SELECT DISTINCT region_schema, division, day, division || ' | ' || day AS label, division_category AS category
FROM athletes WHERE division IS NOT NULL
