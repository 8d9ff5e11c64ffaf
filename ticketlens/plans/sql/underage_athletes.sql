SELECT region_schema, id, CASE WHEN age <= 16 THEN 'under_16' ELSE '17_to_18' END AS age_group, barcode, ticket_name,
       ticket_category, age,
       row_number() OVER (PARTITION BY region_schema, CASE WHEN age <= 16 THEN 'under_16' ELSE '17_to_18' END
                          ORDER BY age, id)::INT AS rank
FROM athletes WHERE age IS NOT NULL AND age <= 18
